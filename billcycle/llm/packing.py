"""Packing documents into as few training sequences as possible.

Lengths are whole numbers up to the sequence length, so the packing problem
is a histogram with one count for each length, however many documents there
are. It is solved on the histogram: first the reduction of Martello and Toth
fixes sequences that are at least as good as any other use of their longest
document, then best-fit packs what remains. The result is a short list of
patterns, each used for a number of sequences. Spark then numbers the pieces
of each length and gives each its place; the texts' ids never move for that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billcycle.llm.storage import saved
from billcycle.llm.tokens import tokenizer
from billcycle.llm.words import in_slices

END_OF_DOCUMENT = 0


@dataclass(frozen=True)
class Pattern:
    """`times` sequences, each holding `lengths` (length, how many) in this order."""

    times: int
    lengths: tuple[tuple[int, int], ...]


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048) -> DataFrame:
    """One row per piece of `docs` (unique `doc_id` long, `text`; more columns
    are ignored): `doc_id`, `piece`, `start` (the document's ids before it),
    `length` and `ids` (binary, unsigned little-endian 32-bit), with `task`
    and `number`, which tell apart the pieces of one length.

    A document is its text's ids and an end mark. Only documents longer than
    a sequence are cut: into full pieces, the first of which may be shorter.
    Null and empty texts are the end mark alone.
    """
    return saved(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            partial(_pieces, path=tokenizer_file, most=sequence_length),
            "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, number bigint",
        ),
        "pieces",
    )


def packed(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, each piece's place in its
    sequence, in place of `task` and `number`. Every other column stays; leave
    out `ids` where only the places matter. No pieces, no rows."""
    dealt = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(sequence_length + 1, np.int64)
    for length, n in dealt.groupBy("length").agg(F.sum("n")).collect():  # a row for each length at most
        counts[length] = n
    runs = pieces.sparkSession.createDataFrame(
        _runs(pack_lengths(counts)), "length bigint, since bigint, until bigint, each bigint, first_id bigint, at bigint"
    )
    runs = runs.groupBy("length").agg(F.collect_list(F.struct("since", "until", "each", "first_id", "at")).alias("runs"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    before = before.join(runs, "length").select(
        "length",
        "task",
        "before",
        F.filter("runs", lambda r: (r.until > F.col("before")) & (r.since < F.col("before") + F.col("n"))).alias("runs"),
    )
    rank = F.col("before") + F.col("number")
    placed = pieces.join(before, ["length", "task"]).withColumn("rank", rank)
    placed = placed.withColumn("run", F.filter("runs", lambda r: (r.since <= F.col("rank")) & (F.col("rank") < r.until))[0])
    nth = F.col("rank") - F.col("run.since")
    return placed.select(
        *[c for c in pieces.columns if c not in ("task", "number")],
        (F.col("run.first_id") + F.floor(nth / F.col("run.each"))).cast("bigint").alias("sequence_id"),
        (F.col("run.at") + nth % F.col("run.each") * F.col("length")).cast("bigint").alias("offset"),
    )


def pack_lengths(counts: np.ndarray) -> list[Pattern]:
    """Patterns that use up `counts[n]` items of each length n; sequences hold `len(counts) - 1`."""
    left = np.array(counts, np.int64)
    fixed = _reduced(left)
    return fixed + _best_fit(left)


def _reduced(left: np.ndarray) -> list[Pattern]:
    """Take sequences out of `left` that some best packing has.

    Of all sets that hold item j, {j, k} dominates the others if k fills the
    room that j leaves exactly, or k is the largest that fits there and no two
    items do, or at most two do and no such pair is larger than k. An item
    beside which nothing fits stays alone.
    """
    room, out = len(left) - 1, []
    for j in range(room, 0, -1):
        while left[j]:
            left[j] -= 1
            k, sure = _partner(left, room - j)
            left[j] += 1
            if not sure:
                break
            times = int(left[j]) if not k else int(left[j]) // 2 if k == j else int(min(left[j], left[k]))
            out.append(Pattern(times, ((j, 1),) if not k else ((j, 2),) if k == j else ((j, 1), (k, 1))))
            left[j] -= times
            if k:
                left[k] -= times
    return out


def _partner(left: np.ndarray, gap: int) -> tuple[int, bool]:
    """The largest item that fits in `gap` (0: none) and whether it dominates."""
    sizes = np.flatnonzero(left[: gap + 1])
    if not len(sizes) or sizes[-1] == gap:
        return (int(sizes[-1]) if len(sizes) else 0), True
    k = int(sizes[-1])
    least = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if len(least) < 2 or least[:2].sum() > gap:
        return k, True
    if len(least) == 3 and least.sum() <= gap:
        return k, False
    # the largest partner of each size, itself only where two are left
    upto = np.searchsorted(sizes, np.minimum(sizes, gap - sizes), "right") - 1
    upto -= (upto == np.arange(len(sizes))) & (left[sizes] < 2)
    pairs = np.where(upto >= 0, sizes + sizes[upto], 0)
    return k, k >= int(pairs.max())


def _best_fit(left: np.ndarray) -> list[Pattern]:
    """Best-fit of the rest, longest first: each item goes where it leaves least room."""
    room = len(left) - 1
    open_: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = {}  # by the room left
    for size in range(room, 0, -1):
        todo = int(left[size])
        for gap in sorted(g for g in open_ if g >= size) if todo else ():
            each, groups = gap // size, open_.pop(gap)
            while groups and todo:
                times, held = groups.pop()
                full = min(times, todo // each)
                if full:
                    open_.setdefault(gap - each * size, []).append((full, (*held, (size, each))))
                    todo -= full * each
                if times > full and todo and todo < each:
                    open_.setdefault(gap - todo * size, []).append((1, (*held, (size, todo))))
                    todo, full = 0, full + 1
                if times > full:
                    groups.append((times - full, held))
            if groups:
                open_.setdefault(gap, []).extend(groups)
            if not todo:
                break
        each = room // size
        if todo >= each:
            open_.setdefault(room - each * size, []).append((todo // each, ((size, each),)))
        if todo % each:
            open_.setdefault(room - todo % each * size, []).append((1, ((size, todo % each),)))
        left[size] = 0
    return [Pattern(times, held) for groups in open_.values() for times, held in groups]


def _runs(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Which items of a length go where: those numbered from `since` up to `until`
    fill sequences from `first_id` on, `each` to a sequence, from place `at`."""
    out, taken, first_id = [], {}, 0
    for p in patterns:
        at = 0
        for length, each in p.lengths:
            since = taken.get(length, 0)
            taken[length] = since + p.times * each
            out.append((length, since, taken[length], each, first_id, at))
            at += length * each
        first_id += p.times
    return out


def _pieces(batches: Iterator[pa.RecordBatch], path: str, most: int) -> Iterator[pa.RecordBatch]:
    task, seen = TaskContext.get().partitionId(), np.zeros(most + 1, np.int64)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    encoder = tokenizer(path)
    for batch in in_slices(batches):
        rows = []
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
            ids += end
            n = len(ids) // 4
            cuts = [0, *range(n % most or most, n + 1, most)] if n > most else [0, n]
            for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b], task, int(seen[b - a])))
                seen[b - a] += 1
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        names = ["doc_id", "piece", "start", "length", "ids", "task", "number"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
    encoder.forget()  # the process may run other stages next
