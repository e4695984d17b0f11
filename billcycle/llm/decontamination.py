"""Benchmark passages in training documents, found with suffix arrays.

Each task sorts the suffixes of its documents' words, a shard of bounded size
at a time, and looks up every suffix of the benchmark's items by binary
search. The suffixes that begin with the same words as a benchmark window lie
side by side in the array, so one search finds all of its places.

The benchmark is read on the driver in blocks of bounded size, and each block
is sent to the tasks; documents are never moved. With more than one block the
places found in a document are put together afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.llm.storage import sent_if_small
from billcycle.llm.words import LETTERS_AND_DIGITS, hashed_words, in_slices

#: Words of the benchmark that are sent to the tasks at once: about 100 MB.
BLOCK_WORDS = 2_000_000

MATCHES = "doc_id bigint, n_words bigint, spans array<struct<start:bigint,stop:bigint>>, items array<string>"


@dataclass(frozen=True)
class Windows:
    """Distinct windows of a block of benchmark items: `words` has a row for
    each, 0 after its `length`; `items[i]` are the ids of those with window i."""

    words: np.ndarray
    length: np.ndarray
    items: list[tuple[str, ...]]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """One row per document of `docs` (unique `doc_id` long, `text`; more
    columns are ignored): `doc_id`, `n_words`, `spans`, the word ranges
    [start, stop) that benchmark text covers, and `items`, the sorted ids of the items found.

    `benchmark` has `item_id` and `text`. Words are runs of letters, digits
    and non-ASCII characters; A-Z count as a-z. Text counts as found from
    `window` words in a row, or from a whole item with fewer. Items without
    an id or words, null texts among them, are nowhere found; rows that
    repeat an item_id are one item. Without any items no document has spans.
    """
    sc = docs.sparkSession.sparkContext
    source = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = [
        source.mapInArrow(_searcher(sc.broadcast(block)), MATCHES) for block in _blocks(benchmark, window)
    ]
    if len(found) == 1:
        return found[0]
    together = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return together.withColumn("spans", _merged("spans"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """`benchmark_matches` with `n_hit`, the words covered, and `contaminated`:
    whether they are at least `share` of the document's words, and not none."""
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.stop - s.start)
    out = benchmark_matches(docs, benchmark, window).withColumn("n_hit", n_hit)
    # in ten-thousandths, so that a share exactly at the threshold counts
    enough = F.col("n_hit") * 10_000 >= F.col("n_words") * round(share * 10_000)
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & enough)


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """The rows of `docs` that are not contaminated."""
    bad = contamination(docs, benchmark, window, share).where("contaminated").select("doc_id")
    return docs.join(sent_if_small(bad, "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def _merged(spans: str) -> Column:
    """Sorted ranges with those that touch or overlap made one."""

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joins = F.coalesce(last.stop >= span.start, F.lit(False))
        longer = F.struct(last.start.alias("start"), F.greatest(last.stop, span.stop).alias("stop"))
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,stop:bigint>>"), add)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Windows]:
    """The benchmark's windows, block by block; one empty block if it has none."""
    items, size, any_ = [], 0, False
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    for item_id, text in rows.toLocalIterator():
        items.append((item_id, text))
        size += len(text) // 2
        if size >= BLOCK_WORDS:
            yield _windows(items, window)
            items, size, any_ = [], 0, True
    if items or not any_:
        yield _windows(items, window)


def _windows(items: list[tuple[str, str]], window: int) -> Windows:
    words = hashed_words(pa.array([t for _, t in items], pa.string()), LETTERS_AND_DIGITS)
    holders: dict[bytes, set[str]] = defaultdict(set)
    for (item_id, _), a, b in zip(items, words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        own = words.hashes[a:b]
        for at in range(max(b - a - window, 0) + 1) if b > a else ():
            holders[own[at : at + window].tobytes()].add(item_id)
    found = np.zeros((len(holders), window), np.uint64)
    length = np.array([len(k) // 8 for k in holders], np.int64)
    for i, k in enumerate(holders):
        found[i, : length[i]] = np.frombuffer(k, np.uint64)
    return Windows(found, length, [tuple(sorted(v)) for v in holders.values()])


def _searcher(block: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield _search(batch, block.value)

    return search


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of `words` in the order of the `depth` or more words that follow
    from there. Each round sorts by three times as many words as the last."""
    _, rank = np.unique(words, return_inverse=True)
    rank = rank.astype(np.uint64) + np.uint64(1)  # 0: past the end
    sorted_to = 1
    while True:
        top = np.uint64(int(rank.max(initial=0)) + 1)
        ahead = [np.concatenate([rank[i * sorted_to :], np.zeros(min(i * sorted_to, len(rank)), np.uint64)]) for i in (1, 2)]
        if int(top) ** 3 < 2**64:
            key, sorted_to = (rank * top + ahead[0]) * top + ahead[1], 3 * sorted_to
        else:
            key, sorted_to = rank * top + ahead[0], 2 * sorted_to
        order = np.argsort(key)
        if sorted_to >= depth:
            return order
        key = key[order]
        rank[order] = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]]), dtype=np.uint64)


def find_windows(words: np.ndarray, order: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the first suffix in `order` that begins with it and the first after those."""
    padded = np.concatenate([words, np.zeros(windows.words.shape[1], np.uint64)])

    def search(after: bool) -> np.ndarray:
        low = np.zeros(len(windows.length), np.int64)
        high = np.full(len(windows.length), len(order))
        todo = np.arange(len(low))
        while len(todo := todo[low[todo] < high[todo]]):
            mid = (low[todo] + high[todo]) // 2
            at, side = order[mid], np.zeros(len(todo), np.int8)  # side: -1 if the suffix comes before the window
            open_ = np.arange(len(todo))
            for i in range(windows.words.shape[1]):
                open_ = open_[i < windows.length[todo[open_]]]
                if not len(open_):
                    break
                a, b = padded[at[open_] + i], windows.words[todo[open_], i]
                side[open_] = (a > b).astype(np.int8) - (a < b)
                open_ = open_[a == b]
            before = side <= 0 if after else side < 0
            low[todo] = np.where(before, mid + 1, low[todo])
            high[todo] = np.where(before, high[todo], mid)
        return low

    return search(False), search(True)


def _search(batch: pa.RecordBatch, windows: Windows) -> pa.RecordBatch:
    words = hashed_words(batch.column("text"), LETTERS_AND_DIGITS)
    # a 0 after each text: no window has it, so none runs on into the next text
    first = words.first + np.arange(len(words.first))
    flat = np.zeros(first[-1], np.uint64)
    flat[np.arange(len(words.hashes)) + np.repeat(np.arange(len(words.counts)), words.counts)] = words.hashes
    items: list[list[str]] = [[] for _ in words.counts]
    edge = np.zeros(len(flat) + 1, np.int64)
    if len(windows.length):
        order = suffix_array(flat, windows.words.shape[1])
        low, high = find_windows(flat, order, windows)
        found: dict[int, set[str]] = defaultdict(set)
        for i in np.flatnonzero(high > low).tolist():
            places = order[low[i] : high[i]]
            np.add.at(edge, places, 1)
            np.add.at(edge, places + windows.length[i], -1)
            for doc in np.unique(np.searchsorted(first, places, "right") - 1).tolist():
                found[doc].update(windows.items[i])
        for doc, ids in found.items():
            items[doc] = sorted(ids)
    hit = np.diff(np.cumsum(edge) > 0, prepend=False)
    start, stop = np.flatnonzero(hit)[::2], np.flatnonzero(hit)[1::2]
    doc = np.searchsorted(first, start, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(start - first[doc]), pa.array(stop - first[doc])], ["start", "stop"])
    ends = np.searchsorted(doc, np.arange(len(words.counts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(ends), spans), pa.array(items, pa.list_(pa.string()))],
        ["doc_id", "n_words", "spans", "items"],
    )
