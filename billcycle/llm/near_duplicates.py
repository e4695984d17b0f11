"""Groups of near-duplicate documents, found with MinHash.

A document is the set of its distinct word shingles. One hash function deals
a set's shingles into bins and keeps the least of each bin (one-permutation
hashing); an empty bin takes the value of a bin that a hash of its number
picks (optimal densification). Bins are joined into bands, and documents
that agree in a band share a bucket.

A bucket's members are compared with a few of them only, its centres: the
one with the most company over all of its buckets, which in a group of
edited copies is the text that they stem from, and some picked by hash,
others in each bucket. So the number of candidate pairs grows with the rows
of the buckets, not with their squares. Each pair is then confirmed on the
full sets, and linked documents are joined into components.

Most buckets then lie within one component. In the others, such as those of
pages from one template, every two members of different components are
compared as well, by matrix products over blocks of members. So a link is
missed only if its ends share no bucket.

Documents with equal sets are one from the start: only the first of them
goes through the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.llm.components import connected_components
from billcycle.llm.storage import saved, sent_if_small
from billcycle.llm.words import NOT_SPACE, hashed_words, in_slices, mixed, shingles

ROWS_PER_BAND = 5
#: Largest chance that two documents at the threshold share no bucket.
MISSED = 1e-7
#: Centres of a bucket that a hash picks, beside the one with most company.
PICKED = 3
#: Members of a bucket that are compared with as many others at once, and their shingles.
BLOCK, BLOCK_SHINGLES = 256, 1_000_000
_COLUMNS = 4096


def bands_for(similarity: float, rows: int = ROWS_PER_BAND, missed: float = MISSED) -> int:
    """The number of bands that leaves a pair at the threshold unseen with at most the chance `missed`."""
    return 1 if similarity >= 1 else math.ceil(math.log(missed) / math.log1p(-(similarity**rows)))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document of `docs` (unique `doc_id` long, `text`; more
    columns are ignored): `doc_id`, `n_shingles` and `component_id`, the
    smallest doc_id that links lead to, its own included.

    Two documents are linked if their sets' Jaccard similarity is at least
    `similarity`. Words are separated by ASCII white space, A-Z count as a-z. A text of fewer than `shingle_words` words is one shingle; null and
    empty texts have none and are linked with nothing. An empty table gives
    an empty result.
    """
    bands = bands_for(similarity)
    signed = saved(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            partial(_signatures, size=shingle_words, bands=bands, rows=ROWS_PER_BAND),
            "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>",
        ),
        "signatures",
    )
    # tables that are joined are written first: only then can Spark split the rows of a very common key
    same_set = saved(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "sets-met")
    copies = signed.where("n_shingles > 0").join(same_set, ["set_a", "set_b"]).where("doc_id <> first_id")
    buckets = _buckets(signed.join(same_set, signed.doc_id == same_set.first_id, "left_semi"))
    pairs = saved(_candidates(buckets, similarity), "candidates")
    sets = _sets_of(docs, buckets, shingle_words)
    links = _confirmed(pairs, sets, similarity).unionByName(
        copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    )
    groups = saved(connected_components(links), "groups")
    joined = connected_components(_links_between(buckets, groups, sets, similarity)).toDF("group", "joined")
    found = signed.join(groups, signed.doc_id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group")
    )
    return found.join(joined, "group", "left").select("doc_id", "n_shingles", F.coalesce("joined", "group").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of `docs` whose doc_id is the smallest of its component."""
    copies = near_duplicates(docs, shingle_words, similarity).where("doc_id <> component_id").select("doc_id")
    return docs.join(sent_if_small(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def _buckets(signed: DataFrame) -> DataFrame:
    """`bucket`, `doc_id`, `n` and `crowd`, for buckets of two documents or more."""
    rows = signed.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    crowds = saved(rows.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1"), "crowds")
    return saved(rows.join(crowds, "bucket"), "buckets")


def _candidates(rows: DataFrame, similarity: float) -> DataFrame:
    """Pairs `a` < `b` of a bucket's member and centre whose set sizes allow the similarity."""
    company = rows.groupBy("doc_id").agg(F.sum("crowd").alias("company"))
    rows = rows.join(company, "doc_id")
    member = F.struct("doc_id", "n")
    centres = rows.groupBy("bucket").agg(
        F.max_by(member, F.struct("company", -F.col("doc_id"))).alias("c"),
        *[F.min_by(member, F.xxhash64("doc_id", "bucket", F.lit(i))).alias(f"c{i}") for i in range(PICKED)],
    )
    centres = saved(
        centres.select("bucket", F.array_distinct(F.array("c", *[f"c{i}" for i in range(PICKED)])).alias("centres")), "centres"
    )
    met = rows.select("bucket", "doc_id", "n").join(centres, "bucket")
    met = met.select("doc_id", "n", F.explode("centres").alias("c")).where(
        (F.col("doc_id") != F.col("c.doc_id")) & (F.least("n", "c.n") >= F.greatest("n", "c.n") * (similarity - 1e-9))
    )
    return met.select(F.least("doc_id", "c.doc_id").alias("a"), F.greatest("doc_id", "c.doc_id").alias("b")).distinct()


def _sets_of(docs: DataFrame, buckets: DataFrame, size: int) -> DataFrame:
    """The full sets of all documents in buckets."""
    needed = sent_if_small(buckets.select("doc_id").distinct(), "needed")
    return saved(
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .join(needed, "doc_id", "left_semi")
        .mapInArrow(partial(_sets, size=size), "doc_id bigint, shingles array<bigint>"),
        "sets",
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    joined = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    # in ten-thousandths, so that a similarity exactly at the threshold counts
    return joined.where(
        common * 10_000 >= (F.size("of_a") + F.size("of_b") - common) * round(similarity * 10_000)
    ).select("a", "b")


def _links_between(buckets: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Components `a` and `b` with members that share a bucket and are similar enough."""
    # two members alone have been compared
    rows = buckets.where("crowd > 2").join(groups.toDF("doc_id", "group"), "doc_id", "left")
    rows = saved(rows.select("bucket", "doc_id", "n", F.coalesce("group", "doc_id").alias("group")), "grouped")
    parts = rows.groupBy("bucket", "group").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"))
    split = parts.groupBy("bucket").agg(
        F.max(F.struct("members", "shingles", "group")).alias("main"), F.sum("members").alias("members"), F.sum("shingles").alias("shingles")
    ).where("members > main.members")

    def blocks(members: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(members / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")

    # the largest component's members meet the others only, and have blocks -1, -2 and so on
    split = saved(
        split.select(
            "bucket",
            F.col("main.group").alias("main"),
            blocks(F.col("main.members"), F.col("main.shingles")).alias("mains"),
            blocks(F.col("members") - F.col("main.members"), F.col("shingles") - F.col("main.shingles")).alias("others"),
        ),
        "split",
    )
    is_main, dealt = F.col("group") == F.col("main"), F.xxhash64("doc_id")
    block = F.when(is_main, -1 - F.pmod(dealt, "mains")).otherwise(F.pmod(dealt, "others")).cast("int")
    partners = F.sequence(F.when(is_main, F.lit(0)).otherwise(-F.col("mains")), F.col("others") - 1)
    met = rows.join(split, "bucket").select("bucket", "doc_id", "group", block.alias("block"), F.explode(partners).alias("partner"))
    met = met.select(
        "bucket", "doc_id", "group", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")
    )
    compared = saved(met, "met").join(sets, "doc_id").groupBy("bucket", "low", "high")

    def linked(met: pa.Table) -> pa.Table:
        return _linked(met, similarity)

    return saved(compared.applyInArrow(linked, "a bigint, b bigint").distinct(), "links-between")


def _linked(met: pa.Table, similarity: float) -> pa.Table:
    """Links between the components of two blocks of documents, each once."""
    block, group = met.column("block").to_numpy(), met.column("group").to_numpy()
    sets = met.column("shingles").combine_chunks()
    size = sets.value_lengths().to_numpy()
    _, column, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(size)), size), holders > 1
    kept = shared[column]
    row, column = row[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    low, high = (np.flatnonzero(block == met.column(c)[0].as_py()) for c in ("low", "high"))
    common = np.zeros((len(low), len(high)))
    for start in range(0, np.count_nonzero(shared), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        grid = np.zeros((len(size), _COLUMNS), np.float32)
        grid[row[a:b], column[a:b] - start] = 1
        common += grid[low] @ grid[high].T
    either = size[low][:, None] + size[high] - common
    alike = (common * 10_000 >= either * round(similarity * 10_000)) & (group[low][:, None] != group[high])
    i, j = np.nonzero(alike)
    links = np.unique(np.sort(np.stack([group[low[i]], group[high[j]]], axis=1), axis=1), axis=0)
    return pa.table([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _distinct_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    found, first = shingles(hashed_words(batch.column("text"), NOT_SPACE), size)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(found[a:b])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = list(_distinct_sets(batch, size))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "shingles"])


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    bins = bands * rows
    salt = mixed(np.arange(1, bands + 1, dtype=np.uint64))
    for batch in in_slices(batches):
        n, marks, values = [], [], []
        for found in _distinct_sets(batch, size):
            n.append(len(found))
            marks.append((np.bitwise_xor.reduce(mixed(found + np.uint64(7))), found.sum(dtype=np.uint64)))
            values.append(_one_permutation(found, bins) if len(found) else np.zeros(bins, np.uint64))
        bucket = np.tile(salt, (len(n), 1))
        grid = np.stack(values).reshape(len(n), bands, rows)
        for i in range(rows):
            bucket = mixed(bucket * np.uint64(0x9E3779B97F4A7C15) + grid[:, :, i])
        marks = np.array(marks, np.uint64).view(np.int64)
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(0, bucket.size + 1, bands, dtype=np.int32)), pa.array(bucket.ravel().view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]), lists],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _one_permutation(found: np.ndarray, bins: int) -> np.ndarray:
    """The least hash of each bin; `found` is sorted and not empty. Bins are
    equal ranges of the hash, so the first hash in a range is its least."""
    dealt = ((found >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    leads = np.flatnonzero(np.diff(dealt, prepend=-1))
    least, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    least[dealt[leads]] = found[leads]
    full[dealt[leads]] = True
    empty, tried = np.flatnonzero(~full), 0
    while len(empty):
        tries = np.arange(tried, tried + 32, dtype=np.uint64)[:, None] * np.uint64(1 << 20)
        picks = (mixed(tries + empty.astype(np.uint64) + np.uint64(1)) % np.uint64(bins)).astype(np.int64)
        hits = full[picks]
        some = hits.any(axis=0)
        least[empty[some]] = least[picks[hits.argmax(axis=0), np.arange(len(empty))][some]]
        empty, tried = empty[~some], tried + 32
    return least
