"""Lines that several documents share, in an index that documents can join and leave.

The index is exact: a table logs which document brought or took which line.
A line stands there as a 128-bit hash of its key, the line without white
space at its ends and with A-Z lower-cased. Beside it, sharded cuckoo filters hold every
key in about two bytes. When documents arrive, their keys meet the filters
first, and only those that may be known are looked up in the exact table. Each
change also brings the table of shared lines up to date, for the lines that
it touches, so that nothing has to be counted anew over the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billcycle.llm.cuckoo import CuckooFilter
from billcycle.llm.storage import saved, work_folder
from billcycle.llm.words import in_slices

#: Shorter keys, in code points, never count as repeated.
LEAST_LENGTH = 10
KEYS_PER_SHARD = 1 << 17
KEY = ["key_a", "key_b"]
_KEYS = "doc_id bigint, key_a bigint, key_b bigint"
_SHARED = "key_a bigint, key_b bigint, documents bigint, first_id bigint"
_FILTERS = "shard int, filter binary"


class LineIndex:
    """Which documents hold which lines. All files are below `path`, a new or
    existing index in a folder that all machines share. Every change adds
    files and alters none, so a job that was stopped leaves the last complete
    state; `version` numbers the states, 0 is the empty one."""

    def __init__(self, spark: SparkSession, path: str | None = None, version: int = 0) -> None:
        self.spark, self.path, self.version = spark, path or work_folder(spark, "lines"), version

    def insert(self, docs: DataFrame, parts: int = 1) -> None:
        """Add documents (`doc_id`, `text`) that the index doesn't hold, in
        `parts` steps, each of which keeps what the ones before it have done."""
        if parts > 1:
            for part in range(parts):
                self.insert(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part))
            return
        coming = saved(_counted(self._log(docs, 1)), "coming")
        if not self.version:
            self._publish(coming, coming, 1)
            return
        known = saved(self._maybe_known(coming.select(*KEY)), "known")
        held = saved(self._held(self._changes().join(known, KEY, "left_semi")), "held")
        both = coming.unionByName(held).groupBy(*KEY)
        self._publish(both.agg(F.sum("documents").alias("documents"), F.min("first_id").alias("first_id")), coming.join(held, KEY, "left_anti"), 1)

    def delete(self, docs: DataFrame) -> None:
        """Take out documents, given as they were inserted."""
        going = self._log(docs, -1)
        keys = going.select(*KEY).distinct()
        left = self._held(self._changes().unionByName(going).join(keys, KEY, "left_semi"), gone=True)
        left = saved(keys.join(left, KEY, "left"), "left")
        self._publish(left, left.where("documents is null"), -1)

    def shared_lines(self) -> DataFrame:
        """Lines that two or more documents hold: `key_a`, `key_b`, `documents`
        (how many) and `first_id`, the smallest of them."""
        return self.spark.read.schema(_SHARED).parquet(f"{self.path}/shared-{self.version}")

    def _log(self, docs: DataFrame, change: int) -> DataFrame:
        path = f"{self.path}/changes-{self.version + 1}"
        keys = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_line_keys, _KEYS)
        keys.withColumn("change", F.lit(change)).write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(f"{_KEYS}, change int").parquet(path)

    def _changes(self) -> DataFrame:
        paths = [f"{self.path}/changes-{v}" for v in range(1, self.version + 1)]
        return self.spark.read.schema(f"{_KEYS}, change int").parquet(*paths)

    def _held(self, changes: DataFrame, gone: bool = False) -> DataFrame:
        """The exact reference counts that a part of the log leads to."""
        if gone or self.version > 1:  # a document may have come and gone
            changes = changes.groupBy(*KEY, "doc_id").agg(F.sum("change").alias("change")).where("change > 0")
        return _counted(changes)

    def _filters(self) -> DataFrame:
        return self.spark.read.schema(_FILTERS).parquet(f"{self.path}/filters-{self.version}")

    def _by_shard(self, keys: DataFrame):
        shards = self._filters().count()
        return keys.withColumn("shard", F.pmod("key_b", F.lit(shards)).cast("int")).groupBy("shard").cogroup(
            self._filters().groupBy("shard")
        )

    def _maybe_known(self, keys: DataFrame) -> DataFrame:
        return self._by_shard(keys).applyInArrow(_known, "key_a bigint, key_b bigint")

    def _publish(self, counts: DataFrame, keys: DataFrame, change: int) -> None:
        """Write the next version: the last one's shared lines with those in `counts`
        brought up to date, and its filters with `keys` added or removed."""
        shared, filters, keys = counts.where("documents > 1"), None, keys.select(*KEY)
        if self.version:
            shared = shared.unionByName(self.shared_lines().join(counts, KEY, "left_anti"))
            filters = saved(self._by_shard(keys).applyInArrow(_adds if change > 0 else _removes, _FILTERS), "filters")
        shared.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path}/shared-{self.version + 1}")
        self.version += 1
        if filters is None or filters.where("filter is null").count():  # new, or a shard is full
            if filters is not None:
                keys = self._held(self._changes()).select(*KEY)
            shards = max(math.ceil(keys.count() / KEYS_PER_SHARD), 1)
            every = self.spark.range(shards).select(F.col("id").cast("int").alias("shard"))
            sharded = keys.withColumn("shard", F.pmod("key_b", F.lit(shards)).cast("int")).groupBy("shard")
            filters = sharded.cogroup(every.groupBy("shard")).applyInArrow(_built, _FILTERS)
        filters.write.mode("overwrite").parquet(f"{self.path}/filters-{self.version}")


def _counted(held: DataFrame) -> DataFrame:
    """How many documents hold each line, and the smallest of them."""
    return held.groupBy(*KEY).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))


def without_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """`docs` with each line that several documents of `index` hold dropped
    from all but the one with the smallest doc_id, and two more columns:
    `n_lines`, before that, and `n_dropped`.

    Lines are cut at \\n; null and empty texts are one empty line, and the text that is left is never null. A
    document that repeats a line within itself keeps or loses all of them.
    Needs a unique `doc_id`; other columns are returned as they are, but for
    those named like the two new ones, which these replace.
    """
    shared = index.shared_lines()
    held = index.spark.read.schema(_KEYS).parquet(*[f"{index.path}/changes-{v}" for v in range(1, index.version + 1)])
    drops = (
        held.join(shared, KEY)
        .where("doc_id <> first_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(*KEY)).alias("drops"))
    )
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    kind = rows.schema["others"].dataType.simpleString()
    done = rows.join(drops, "doc_id", "left").mapInArrow(
        _rewritten, f"doc_id bigint, text string, n_lines bigint, n_dropped bigint, others {kind}"
    )
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*[F.col(f"others.`{c}`") if c in others else F.col(c) for c in own], "n_lines", "n_dropped")


def _keys_of(text: bytes) -> list[bytes | None]:
    """The hash of each line's key; None for those too short to count."""
    return [
        xxhash.xxh3_128_digest(k)
        if len(k := line.strip()) >= 4 * LEAST_LENGTH or len(k) >= LEAST_LENGTH <= len(k.decode())
        else None
        for line in text.lower().split(b"\n")
    ]


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        doc_ids, found = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            own = set(_keys_of((text or "").encode())) - {None}
            doc_ids += [doc_id] * len(own)
            found += own
        pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc_id", *KEY]
        )


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts, n_lines, n_dropped = [], [], []
        for text, drops in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist(), strict=True):
            text = text or ""
            lines = text.count("\n") + 1
            if drops:
                gone = {np.array([d["key_a"], d["key_b"]], np.int64).tobytes() for d in drops}
                kept = [x for x, k in zip(text.split("\n"), _keys_of(text.encode()), strict=True) if k not in gone]
                text = "\n".join(kept)
            texts.append(text)
            n_lines.append(lines)
            n_dropped.append(lines - len(kept) if drops else 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_lines), pa.array(n_dropped), batch.column("others")],
            ["doc_id", "text", "n_lines", "n_dropped", "others"],
        )


def _filter_of(part: pa.Table) -> tuple[int, CuckooFilter]:
    return part.column("shard")[0].as_py(), CuckooFilter(part.column("filter")[0].as_py())


def _numbers(keys: pa.Table) -> np.ndarray:
    return keys.column("key_a").to_numpy().view(np.uint64) if keys.num_rows else np.zeros(0, np.uint64)


def _shard(shard: int, data: bytes | None) -> pa.Table:
    return pa.table([pa.array([shard], pa.int32()), pa.array([data], pa.binary())], ["shard", "filter"])


def _known(keys: pa.Table, part: pa.Table) -> pa.Table:
    return keys.select(KEY).filter(pa.array(_filter_of(part)[1].contains(_numbers(keys))))


def _adds(keys: pa.Table, part: pa.Table) -> pa.Table:
    shard, held = _filter_of(part)
    return _shard(shard, held.data if held.add(_numbers(keys)) else None)


def _removes(keys: pa.Table, part: pa.Table) -> pa.Table:
    shard, held = _filter_of(part)
    held.remove(_numbers(keys))
    return _shard(shard, held.data)


def _built(keys: pa.Table, part: pa.Table) -> pa.Table:
    return _shard(part.column("shard")[0].as_py(), CuckooFilter.of(_numbers(keys)).data)
