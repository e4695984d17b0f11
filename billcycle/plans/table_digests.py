"""Comparing two copies of a table without reading again what agrees.

For each copy, digests of key ranges are saved once: of ranges of a thousand
keys and of a million. Ranges of a million are compared first, then those of
a thousand within the ones that differ, and only there rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.sinks.delivery import kept

WIDTHS = (1_000_000, 1_000)
#: Up to this many differing ranges are read through filters that reach the files.
_FILTERS = 200


def _range(key: Column, width: int) -> Column:
    """The first key of the range."""
    return key - F.pmod(key, F.lit(width))


def range_digests(table: DataFrame, key: str) -> DataFrame:
    """`width`, `first` (the range's first key), `n` and two sums of row hashes.

    Every column counts, and so does which ones are null. Sums don't depend on
    the rows' order, but on how often each occurs. `key` is whole and never null.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in table.columns])
    row = F.xxhash64(nulls, *table.columns)
    hashed = table.select(F.col(key).alias("key"), row.alias("a"), F.xxhash64(row, nulls).alias("b"))

    def digest(rows: DataFrame, width: int, n: Column) -> DataFrame:
        grouped = rows.groupBy(F.lit(width).alias("width"), _range(F.col("key"), width).alias("first"))
        return grouped.agg(n.alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in "ab"])

    wide, narrow = WIDTHS
    leaves = kept(digest(hashed, narrow, F.count("*")), "range_digests")
    return leaves.unionByName(digest(leaves.withColumnRenamed("first", "key"), wide, F.sum("n")))


def differing_ranges(source: DataFrame, copy: DataFrame) -> DataFrame:
    """`first`, the first keys of the narrowest ranges whose digests differ."""
    found = None
    for width in WIDTHS:
        a, b = (side.where(F.col("width") == width).drop("width") for side in (source, copy))
        if found is not None:
            a, b = (
                side.join(found, _range(side["first"], WIDTHS[0]) == found["wide"], "left_semi") for side in (a, b)
            )
        both = a.withColumn("sign", F.lit(1)).unionByName(b.withColumn("sign", F.lit(-1)))
        same = both.groupBy("first", "n", "a", "b").agg(F.sum("sign").alias("sign"))
        ranges = same.where("sign <> 0").select("first").distinct()
        found = ranges.withColumnRenamed("first", "wide")
    return ranges


def differing_keys(source: DataFrame, copy: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """`key`, `source_rows` and `copy_rows` of keys whose rows differ between the
    two, looking only at `ranges`. Rows are compared as bags, null equal to null."""
    ranges = kept(ranges, "differing_ranges")
    width = WIDTHS[-1]
    few = [r.first for r in ranges.limit(_FILTERS + 1).collect()]
    if not few:
        few, within = [], F.lit(False)
    elif len(few) <= _FILTERS:
        within = reduce(or_, [F.col(key).between(first, first + width - 1) for first in few])
    else:
        within = F.lit(True)

    def read(table: DataFrame, is_source: int) -> DataFrame:
        rows = table.where(within)
        if len(few) > _FILTERS:
            rows = rows.join(ranges, _range(F.col(key), width) == ranges["first"], "left_semi")
        return rows.withColumns({"_source": F.lit(is_source), "_copy": F.lit(1 - is_source)})

    rows = read(source, 1).unionByName(read(copy, 0)).groupBy(*source.columns)
    rows = rows.agg(F.sum("_source").alias("source_rows"), F.sum("_copy").alias("copy_rows"))
    return (
        rows.groupBy(key)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("copy_rows").alias("copy_rows"),
            F.bool_or(F.col("source_rows") != F.col("copy_rows")).alias("_differs"),
        )
        .where("_differs")
        .drop("_differs")
    )
