"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that it can reach, for every
    node of `links` (columns `a` and `b`, in any order, repeats allowed).

    Each round alternates two rewritings of the links that keep what is
    connected: every node passes its larger neighbours to the smallest one it
    knows, then the smaller ones. Paths shrink fast, so the number of rounds
    grows with the logarithm of the longest one. Links only ever meet in
    shuffles; each round is written to the shared folder, which cuts lineage.
    """
    # what is joined is written first, so that Spark can split the links of a node with very many
    links = saved(_oriented(links.select("a", "b")), "links")
    before = None
    while True:
        links = saved(_small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state


def _oriented(links: DataFrame) -> DataFrame:
    """Larger end first, without loops and repeats."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
    return _oriented(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = saved(links.groupBy("a").agg(F.min("b").alias("m")), "least")
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _oriented(moved.unionByName(least.select("a", F.col("m").alias("b"))))
