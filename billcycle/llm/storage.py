"""Intermediate tables in the folder that a cluster's machines share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers each that may be sent to every task: about 50 MB.
SENT_ROWS = 1_000_000


def work_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the session's `spark.checkpoint.dir`, or
    under the warehouse folder where that setting is absent."""
    base = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/work"
    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df`, computed once, written as Parquet to a new shared folder and read
    back. Later steps neither repeat the work nor depend on the executors
    that did it."""
    spark = df.sparkSession
    path = f"{work_folder(spark, name)}/{name}.parquet"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, name: str) -> DataFrame:
    """`df`, a table of ids, computed once for a join with large rows. Up to
    `SENT_ROWS` rows are sent to every task, so that the large rows stay where
    they are; with more, Spark shuffles both sides."""
    df = saved(df, name)
    return F.broadcast(df) if df.count() <= SENT_ROWS else df
