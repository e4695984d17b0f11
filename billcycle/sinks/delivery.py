"""Delivering results to a folder so that reruns are safe.

A delivery writes its rows into a new attempt folder inside the target
(`attempt-<id>`). Spark commits the folder only when every task has
finished, and only then is the attempt recorded in the target's manifest
(`_manifest`, a Parquet table that is only ever appended to, one row per
committed attempt). Readers take the newest recorded attempt.

So a job stopped at any point leaves either no new manifest row (readers
still see the previous complete delivery, or nothing) or a complete one;
rerunning it writes a fresh attempt. Nothing is overwritten or deleted: an
abandoned attempt folder is simply never recorded.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def _attempt_path(target: str, attempt: str) -> str:
    return f"{target.rstrip('/')}/attempt-{attempt}"


def deliver(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write `df` as one complete delivery under `target`; returns its path."""
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    path = _attempt_path(target, attempt)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    committed = datetime.now(timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame(
        [(attempt, committed)], "attempt string, committed_at timestamp_ntz"
    )
    record.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/{MANIFEST}")
    return path


def latest_delivery(spark: SparkSession, target: str) -> str | None:
    """Path of the newest complete delivery under `target`, or None."""
    try:
        manifest = spark.read.parquet(f"{target.rstrip('/')}/{MANIFEST}")
    except Exception as exc:  # the manifest does not exist before the first delivery
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = manifest.orderBy(F.col("committed_at").desc(), F.col("attempt").desc()).first()
    return None if row is None else _attempt_path(target, row["attempt"])


def read_delivered(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """The rows of the newest complete delivery under `target`. Given the
    written schema, partition columns keep their types (a partition value in
    a folder name would otherwise be inferred, e.g. as a time zone aware
    timestamp)."""
    path = latest_delivery(spark, target)
    if path is None:
        raise FileNotFoundError(f"no complete delivery under {target}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """The folder for the job `name`: a lasting one under the setting
    `spark.billcycle.dir`, where a restarted job finds its progress and readers
    its deliveries, or, where that is unset, a new one under the cluster's
    `spark.checkpoint.dir`. Every executor must reach either."""
    lasting = spark.conf.get("spark.billcycle.dir", None)
    if lasting:
        return f"{lasting.rstrip('/')}/{name}"
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return f"{base.rstrip('/')}/billcycle/{name}-{uuid.uuid4().hex}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """`df`, computed once, written to a new shared folder and read back, so
    that later steps neither repeat the work nor depend on who did it."""
    path = f"{shared_work_dir(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
