"""A table kept current by replacing the rows of some accounts at a time.

Each revision is a folder with the new rows of the accounts that it covers and
a list of those accounts; a row in the table's log makes it valid. Readers take
each account's rows from the newest revision that covers it. A revision may
also be whole: it covers every account, and readers start from the newest one.

A job stopped before the log entry leaves the table as it was. Nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_log"
_LOG_SCHEMA = "number bigint, folder string, is_whole boolean, basis string"


@dataclass(frozen=True)
class Revision:
    number: int
    folder: str
    is_whole: bool
    basis: str | None


def revisions(spark: SparkSession, target: str) -> list[Revision]:
    """The valid revisions from the newest whole one on, oldest first."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{target}/{_LOG}").orderBy("number").collect()
    except Exception as exc:  # the log does not exist before the first revision
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    found = [Revision(**row.asDict()) for row in log]
    whole = max(i for i, r in enumerate(found) if r.is_whole)
    return found[whole:]


def add_revision(
    target: str, number: int, rows: DataFrame, basis: str, accounts: DataFrame | None = None
) -> None:
    """Make `rows` valid for `accounts` (`account_id`), or for all if none are
    given. `basis` says what else the rows were computed from."""
    spark, folder = rows.sparkSession, f"revision-{number}-{uuid.uuid4().hex}"
    rows.withColumn("revision", F.lit(number).cast("bigint")).write.parquet(f"{target}/{folder}/rows")
    if accounts is not None:
        accounts.select("account_id", F.lit(number).cast("bigint").alias("revision")).write.parquet(f"{target}/{folder}/accounts")
    entry = spark.createDataFrame([(number, folder, accounts is None, basis)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{target}/{_LOG}")


def read_current(spark: SparkSession, target: str, account: str) -> DataFrame:
    """The current rows; `account` is the column that says whose they are."""
    valid = revisions(spark, target)
    rows = spark.read.parquet(*[f"{target}/{r.folder}/rows" for r in valid])
    if len(valid) > 1:
        later = spark.read.parquet(*[f"{target}/{r.folder}/accounts" for r in valid[1:]])
        later = later.groupBy("account_id").agg(F.max("revision").alias("newest"))
        is_old = rows[account].eqNullSafe(later["account_id"]) & (rows["revision"] < later["newest"])
        rows = rows.join(later, is_old, "left_anti")
    return rows.drop("revision")
