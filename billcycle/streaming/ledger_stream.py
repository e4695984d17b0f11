"""Keeping invoice lines current while ledger rows arrive as streams.

Ledger tables that grow continuously (bill items, installments, credit and
payment allocations, payment reversals, write-offs and their reversals) are
read with Structured Streaming from folders where new Parquet files land, in
any order and split any way. Each stream appends its rows to a landed copy
of the table through Spark's file sink, which commits every micro-batch
exactly once and resumes from its checkpoint after a stop, so a restart
neither loses nor repeats rows. No watermark is set: a row is never dropped
for being late.

After the streams have taken in what has arrived, the accounts that the new
rows can change are found by following the billing rules' joins. Only their
lines are worked out again, from the part of the ledger that they depend on,
and replace those accounts' rows in the table of current lines. A late row
therefore changes earlier results: a line may appear, change or vanish.

The tables that are read whole, the billing period and the code that reversals
take from the ledger's first installment bear on every account. When one of
these changes, all lines are worked out again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from billcycle.operators.lookups import global_schedule_code
from billcycle.operators.runs import EXAMPLE_PERIOD, InvoiceParams, invoice_runs
from billcycle.plans.installments import backdated_installments
from billcycle.plans.invoice import invoice_line_items
from billcycle.sinks.delivery import shared_work_dir
from billcycle.sinks.revisions import add_revision, read_current, revisions
from billcycle.sources.schema import BILLING_SCHEMAS, STREAMED_TABLES, TABLE_NAMES
from billcycle.sources.tables import BillingTables, check_part_files, conform, read_table, table_path
from billcycle.streaming.touched_accounts import ledger_of, touched_accounts

#: Revisions after which the table of current lines is written whole again.
MOST_REVISIONS = 50

#: Files may carry any modification time, as copies and replayed archives do.
#: Spark would otherwise ignore those a week older than the newest, without an error.
ANY_AGE = "36500d"


def stream_path(source: str, table: str) -> str:
    """Path pattern the file stream source watches for `table` under
    `source`: the `<table>.parquet` file or folder of part files."""
    return f"{source.rstrip('/')}/{table}.[p]arquet"


def land_streams(
    spark: SparkSession,
    inbox: str,
    landing: str,
    checkpoints: str,
    tables: Iterable[str] = STREAMED_TABLES,
    revision: int = 0,
) -> None:
    """Take every file that has arrived in `inbox` for `tables` into the
    landed tables under `landing`, then stop. Progress is kept under
    `checkpoints`; running again takes in only what arrived since. Rows are
    landed under the number of the `revision` that they will first count in.

    A file that lacks a declared column stops this with `SchemaMismatch`
    before anything is taken in; Spark would fill the column with NULL.
    """
    for table in tables:
        check_part_files(spark, table, stream_path(inbox, table))
    queries = []
    for table in tables:
        rows = (
            spark.readStream.schema(BILLING_SCHEMAS[table])
            .option("maxFileAge", ANY_AGE)
            .parquet(stream_path(inbox, table))
        )
        queries.append(
            rows.withColumn("revision", F.lit(revision))
            .writeStream.format("parquet")
            .partitionBy("revision")
            .option("checkpointLocation", f"{checkpoints.rstrip('/')}/{table}")
            .trigger(availableNow=True)
            .queryName(f"land_{table}")
            .start(f"{landing.rstrip('/')}/{table}")
        )
    for q in queries:
        q.awaitTermination()


def _landed(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """A landed table with the `revision` that each row arrived for. Only committed micro-batches are visible."""
    schema = StructType([*BILLING_SCHEMAS[table].fields, StructField("revision", IntegerType())])
    try:
        return spark.read.schema(schema).parquet(f"{landing.rstrip('/')}/{table}")
    except Exception as exc:  # nothing has landed for this table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def landed_tables(
    spark: SparkSession, landing: str, reference: str, streamed: Iterable[str] = STREAMED_TABLES
) -> BillingTables:
    """The billing tables with streamed ones read from `landing` and the rest from `reference`."""
    streamed = set(streamed)
    return BillingTables(
        **{
            name: conform(name, _landed(spark, landing, name)) if name in streamed else read_table(spark, reference, name)
            for name in TABLE_NAMES
        }
    )


def _basis(spark: SparkSession, reference: str, tables: Iterable[str], params: InvoiceParams) -> str:
    """Changes when a file of the tables that are read whole does, or the period."""
    parts = [repr(params)]
    for name in sorted(set(TABLE_NAMES) - set(tables)):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(reference, name))
        files = files.select(F.xxhash64("path", "length", "modificationTime").alias("file"))
        parts.append(f"{name} {files.agg(F.count('*'), F.bit_xor('file')).first()[:]}")
    return "; ".join(parts)


def refresh_current(
    spark: SparkSession,
    inbox: str,
    reference: str,
    state: str,
    compute: Callable[[BillingTables, DataFrame], DataFrame],
    account: str,
    params: InvoiceParams = EXAMPLE_PERIOD,
    tables: Iterable[str] = STREAMED_TABLES,
) -> DataFrame:
    """Land what has arrived, work out with `compute` (tables and runs) the
    rows of the accounts that it can change, and return the current rows of
    all accounts. `account` is the column that says whose a row is."""
    tables = tuple(tables)
    base = state.rstrip("/")
    landing, target = f"{base}/landed", f"{base}/lines"
    done = revisions(spark, target)
    number = done[-1].number + 1 if done else 0
    land_streams(spark, inbox, landing, f"{base}/checkpoints", tables, number)
    t, basis = landed_tables(spark, landing, reference, tables), _basis(spark, reference, tables, params)
    runs = invoice_runs(t.billing_accounts, params)
    new = {name: _landed(spark, landing, name).where(F.col("revision") >= number).drop("revision") for name in tables}
    new = {name: rows for name, rows in new.items() if not rows.isEmpty()}
    if done and done[-1].basis == basis and not new:
        return read_current(spark, target, account)
    before = t.replace(item_schedules=_landed(spark, landing, "item_schedules").where(F.col("revision") < number))
    if (
        not done
        or len(done) >= MOST_REVISIONS
        or done[-1].basis != basis
        or ("item_schedules" in new and global_schedule_code(before).first() != global_schedule_code(t).first())
    ):
        add_revision(target, number, compute(t, runs), basis)
        return read_current(spark, target, account)
    work = f"{base}/touched/{uuid4().hex}"
    touched_accounts(t, new).write.parquet(work)
    touched = spark.read.parquet(work)
    own_runs = runs.join(touched, runs["run_account_id"] == touched["account_id"], "left_semi")
    add_revision(target, number, compute(ledger_of(t, touched), own_runs), basis, touched)
    return read_current(spark, target, account)


def current_invoice_lines(
    spark: SparkSession,
    inbox: str,
    reference: str,
    state: str,
    params: InvoiceParams = EXAMPLE_PERIOD,
) -> DataFrame:
    """Invoice lines over everything that has arrived so far."""
    return refresh_current(spark, inbox, reference, state, invoice_line_items, "run_account_id", params)


LATE_POSTING_TABLES = ("bill_items", "item_schedules")


def current_late_postings(
    spark: SparkSession,
    inbox: str,
    reference: str,
    state: str,
    params: InvoiceParams = EXAMPLE_PERIOD,
) -> DataFrame:
    """Back-dated installment lines over the items and installments that
    have arrived so far."""

    return refresh_current(
        spark, inbox, reference, state, backdated_installments, "account_id", params, LATE_POSTING_TABLES
    )


def invoice_lines_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream the ledger tables of `source` and return the current lines."""
    state = shared_work_dir(spark, "invoice_lines_stream")
    return current_invoice_lines(spark, source, source, state)


def late_postings_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream items and installments of `source`; return back-dated lines."""
    state = shared_work_dir(spark, "late_postings_stream")
    return current_late_postings(spark, source, source, state)
