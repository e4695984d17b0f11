"""Data-quality reports over the billing tables.

- `repeated_row_report`: per table, rows, distinct rows (every column
  compared exactly, NULL equal to NULL) and first-column values that occur
  more than once. Each table is reduced by its own aggregation; only the
  one-row summaries are stacked.
- `code_value_profile`: per code column, how stored spellings collapse once
  case and trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import norm_code
from billcycle.sources.tables import BillingTables

# Code columns of each table whose spellings are profiled.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "policy_terms": ("term_status", "hold_type"),
    "bill_items": ("receivable_type", "transaction_type"),
    "item_schedules": ("installment_type", "transaction_type", "invoice_status", "closed_indicator"),
    "credit_allocations": ("allocation_status",),
    "payment_allocations": ("allocation_type", "expiration_reason"),
    "charges": ("invoice_status", "charge_type"),
    "write_offs": ("source_type", "write_off_type"),
    "code_lists": ("code",),
}


def _table_repeats(name: str, df: DataFrame) -> DataFrame:
    """One-row summary of `df`: rows, distinct rows, repeated first-column
    values. Two aggregations (by all columns, by the first column) are
    stacked and folded into one row per table."""
    first = df.columns[0]
    per_row = (
        df.groupBy(*df.columns)
        .count()
        .agg(F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            F.lit(name).alias("table_name"),
            "row_count",
            "distinct_rows",
            F.lit(None).cast("bigint").alias("repeated_first_column"),
        )
    )
    per_first = (
        df.where(F.col(first).isNotNull())
        .groupBy(first)
        .count()
        .agg(F.count(F.when(F.col("count") >= 2, 1)).alias("repeated_first_column"))
        .select(
            F.lit(name).alias("table_name"),
            F.lit(None).cast("bigint").alias("row_count"),
            F.lit(None).cast("bigint").alias("distinct_rows"),
            "repeated_first_column",
        )
    )
    return (
        per_row.unionByName(per_first)
        .groupBy("table_name")
        .agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.sum("repeated_first_column"), F.lit(0)).cast("bigint").alias("repeated_first_column"),
        )
    )


def repeated_row_report(t: BillingTables) -> DataFrame:
    out = None
    for name, df in t.items():
        part = _table_repeats(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def code_value_profile(t: BillingTables) -> DataFrame:
    frames = dict(t.items())
    out = None
    for table, cols in CODE_COLUMNS.items():
        df = frames[table]
        for col in cols:
            part = (
                df.select(F.col(col).alias("stored"))
                .groupBy(norm_code("stored").alias("code"))
                .agg(
                    F.count_distinct("stored").alias("spellings"),
                    F.count(F.lit(1)).alias("row_count"),
                )
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    "code",
                    F.col("spellings").cast("bigint"),
                    F.col("row_count").cast("bigint"),
                )
            )
            out = part if out is None else out.unionByName(part)
    return out
