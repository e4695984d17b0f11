"""Code lookups that give each invoice line its description.

- `first_schedule_code`: one transaction type per bill item, taken from one
  of its installments (the one with the lowest schedule id).
- `global_schedule_code`: one transaction type from the whole installment
  table (again the lowest schedule id).
- `code_descriptions`: one description per code (the smallest stored one;
  NULL only when every stored description is NULL).

All three are grouped aggregates with map-side partial aggregation, not
windows, so no partition of the installment table is sorted whole. Codes
are given in canonical spelling (upper case, trailing spaces removed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import norm_code
from billcycle.sources.tables import BillingTables


def first_schedule_code(t: BillingTables) -> DataFrame:
    """item_id and the code of its lowest-id installment."""
    return t.item_schedules.groupBy("item_id").agg(
        F.min_by(norm_code("transaction_type"), F.col("schedule_id")).alias("code")
    )


def global_schedule_code(t: BillingTables) -> DataFrame:
    """Exactly one row: the code of the lowest-id installment (NULL if none)."""
    return t.item_schedules.agg(
        F.min_by(norm_code("transaction_type"), F.col("schedule_id")).alias("code")
    )


def code_descriptions(t: BillingTables) -> DataFrame:
    """One row per canonical code: code and one of its stored descriptions."""
    return (
        t.code_lists.select(norm_code("code").alias("code"), "description")
        .groupBy("code")
        .agg(F.min("description").alias("description"))
    )


def describe_lines(lines: DataFrame, t: BillingTables, code_col: str = "code") -> DataFrame:
    """Left-join the description of `code_col`; an unknown or NULL code keeps
    the line with a NULL description. The code list has a fixed size, so the
    planner broadcasts it when its measured size allows."""
    d = code_descriptions(t).select(
        F.col("code").alias("_desc_code"), F.col("description").alias("_description")
    )
    return (
        lines.join(d, lines[code_col] == d["_desc_code"], "left")
        .drop("_desc_code")
        .withColumnRenamed("_description", "description")
    )
