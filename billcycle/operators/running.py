"""Running totals that split a very large account over many tasks.

A window over an account puts all its rows into one task. Here each account's
rows are cut by month: the months' totals give every month its start, and only
the rows of one month are summed in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for the month of rows without a time, which come last.
NO_MONTH = "9999-12-01"


def month_of(time: str) -> Column:
    return F.coalesce(F.trunc(time, "month"), F.lit(NO_MONTH).cast("date"))


def running_total(df: DataFrame, amount: str, order: Sequence[str | Column], name: str) -> DataFrame:
    """`df` with `name`, the sum of `amount` over the rows of its `account_id` up to
    and including it, by `month` and then `order`, which must set rows apart."""
    months = df.groupBy("account_id", "month").agg(F.sum(amount).alias("_month_total"))
    earlier = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("account_id", "month", F.coalesce(F.sum("_month_total").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("account_id", "month").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_in_month", F.sum(amount).over(so_far))
        .join(months, ["account_id", "month"])
        .withColumn(name, F.col("_before") + F.col("_in_month"))
        .drop("_before", "_in_month")
    )
