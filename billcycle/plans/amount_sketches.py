"""Distributions of issued amounts over any span of months, from one saved summary a month.

A month's summary is a quantile sketch of its amounts. It has at most a few ten
thousand of them, however many lines the month has, and sketches of several
months merge into one of the same size. So a span costs as much as its months,
not as its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rank errors shrink with this size. 2000 keeps them below 0.2 % of the lines in 99 of 100 sketches.
SKETCH_SIZE = 2000
#: Amounts are held as whole ten-thousandths.
_UNITS = 10_000


def monthly_sketches(issued: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """`month`, `lines` and `sketch` of the invoice lines `issued` (`invoice_date`, `invoice_amount`; rows without either are left out)."""
    rows = issued.where("invoice_date is not null and invoice_amount is not null").select(
        F.trunc("invoice_date", "month").alias("month"), (F.col("invoice_amount") * _UNITS).cast("bigint").alias("units")
    )
    return rows.groupBy("month").agg(F.count("*").alias("lines"), F.kll_sketch_agg_bigint("units", size).alias("sketch"))


def amounts_by_span(sketches: DataFrame) -> DataFrame:
    """For every first and last month of `sketches`, the number of lines between
    them and amounts close to the median and the 90th and 99th percentile."""
    months = sketches.select("month")
    spans = months.select(F.col("month").alias("first_month")).join(
        months.select(F.col("month").alias("last_month")), F.col("first_month") <= F.col("last_month")
    )  # a pair for each two months, not lines
    within = spans.join(sketches, F.col("month").between(F.col("first_month"), F.col("last_month")))
    merged = within.groupBy("first_month", "last_month").agg(
        F.sum("lines").alias("lines"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )

    def amount(rank: float) -> F.Column:
        return (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast("decimal(19,0)") / _UNITS).cast("decimal(19,4)")

    return merged.select(
        "first_month", "last_month", "lines", amount(0.5).alias("p50"), amount(0.9).alias("p90"), amount(0.99).alias("p99")
    )
