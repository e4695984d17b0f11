"""Why an account's bill differs from the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lines equal in these are the same line.
SAME_LINE = (
    "rule_id",
    "policy_term_id",
    "policy_reference",
    "transaction_reference",
    "transaction_amount",
    "receivable_type",
    "invoice_amount",
)


def invoice_line_changes(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose number differs between an account's consecutive runs.

    `runs` has `run_id`, `account_id` and `invoice_date`, by which an account's
    runs follow each other; `lines` has `run_id` and the columns of `SAME_LINE`.
    Each line is entered twice, as its run's own and as one that the next run is
    compared with; so no two bills are joined. Few lines of a run are the same:
    they are counted only after equal ones are dealt to the same task.
    """
    order = Window.partitionBy("account_id").orderBy(F.col("invoice_date").asc_nulls_first(), "run_id")
    runs = runs.select("run_id", "account_id", F.lag("run_id").over(order).alias("previous_run_id"))
    runs = runs.where("previous_run_id is not null")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    entries = F.array(
        F.struct(F.col("run_id").alias("run_id"), none.alias("before"), one.alias("now")),
        F.struct(F.col("next_run_id").alias("run_id"), one.alias("before"), none.alias("now")),
    )
    following = runs.select(F.col("previous_run_id").alias("run_id"), F.col("run_id").alias("next_run_id"))
    entered = lines.join(following, "run_id", "left").select(*SAME_LINE, F.explode(entries).alias("e")).select("e.*", *SAME_LINE)
    dealt = entered.where("run_id is not null").repartition("run_id", *SAME_LINE)
    changed = dealt.groupBy("run_id", *SAME_LINE).agg(F.sum("before").alias("lines_before"), F.sum("now").alias("lines_now"))
    return changed.where("lines_before <> lines_now").join(runs, "run_id").select(
        "run_id", "previous_run_id", "account_id", *SAME_LINE, "lines_before", "lines_now"
    )
