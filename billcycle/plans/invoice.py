"""Invoice lines: every rule's lines for every run, in one job.

`rule_lines` stacks the thirteen rules into one line shape (a bag union; no
line is deduplicated, since two identical lines are two charges).
Installment and credit lines take their reference, effective date and
receivable type from the bill item; write-off lines bill their own amount;
charge lines carry constants. Descriptions are looked up once for all
lines that have a code.

`invoice_line_items` then applies the account guard: a line stays only if
the account it names is the run's account. Credit lines name the credit
item's account and charge reversals the write-off's, so a line booked
across accounts appears on no invoice; `account_guard_drops` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.money import money
from billcycle.operators.lookups import describe_lines
from billcycle.operators.runs import RUN_KEY
from billcycle.plans.credits import credit_rows
from billcycle.plans.installments import installment_rows
from billcycle.plans.service_charge import service_charge_rows
from billcycle.plans.write_offs import (
    charge_write_off_reversals,
    charge_write_offs,
    installment_write_off_reversals,
    installment_write_offs,
)
from billcycle.sources.tables import BillingTables

ALL_RULES = tuple(f"R{k:02d}" for k in range(13))

# Line type printed for each rule.
LINE_TYPES = {
    "R00": "Z",
    "R01": "IS", "R02": "IS", "R03": "IS", "R04": "IS",
    "R05": "CR", "R06": "CR", "R07": "CR", "R08": "CR",
    "R09": "WO", "R10": "WR", "R11": "WO", "R12": "WR",
}

PUBLISHED_COLS = (
    "run_account_id",
    "rule_id",
    "line_type",
    "account_id",
    "policy_term_id",
    "policy_reference",
    "transaction_reference",
    "transaction_amount",
    "effective_date",
    "receivable_type",
    "invoice_amount",
    "description",
)

LINE_COLS = (*RUN_KEY, *PUBLISHED_COLS[1:], "line_item_id", "schedule_id")


def _line_type() -> Column:
    out = None
    for rule, kind in LINE_TYPES.items():
        out = (F.when if out is None else out.when)(F.col("rule_id") == rule, F.lit(kind))
    return out


def _coded_lines(t: BillingTables, runs: DataFrame) -> DataFrame:
    """R01-R10 in line shape with the `code` their description comes from."""
    inst = installment_rows(t, runs).select(
        *RUN_KEY,
        "rule_id",
        "account_id",
        "policy_term_id",
        "policy_reference",
        "transaction_reference",
        "transaction_amount",
        "effective_date",
        "receivable_type",
        "invoice_amount",
        "code",
        F.col("item_id").alias("line_item_id"),
        "schedule_id",
    )
    cred = credit_rows(t, runs).select(*inst.columns[:-2], F.col("item_id").alias("line_item_id"), "schedule_id")
    wo = installment_write_offs(t, runs).select(
        *RUN_KEY,
        F.lit("R09").alias("rule_id"),
        "account_id",
        "policy_term_id",
        "policy_reference",
        F.lit("").alias("transaction_reference"),
        F.col("invoice_amount").alias("transaction_amount"),
        F.col("requested_at").alias("effective_date"),
        "receivable_type",
        "invoice_amount",
        F.lit("WO").alias("code"),
        F.col("write_off_id").alias("line_item_id"),
        "schedule_id",
    )
    wr = installment_write_off_reversals(t, runs).select(
        *RUN_KEY,
        F.lit("R10").alias("rule_id"),
        "account_id",
        "policy_term_id",
        "policy_reference",
        F.lit("").alias("transaction_reference"),
        F.col("invoice_amount").alias("transaction_amount"),
        "effective_date",
        "receivable_type",
        "invoice_amount",
        "code",
        F.col("reversal_id").alias("line_item_id"),
        "schedule_id",
    )
    return inst.unionByName(cred).unionByName(wo).unionByName(wr)


def described_lines(t: BillingTables, runs: DataFrame) -> DataFrame:
    """R01-R10 lines with `code` and `description`."""
    return describe_lines(_coded_lines(t, runs), t)


def _charge_lines(df: DataFrame, rule: str, item_col: str) -> DataFrame:
    return df.select(
        *RUN_KEY,
        F.lit(rule).alias("rule_id"),
        "account_id",
        "policy_term_id",
        "policy_reference",
        F.lit("").alias("transaction_reference"),
        F.col("invoice_amount").alias("transaction_amount"),
        F.lit(None).cast("timestamp_ntz").alias("effective_date"),
        "receivable_type",
        "invoice_amount",
        "description",
        F.col(item_col).alias("line_item_id"),
        F.col("charge_id").alias("schedule_id"),
    )


def rule_lines(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Lines of all thirteen rules before the account guard."""
    coded = described_lines(t, runs).drop("code")
    r11 = _charge_lines(charge_write_offs(t, runs), "R11", "write_off_id")
    r12 = _charge_lines(charge_write_off_reversals(t, runs), "R12", "reversal_id")
    r00 = service_charge_rows(t, runs).select(
        *RUN_KEY,
        F.lit("R00").alias("rule_id"),
        "account_id",
        "policy_term_id",
        "policy_reference",
        "transaction_reference",
        "transaction_amount",
        "effective_date",
        "receivable_type",
        "invoice_amount",
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("bigint").alias("line_item_id"),
        F.lit(None).cast("bigint").alias("schedule_id"),
    )
    lines = r00.unionByName(coded).unionByName(r11).unionByName(r12)
    return lines.withColumn("line_type", _line_type()).select(*LINE_COLS)


def guard_passes() -> Column:
    """The account guard: the line's account is the run's account."""
    return F.coalesce(F.col("account_id") == F.col("run_account_id"), F.lit(False))


def invoice_lines(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Guarded lines in line shape (run key, published columns, line ids)."""
    return rule_lines(t, runs).where(guard_passes())


def invoice_line_items(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Every line of every run's next invoice, published columns."""
    return invoice_lines(t, runs).select(*PUBLISHED_COLS)


def account_guard_drops(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Rule lines removed by the account guard."""
    return rule_lines(t, runs).where(~guard_passes()).select(
        "rule_id", "run_account_id", "account_id", "line_item_id", "schedule_id", "invoice_amount"
    )


def line_descriptions(t: BillingTables, runs: DataFrame) -> DataFrame:
    """The code and description shown on each R01-R10 line."""
    return (
        described_lines(t, runs)
        .select("rule_id", "run_account_id", "line_item_id", "schedule_id", "code", "description")
        .distinct()
    )


def rule_totals(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Per rule: lines and amount before and after the account guard; all
    thirteen rules are listed, with zeros when a rule produced nothing."""
    spark = t.spark
    lines = rule_lines(t, runs).withColumn("_kept", guard_passes())
    zero = F.lit(0).cast("decimal(19,4)")
    per_rule = lines.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("rule_lines"),
        money(F.sum("invoice_amount")).alias("rule_amount"),
        F.count(F.when(F.col("_kept"), 1)).alias("kept_lines"),
        money(F.sum(F.when(F.col("_kept"), F.col("invoice_amount")))).alias("kept_amount"),
    )
    ids = spark.createDataFrame([(r,) for r in ALL_RULES], "rule_id string")
    return ids.join(per_rule, "rule_id", "left").select(
        "rule_id",
        F.coalesce("rule_lines", F.lit(0)).cast("bigint").alias("rule_lines"),
        F.coalesce("rule_amount", zero).alias("rule_amount"),
        F.coalesce("kept_lines", F.lit(0)).cast("bigint").alias("kept_lines"),
        F.coalesce("kept_amount", zero).alias("kept_amount"),
    )


def invoice_totals(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Per billing account: number of lines, amount due and lines without an
    amount. Accounts without lines appear with zeros."""
    per_run = invoice_lines(t, runs).groupBy("run_account_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money(F.sum("invoice_amount")).alias("invoice_total"),
        F.count(F.when(F.col("invoice_amount").isNull(), 1)).alias("null_amount_lines"),
    )
    accounts = t.billing_accounts.select("account_id").distinct()
    zero = F.lit(0).cast("decimal(19,4)")
    return accounts.join(per_run, accounts["account_id"] == per_run["run_account_id"], "left").select(
        "account_id",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("invoice_total", zero).alias("invoice_total"),
        F.coalesce("null_amount_lines", F.lit(0)).cast("bigint").alias("null_amount_lines"),
    )


def invoice_amount_percentiles(t: BillingTables, runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per rule: exact line count and approximate median, 90th and 99th
    percentile of the line amounts. `accuracy` bounds the rank error at
    1/accuracy of the rule's lines; each percentile is one of the amounts."""
    lines = invoice_lines(t, runs).where(F.col("invoice_amount").isNotNull())
    q = F.percentile_approx("invoice_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "rule_id",
            "lines",
            F.col("_q")[0].cast("decimal(19,4)").alias("p50"),
            F.col("_q")[1].cast("decimal(19,4)").alias("p90"),
            F.col("_q")[2].cast("decimal(19,4)").alias("p99"),
        )
    )
