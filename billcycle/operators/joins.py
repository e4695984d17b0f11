"""The joins that bring each billing rule its rows.

Every rule family reads one join. The ledger tables share column names
(`account_id`, `policy_term_id`, `transaction_type`, ...), so each side is
first projected to side-qualified names: `item_*` for the bill item,
`schedule_*` for the installment, `term_*` for the policy term and `wo_*`
for the write-off. Projecting early also prunes the Parquet scans to the
columns a rule needs.

Joins to `runs` are equi-joins on the account. With packed runs a row is
multiplied only after all joins, and only if it passes the period's tests. With
a single literal period Catalyst folds the bounds and pushes them to the scans.
Installments, the largest table, are joined once, by item: what their items,
terms and runs add is put together before, and as the rows of a very large
account are dealt out by item, no task gets all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billcycle.functions.codes import norm_code, receivable_source_type
from billcycle.operators.runs import PERIODS, each_period, join_runs
from billcycle.sources.tables import BillingTables


def items_side(t: BillingTables) -> DataFrame:
    i = t.bill_items
    return i.select(
        F.col("item_id"),
        F.col("account_id").alias("item_account_id"),
        F.col("policy_term_id").alias("item_term_id"),
        F.col("effective_date").alias("item_effective_date"),
        F.col("posted_at").alias("item_posted_at"),
        F.col("item_amount"),
        F.col("original_amount").alias("item_original_amount"),
        F.col("receivable_type").alias("item_receivable_type"),
        F.col("transaction_type").alias("item_transaction_type"),
        F.col("transaction_reference").alias("item_transaction_reference"),
    )


def schedules_side(t: BillingTables) -> DataFrame:
    s = t.item_schedules
    return s.select(
        F.col("schedule_id"),
        F.col("item_id").alias("schedule_item_id"),
        F.col("account_id").alias("schedule_account_id"),
        F.col("policy_term_id").alias("schedule_term_id"),
        F.col("installment_date"),
        F.col("installment_type"),
        F.col("transaction_type").alias("schedule_transaction_type"),
        F.col("invoice_status"),
        F.col("first_invoice_id"),
        F.col("closed_indicator"),
        F.col("schedule_amount"),
        F.col("redistributed_amount"),
        F.col("written_off_amount"),
        F.col("closed_to_cash_amount"),
        F.col("closed_to_credit_amount"),
    )


def terms_side(t: BillingTables) -> DataFrame:
    return t.policy_terms.select(
        F.col("policy_term_id").alias("term_id"),
        F.col("policy_reference"),
        F.col("term_status"),
        F.col("hold_type"),
    )


def write_offs_side(t: BillingTables) -> DataFrame:
    return t.write_offs.select(
        F.col("write_off_id"),
        F.col("account_id").alias("wo_account_id"),
        F.col("policy_term_id").alias("wo_term_id"),
        F.col("source_id"),
        norm_code("source_type").alias("wo_source_type"),
        F.col("write_off_type"),
        F.col("requested_at"),
        F.col("original_amount").alias("wo_amount"),
    )


def reversals_side(t: BillingTables) -> DataFrame:
    return t.write_off_reversals.select(
        F.col("reversal_id"),
        F.col("write_off_id").alias("rv_write_off_id"),
        F.col("reversed_at"),
        F.col("amount").alias("reversal_amount"),
    )


def charges_side(t: BillingTables) -> DataFrame:
    return t.charges.select(
        F.col("charge_id"),
        F.col("account_id").alias("charge_account_id"),
        F.col("installment_date").alias("charge_due"),
        F.col("invoice_status").alias("charge_invoice_status"),
    )


def installment_join(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Installments of each run's account, with their bill item on the same
    account and the item's policy term.

    Inner joins throughout: an installment whose item is on another account,
    or whose item has no term, gives no row. Repeated installment rows stay.
    """
    return each_period(installments_of_runs(t, runs))


def installments_of_runs(
    t: BillingTables, runs: DataFrame, by_item: DataFrame | None = None, installments: DataFrame | None = None
) -> DataFrame:
    """`installment_join` with the runs as they are given, packed or not.

    `by_item` adds columns to items it has a row for, by `of_item_id` and `of_account_id`.
    `installments` are those to join, with other columns than `schedules_side` or fewer rows.
    With packed runs, `is_single` says that no other row of these has the same installment.
    """
    i = items_side(t)
    terms = terms_side(t)
    with_term = i.join(terms, i["item_term_id"] == terms["term_id"])
    billed = with_term.join(runs, with_term["item_account_id"] == runs["run_account_id"])
    if by_item is not None:
        same = (billed["item_id"] == by_item["of_item_id"]) & (billed["item_account_id"] == by_item["of_account_id"])
        billed = billed.join(by_item, same, "left").drop("of_item_id", "of_account_id")
    s = schedules_side(t) if installments is None else installments
    if PERIODS in runs.columns:
        # counted in the order in which the rows are joined, so at no further shuffle
        place = ["schedule_item_id", "schedule_account_id"]
        s = s.repartition(*place).withColumn("s_rows", F.count("*").over(Window.partitionBy(*place, "schedule_id")))
        billed = billed.withColumn("i_rows", F.count("*").over(Window.partitionBy("item_id", "item_account_id")))
    joined = s.join(
        billed, (s["schedule_item_id"] == billed["item_id"]) & (s["schedule_account_id"] == billed["item_account_id"])
    )
    if PERIODS in runs.columns:
        joined = joined.withColumn("is_single", (F.col("s_rows") == 1) & (F.col("i_rows") == 1)).drop("s_rows", "i_rows")
    return joined


def credit_join(t: BillingTables, runs: DataFrame, allocations: DataFrame | None = None) -> DataFrame:
    """Credit allocations of each run's account, their credit item (any
    account), the destination installment (any account) and that
    installment's policy term. Repeated allocation or installment rows
    multiply, as a join does."""
    c = (allocations if allocations is not None else t.credit_allocations).select(
        F.col("item_id").alias("credit_item_id"),
        F.col("destination_id"),
        F.col("account_id").alias("allocation_account_id"),
        F.col("allocation_status"),
        F.col("amount").alias("allocation_amount"),
    )
    i = items_side(t)
    with_item = c.join(i, c["credit_item_id"] == i["item_id"])
    s = schedules_side(t)
    with_sched = with_item.join(s, with_item["destination_id"] == s["schedule_id"])
    terms = terms_side(t)
    with_term = with_sched.join(terms, with_sched["schedule_term_id"] == terms["term_id"])
    return join_runs(with_term, runs, "allocation_account_id")


def write_off_join(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Write-offs matched to installments by source id and by the source type
    the installment implies (IS with a policy term, CH without), with the
    installment's bill item on the run's account and the item's term.

    The write-off table is joined first: few installments carry write-offs,
    so the wide installment rows are cut down before the later joins.
    """
    w = write_offs_side(t)
    s = schedules_side(t).withColumn("implied_type", receivable_source_type("schedule_term_id"))
    matched = w.join(
        s,
        (w["source_id"] == s["schedule_id"]) & (w["wo_source_type"] == s["implied_type"]),
    )
    i = items_side(t)
    with_item = matched.join(i, matched["schedule_item_id"] == i["item_id"])
    terms = terms_side(t)
    with_term = with_item.join(terms, with_item["item_term_id"] == terms["term_id"])
    return join_runs(with_term, runs, "item_account_id")


def write_off_reversal_join(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Reversals of installment (IS) write-offs, with the installment (which
    must have a policy term), its bill item on the run's account, and the
    write-off's own policy term."""
    w = write_offs_side(t).where(F.col("wo_source_type") == "IS")
    r = reversals_side(t)
    reversed_wo = w.join(r, w["write_off_id"] == r["rv_write_off_id"])
    s = schedules_side(t).where(F.coalesce(F.col("schedule_term_id"), F.lit(0)) != 0)
    matched = reversed_wo.join(s, reversed_wo["source_id"] == s["schedule_id"])
    i = items_side(t)
    with_item = matched.join(i, matched["schedule_item_id"] == i["item_id"])
    terms = terms_side(t)
    with_term = with_item.join(terms, with_item["wo_term_id"] == terms["term_id"])
    return join_runs(with_term, runs, "item_account_id")


def charge_write_off_join(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Charges of each run's account and the CH write-offs naming them."""
    ch = charges_side(t)
    w = write_offs_side(t).where(F.col("wo_source_type") == "CH")
    matched = ch.join(w, ch["charge_id"] == w["source_id"])
    return join_runs(matched, runs, "charge_account_id")


def charge_reversal_join(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Charge write-offs joined to their reversals."""
    cw = charge_write_off_join(t, runs)
    r = reversals_side(t)
    return cw.join(r, cw["write_off_id"] == r["rv_write_off_id"])
