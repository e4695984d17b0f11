"""Credit rules: credits applied to installments that this invoice touches.

A credit allocation belongs to the run of its own account; its credit item
and destination installment may sit on any account, and the line carries
the credit item's account (lines whose account is not the run's are removed
later by the account guard).

- R05 new: credit item posted at or after L; installment due in (L, I],
  never invoiced, term not on hold, pending-cancellation switch passes.
- R06 accelerated: installment due after I, still open, never invoiced, on
  a cancelled term not on hold. No posting-time test.
- R07 earlier: credit item posted before L; otherwise as R05.
- R08 boundary: credit item posted before L; installment due exactly at L
  (as a timestamp), open, status N, not a reinstatement, term neither
  pending cancellation nor on hold. No invoicing test.

R05 and R07 split on the posting time, so no line is in both. Only active
allocations count. Each line is minus the sum of the allocated amounts over
all matching row combinations, so repeated allocation or installment rows
each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import norm_code
from billcycle.functions.money import neg_sum_money
from billcycle.operators import predicates as p
from billcycle.operators.joins import credit_join
from billcycle.operators.runs import RUN_KEY, due_not_before_periods
from billcycle.operators.tagging import select_tests, tag_rules
from billcycle.sources.tables import BillingTables

CREDIT_RULES = ("R05", "R06", "R07", "R08")


def credit_tests() -> dict[str, Column]:
    due = F.col("installment_date")
    posted = F.col("item_posted_at")
    status = F.col("term_status")
    hold = F.col("hold_type")
    unbilled = p.never_invoiced(F.col("first_invoice_id"))
    return {
        "R05": p.posted_since_last_invoice(posted)
        & p.due_in_period(due)
        & p.pending_cancel_gate(status)
        & p.not_on_hold(hold)
        & unbilled,
        "R06": p.due_after_invoice(due)
        & p.still_open(F.col("closed_indicator"))
        & unbilled
        & p.cancelled(status)
        & p.not_on_hold(hold),
        "R07": p.posted_before_last_invoice(posted)
        & p.due_in_period(due)
        & p.pending_cancel_gate(status)
        & p.not_on_hold(hold)
        & unbilled,
        "R08": p.posted_before_last_invoice(posted)
        & p.due_on_last_invoice(due)
        & p.not_pending_cancel(status)
        & p.not_on_hold(hold)
        & p.still_open(F.col("closed_indicator"))
        & p.status_n(F.col("invoice_status"))
        & p.not_reinstatement(F.col("schedule_transaction_type")),
    }


def credit_rows(t: BillingTables, runs: DataFrame, rules: tuple[str, ...] | None = None) -> DataFrame:
    """Lines of the selected credit rules (default: all four).

    Columns: rule_id, run key, item_id (the credit item), schedule_id,
    account_id (the credit item's), policy_term_id (the item's),
    policy_reference (the installment's term), installment_date,
    transaction_amount (the item's original amount), transaction_reference,
    effective_date, receivable_type, code (the item's transaction type),
    invoice_amount.
    """
    tests = select_tests(credit_tests(), rules)
    active = t.credit_allocations.where(p.active_credit(F.col("allocation_status")))
    # every credit rule bills installments due at L or later: older ones are
    # dropped before the join
    due = t.item_schedules.where(due_not_before_periods(runs, F.col("installment_date")))
    tagged = tag_rules(credit_join(t.replace(item_schedules=due), runs, active), tests)
    return tagged.groupBy(
        "rule_id",
        *RUN_KEY,
        "item_id",
        "schedule_id",
        F.col("item_account_id").alias("account_id"),
        F.col("item_term_id").alias("policy_term_id"),
        "policy_reference",
        "installment_date",
        F.col("item_original_amount").alias("transaction_amount"),
        F.col("item_transaction_reference").alias("transaction_reference"),
        F.col("item_effective_date").alias("effective_date"),
        F.col("item_receivable_type").alias("receivable_type"),
        norm_code("item_transaction_type").alias("code"),
    ).agg(neg_sum_money(F.col("allocation_amount")).alias("invoice_amount"))


_RULE_VIEW = (
    "run_account_id",
    "account_id",
    "item_id",
    "schedule_id",
    "policy_term_id",
    "policy_reference",
    "installment_date",
    "transaction_amount",
    "invoice_amount",
)


def new_credits(t: BillingTables, runs: DataFrame) -> DataFrame:
    return credit_rows(t, runs, ("R05",)).select(*_RULE_VIEW)


def accelerated_credits(t: BillingTables, runs: DataFrame) -> DataFrame:
    return credit_rows(t, runs, ("R06",)).select(*_RULE_VIEW)


def earlier_credits(t: BillingTables, runs: DataFrame) -> DataFrame:
    return credit_rows(t, runs, ("R07",)).select(*_RULE_VIEW)


def boundary_credits(t: BillingTables, runs: DataFrame) -> DataFrame:
    return credit_rows(t, runs, ("R08",)).select(*_RULE_VIEW)
