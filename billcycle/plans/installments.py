"""Installment rules: what each invoice bills from installment schedules.

- R01 current: due in (L, I], never invoiced, term not on hold, and the
  pending-cancellation switch passes the term.
- R02 back-dated: the item was posted after the last invoice was produced
  (P), the installment was due by L, and the item is a debit. No status,
  hold or invoicing test: a late posting is billed whatever its state.
- R03 carried over: due by L, still open and never invoiced, term neither
  pending cancellation nor on hold, not a reinstatement, status not R; the
  amount is reduced by payments transferred out or reversed in the period.
- R04 accelerated: due after I on a cancelled term, never invoiced, not on
  hold, and the installment's own open balance is above zero.

All four read one join (installment, its item on the same account, the
item's term) and exclude manual (M) installments. A back-dated, open,
unbilled installment passes R02 and R03 and is billed by both.

Amounts are per schedule id, summed over all of its rows, so a row
delivered twice counts twice. The billed amount is scheduled less
redistributed; R04 selects on the open balance, which also deducts cash,
write-offs and credits, but bills the scheduled-less-redistributed amount.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import norm_code
from billcycle.functions.money import billable_amount, money, open_amount
from billcycle.operators import predicates as p
from billcycle.operators.joins import installments_of_runs, schedules_side
from billcycle.operators.payments import payment_adjustments
from billcycle.operators.runs import RUN_KEY, each_period, last_invoice_of_any
from billcycle.operators.tagging import select_tests, tag_rules
from billcycle.sources.tables import BillingTables

INSTALLMENT_RULES = ("R01", "R02", "R03", "R04")


def installment_tests() -> dict[str, Column]:
    due = F.col("installment_date")
    status = F.col("term_status")
    hold = F.col("hold_type")
    unbilled = F.col("is_unbilled")
    return {
        "R01": p.due_in_period(due)
        & p.pending_cancel_gate(status)
        & p.not_on_hold(hold)
        & unbilled,
        "R02": p.posted_after_production(F.col("item_posted_at"))
        & p.due_by_last_invoice(due)
        & p.positive(F.col("item_amount")),
        "R03": p.due_by_last_invoice(due)
        & F.col("can_be_carried")
        & unbilled
        & p.not_pending_cancel(status)
        & p.not_on_hold(hold),
        "R04": p.due_after_invoice(due) & unbilled & p.cancelled(status) & p.not_on_hold(hold),
    }


def _billed_side(t: BillingTables) -> DataFrame:
    """What the rules need of the installments, worked out before these, the
    largest table, are joined: fewer and shorter columns to shuffle."""
    return schedules_side(t).where(p.not_manual(F.col("installment_type"))).select(
        "schedule_id",
        "schedule_item_id",
        "schedule_account_id",
        "installment_date",
        norm_code("schedule_transaction_type").alias("schedule_code"),
        p.never_invoiced(F.col("first_invoice_id")).alias("is_unbilled"),
        (
            p.still_open(F.col("closed_indicator"))
            & p.not_reinstatement(F.col("schedule_transaction_type"))
            & p.status_not_r(F.col("invoice_status"))
        ).alias("can_be_carried"),
        billable_amount().alias("billable"),
        open_amount().alias("still_owed"),
        "written_off_amount",
        "redistributed_amount",
    )


def _group_keys() -> list[Column | str]:
    return [
        "rule_id",
        *RUN_KEY,
        "schedule_id",
        "item_id",
        F.col("item_account_id").alias("account_id"),
        F.col("item_term_id").alias("policy_term_id"),
        "policy_reference",
        "installment_date",
        F.col("item_original_amount").alias("transaction_amount"),
        F.col("item_transaction_reference").alias("transaction_reference"),
        F.col("item_effective_date").alias("effective_date"),
        F.col("item_receivable_type").alias("receivable_type"),
    ]


def installment_rows(
    t: BillingTables, runs: DataFrame, rules: tuple[str, ...] | None = None
) -> DataFrame:
    """Lines of the selected installment rules (default: all four).

    Columns: rule_id, run key, schedule_id, item_id, account_id,
    policy_term_id (the item's), policy_reference (the item's term),
    installment_date, transaction_amount (the item's original amount),
    transaction_reference, effective_date, receivable_type (the item's),
    code (the installment's transaction type), invoice_amount, written_off,
    redistributed, open_balance.
    """
    tests = select_tests(installment_tests(), rules)
    reduced = "R03" in tests
    rows = installments_of_runs(t, runs, _adjustments_by_item(t, runs) if reduced else None, _billed_side(t))
    # every rule bills what was never invoiced or was due by the last invoice:
    # said on its own, this reaches the scan of the installments
    rows = rows.where(F.col("is_unbilled") | (F.col("installment_date") <= last_invoice_of_any(rows)))
    if "is_single" in rows.columns:
        # most installments have one row: in each period that is the line, with nothing to group
        single = tag_rules(each_period(rows.where("is_single")), tests)
        single = single.select(*_group_keys(), *_amounts(reduced, _as_is, _as_is))
        summed = single.unionByName(_summed(rows.where("not is_single"), tests, reduced))
    else:
        summed = _summed(rows, tests, reduced)
    if "R04" in tests:
        summed = summed.where((F.col("rule_id") != "R04") | (F.col("open_balance") > 0))
    if reduced:
        zero = F.lit(0).cast("decimal(19,4)")
        less = money(F.col("invoice_amount") - F.coalesce(_ADJUSTED[0], zero) - F.coalesce(_ADJUSTED[1], zero))
        summed = summed.withColumn("invoice_amount", F.when(F.col("rule_id") == "R03", less).otherwise(F.col("invoice_amount")))
        summed = summed.drop(*_ADJUSTED)
    return summed


_ADJUSTED = ("transferred_amount", "reversed_amount")


def _amounts(reduced: bool, total: Callable[[Column], Column], one: Callable[[Column], Column]) -> list[Column]:
    """What a line is worked out from: `total` adds up rows, `one` chooses among them."""
    amounts = {
        "invoice_amount": F.col("billable"),
        "written_off": F.col("written_off_amount"),
        "redistributed": F.col("redistributed_amount"),
        "open_balance": F.col("still_owed"),
    }
    out = [one(F.col("schedule_code")).alias("code"), *[money(total(c)).alias(name) for name, c in amounts.items()]]
    if reduced:
        own = F.filter("adjustments", lambda a: (a["run_period"] == F.col("run_period")) & (a["schedule_id"] == F.col("schedule_id")))
        out += [one(F.when(F.col("rule_id") == "R03", F.get(own, F.lit(0))[c])).alias(c) for c in _ADJUSTED]
    return out


def _as_is(c: Column) -> Column:
    return c


def _summed(rows: DataFrame, tests: dict[str, Column], reduced: bool) -> DataFrame:
    return tag_rules(each_period(rows), tests).groupBy(*_group_keys()).agg(*_amounts(reduced, F.sum, F.min))


def _adjustments_by_item(t: BillingTables, runs: DataFrame) -> DataFrame:
    """`payment_adjustments` of installments that can be carried over, in an
    array for each item and account: few, so that they go to the installments
    and not these, in every period, to them."""
    adjusted = payment_adjustments(t, runs)
    unbilled = t.item_schedules.where(p.never_invoiced(F.col("first_invoice_id")) & p.still_open(F.col("closed_indicator")))
    places = unbilled.select("schedule_id", F.col("item_id").alias("of_item_id"), F.col("account_id").alias("of_account_id"))
    placed = adjusted.join(
        places, (adjusted["destination_id"] == places["schedule_id"]) & (adjusted["run_account_id"] == places["of_account_id"])
    )
    # a set, since installments delivered twice repeat their adjustments
    each = F.collect_set(F.struct("schedule_id", "run_period", *_ADJUSTED))
    return placed.groupBy("of_item_id", "of_account_id").agg(each.alias("adjustments"))


_RULE_VIEW = (
    "account_id",
    "schedule_id",
    "item_id",
    "policy_term_id",
    "policy_reference",
    "installment_date",
    "transaction_amount",
    "invoice_amount",
)


def current_installments(t: BillingTables, runs: DataFrame) -> DataFrame:
    return installment_rows(t, runs, ("R01",)).select(*_RULE_VIEW, "written_off", "redistributed")


def backdated_installments(t: BillingTables, runs: DataFrame) -> DataFrame:
    return installment_rows(t, runs, ("R02",)).select(*_RULE_VIEW)


def carried_over_installments(t: BillingTables, runs: DataFrame) -> DataFrame:
    return installment_rows(t, runs, ("R03",)).select(*_RULE_VIEW)


def accelerated_installments(t: BillingTables, runs: DataFrame) -> DataFrame:
    return installment_rows(t, runs, ("R04",)).select(*_RULE_VIEW, "open_balance")


def double_billed_installments(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Installments billed both as back-dated (R02) and carried over (R03)
    on one invoice; both lines stay, this only reports them."""
    rows = installment_rows(t, runs, ("R02", "R03"))
    keys = (*RUN_KEY, "schedule_id")
    pivot = rows.groupBy(*keys).agg(
        F.any_value("account_id").alias("account_id"),
        F.max(F.when(F.col("rule_id") == "R02", 1)).alias("_in_r02"),
        F.max(F.when(F.col("rule_id") == "R03", 1)).alias("_in_r03"),
        F.any_value(F.when(F.col("rule_id") == "R02", F.col("invoice_amount")), True).alias("backdated_amount"),
        F.any_value(F.when(F.col("rule_id") == "R03", F.col("invoice_amount")), True).alias("carried_amount"),
    )
    both = pivot.where((F.col("_in_r02") == 1) & (F.col("_in_r03") == 1))
    return both.select(
        "account_id",
        "schedule_id",
        "backdated_amount",
        "carried_amount",
        F.when(
            F.col("backdated_amount").isNotNull() & F.col("carried_amount").isNotNull(),
            F.least("backdated_amount", "carried_amount"),
        ).alias("overlap_amount"),
    )
