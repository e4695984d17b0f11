"""Account statements: invoices of consecutive cycles beside payments.

Cycles are billed independently, so an installment, credit or write-off that
stays open appears on several invoices. A statement therefore gives, beside
each invoice's total, what was billed for the first time, and keeps the
balance from that and the payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billcycle.functions.money import money
from billcycle.functions.times import ntz_literal
from billcycle.operators.runs import InvoiceParams, each_period, packed_runs
from billcycle.plans.invoice import invoice_lines
from billcycle.sources.tables import BillingTables


def _cycle_of(when: Column, sets: Sequence[InvoiceParams]) -> Column:
    """The number of the cycle with L <= `when` < I; below 0 or NULL if there
    is none. Each cycle begins where the last one ends."""
    ends = F.array(*[ntz_literal(p.rounded().invoice_date) for p in sets])
    begun = when >= ntz_literal(sets[0].rounded().last_invoice_date)
    ended = F.size(F.filter(ends, lambda end: end <= when))
    return F.when(begun & (ended < len(sets)), ended.cast("bigint"))


def _entry() -> list[Column]:
    """What identifies a ledger entry on the invoices of one account."""
    rule = F.col("rule_id")
    kind = (
        F.when(rule == "R00", "fee")
        .when(rule <= "R04", "installment")
        .when(rule <= "R08", "credit")
        .when(rule.isin("R09", "R11"), "write-off")
        .otherwise("reversal")
    )
    return [
        kind.alias("kind"),
        F.when(rule == "R00", F.col("run_period")).when(rule > "R04", F.col("line_item_id")).alias("entry_id"),
        F.when(rule.between("R01", "R08"), F.col("schedule_id")).alias("entry_schedule_id"),
    ]


def account_statement_history(t: BillingTables, sets: Sequence[InvoiceParams]) -> DataFrame:
    """One row per account and cycle of `sets`, which follow on one another:
    the invoice's total, what it billed for the first time, payments received
    and reversed during the cycle, and the balance up to its end."""
    runs = packed_runs(t.billing_accounts, sets)
    cycles = range(len(sets))
    # an entry's cycles side by side: its lines of all cycles meet in one task
    # already, so that few rows are left to shuffle
    entries = (
        invoice_lines(t, runs)
        .select("run_account_id", "run_period", *_entry(), "invoice_amount")
        .groupBy("run_account_id", "kind", "entry_id", "entry_schedule_id")
        .agg(
            F.min("run_period").alias("first_period"),
            *[F.sum(F.when(F.col("run_period") == k, F.col("invoice_amount"))).alias(f"amount_{k}") for k in cycles],
        )
    )
    sums = [F.sum(f"amount_{k}").alias(f"total_{k}") for k in cycles]
    sums += [F.sum(F.when(F.col("first_period") == k, F.col(f"amount_{k}"))).alias(f"new_{k}") for k in cycles]
    each = [
        F.struct(F.lit(k).cast("bigint").alias("run_period"), money(F.col(f"total_{k}")).alias("total"), money(F.col(f"new_{k}")).alias("new"))
        for k in cycles
    ]
    billed = entries.groupBy("run_account_id").agg(*sums).select("run_account_id", F.inline(F.array(*each)))
    received = t.payments.select(
        F.col("initial_account_id").alias("run_account_id"),
        _cycle_of(F.col("received_at"), sets).alias("run_period"),
        F.col("payment_amount").alias("received"),
    )
    first_reversal = t.payment_reversals.groupBy("payment_id").agg(F.min("created_at").alias("reversed_at"))
    reversed_ = t.payments.join(first_reversal, "payment_id").select(
        F.col("initial_account_id").alias("run_account_id"),
        _cycle_of(F.col("reversed_at"), sets).alias("run_period"),
        F.col("payment_amount").alias("reversed"),
    )
    events = billed
    for more in (received, reversed_):
        events = events.unionByName(more.where("run_period is not null"), allowMissingColumns=True)
    # every account and cycle has a run, so those without events stay
    events = events.unionByName(each_period(runs).select("run_account_id", "run_period"), allowMissingColumns=True)
    zero = F.lit(0).cast("decimal(19,4)")
    sums = events.groupBy("run_account_id", "run_period").agg(
        *[F.coalesce(money(F.sum(c)), zero).alias(c) for c in ("total", "new", "received", "reversed")]
    )
    known = sums.join(t.billing_accounts.select(F.col("account_id").alias("run_account_id")), "run_account_id", "left_semi")
    so_far = Window.partitionBy("run_account_id").orderBy("run_period").rowsBetween(Window.unboundedPreceding, 0)
    dates = F.array(*[ntz_literal(p.rounded().invoice_date) for p in sets])
    return known.select(
        F.col("run_account_id").alias("account_id"),
        F.element_at(dates, (F.col("run_period") + 1).cast("int")).alias("cycle_invoice_date"),
        F.col("total").alias("invoice_total"),
        F.col("new").alias("newly_billed"),
        F.col("received").alias("payments_received"),
        F.col("reversed").alias("payments_reversed"),
        money(F.sum(F.col("new") - F.col("received") + F.col("reversed")).over(so_far)).alias("balance"),
    )
