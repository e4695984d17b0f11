"""Row selections the billing rules are built from, exposed as queries.

Each one applies one family of tests to a single table with the bounds of
one billing period given as literals, so the tests reach the Parquet scan as
pushed filters. Multi-mode selections return every mode, told apart by a
`mode` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import receivable_source_type as source_type_of
from billcycle.functions.codes import reversal_date, reversal_type_code
from billcycle.functions.money import money, billable_amount, open_amount
from billcycle.functions.times import ntz_literal
from billcycle.operators import predicates as p
from billcycle.operators.runs import InvoiceParams
from billcycle.sources.tables import BillingTables


def _ts(value) -> Column:
    return ntz_literal(value)


def _bounds(params: InvoiceParams) -> tuple[Column, Column, Column]:
    r = params.rounded()
    return _ts(r.last_invoice_date), _ts(r.invoice_date), _ts(r.last_produced_at)


def account_scope(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Installments of invoiced accounts with their run's period bounds."""
    s = t.item_schedules.select("schedule_id", "account_id", "installment_date")
    return p.account_scope(s, runs).select(
        "schedule_id", "account_id", "installment_date", "last_invoice_date", "invoice_date", "last_produced_at"
    )


def _due_rows(t: BillingTables, test: Column) -> DataFrame:
    return t.item_schedules.where(test).select("schedule_id", "account_id", "installment_date")


def schedules_due_in_period(t: BillingTables, params: InvoiceParams) -> DataFrame:
    last, inv, _ = _bounds(params)
    return _due_rows(t, p.due_in_period(F.col("installment_date"), last, inv))


def schedules_due_by_last_invoice(t: BillingTables, params: InvoiceParams) -> DataFrame:
    last, _, _ = _bounds(params)
    return _due_rows(t, p.due_by_last_invoice(F.col("installment_date"), last))


def schedules_due_after_invoice(t: BillingTables, params: InvoiceParams) -> DataFrame:
    _, inv, _ = _bounds(params)
    return _due_rows(t, p.due_after_invoice(F.col("installment_date"), inv))


def schedules_due_on_last_invoice(t: BillingTables, params: InvoiceParams) -> DataFrame:
    last, _, _ = _bounds(params)
    return _due_rows(t, p.due_on_last_invoice(F.col("installment_date"), last))


def payment_events_in_period(t: BillingTables, params: InvoiceParams) -> DataFrame:
    """Transfers expiring and reversals created in [L, I)."""
    last, inv, _ = _bounds(params)
    expiry = t.payment_allocations.where(p.activity_in_period(F.col("expired_at"), last, inv)).select(
        F.lit("expiry").alias("mode"),
        "payment_id",
        "allocation_id",
        F.col("expired_at").alias("event_time"),
    )
    reversal = t.payment_reversals.where(p.activity_in_period(F.col("created_at"), last, inv)).select(
        F.lit("reversal").alias("mode"),
        "payment_id",
        F.lit(None).cast("bigint").alias("allocation_id"),
        F.col("created_at").alias("event_time"),
    )
    return expiry.unionByName(reversal)


def posting_cutoff_items(t: BillingTables, params: InvoiceParams) -> DataFrame:
    """Bill items by posting time: after production, since L, before L."""
    last, _, produced = _bounds(params)
    posted = F.col("posted_at")
    modes = {
        "after_production": p.posted_after_production(posted, produced),
        "since_last_invoice": p.posted_since_last_invoice(posted, last),
        "before_last_invoice": p.posted_before_last_invoice(posted, last),
    }
    items = t.bill_items.select("item_id", "posted_at")
    out = None
    for mode, test in modes.items():
        part = items.where(test).select(F.lit(mode).alias("mode"), "item_id", "posted_at")
        out = part if out is None else out.unionByName(part)
    return out


def pending_cancel_gate(t: BillingTables, flags: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Terms passing the pending-cancellation switch, per switch value."""
    out = None
    for flag in flags:
        f = F.lit(flag).cast("bigint")
        part = t.policy_terms.where(p.pending_cancel_gate(F.col("term_status"), f)).select(
            f.alias("flag"), "policy_term_id"
        )
        out = part if out is None else out.unionByName(part)
    return out


def term_status_filter(t: BillingTables) -> DataFrame:
    terms = t.policy_terms.select("policy_term_id", "term_status")
    status = F.col("term_status")
    not_pc = terms.where(p.not_pending_cancel(status)).select(F.lit("not_pending_cancel").alias("mode"), "*")
    cancelled = terms.where(p.cancelled(status)).select(F.lit("cancelled").alias("mode"), "*")
    return not_pc.unionByName(cancelled)


def terms_not_on_hold(t: BillingTables) -> DataFrame:
    return t.policy_terms.where(p.not_on_hold(F.col("hold_type"))).select("policy_term_id", "hold_type")


def never_invoiced_schedules(t: BillingTables) -> DataFrame:
    return t.item_schedules.where(p.never_invoiced(F.col("first_invoice_id"))).select(
        "schedule_id", "account_id", "invoice_status"
    )


def schedule_state_filter(t: BillingTables) -> DataFrame:
    """Installments passing each state test, one mode per test."""
    s = t.item_schedules
    out = None
    for mode, test in p.SCHEDULE_STATE_TESTS.items():
        part = s.where(test()).select(F.lit(mode).alias("mode"), "schedule_id", "account_id")
        out = part if out is None else out.unionByName(part)
    return out


def positive_debit_items(t: BillingTables) -> DataFrame:
    return t.bill_items.where(p.positive(F.col("item_amount"))).select("item_id", "account_id", "item_amount")


def active_credits(t: BillingTables) -> DataFrame:
    return t.credit_allocations.where(p.active_credit(F.col("allocation_status"))).select(
        "item_id", "destination_id", "account_id", "amount"
    )


def net_amounts(t: BillingTables) -> DataFrame:
    """Billable and open amount of every installment row; NULL operands give NULL."""
    return t.item_schedules.select(
        "schedule_id",
        money(billable_amount()).alias("billable_amount"),
        money(open_amount()).alias("open_amount"),
    )


def receivable_source_type(t: BillingTables) -> DataFrame:
    """Per schedule_id, the write-off source type it implies. Copies of a
    schedule are equal, so any one row stands for the schedule."""
    return (
        t.item_schedules.groupBy("schedule_id")
        .agg(F.any_value("policy_term_id").alias("policy_term_id"))
        .select("schedule_id", "policy_term_id", source_type_of("policy_term_id").alias("source_type"))
    )


def reversal_type_codes(t: BillingTables) -> DataFrame:
    return t.write_offs.select(
        "write_off_id", "write_off_type", reversal_type_code("write_off_type").alias("reversal_type")
    )


def reversal_dates(t: BillingTables) -> DataFrame:
    return t.write_off_reversals.select(
        "reversal_id", "write_off_id", reversal_date("reversed_at").alias("reversal_date")
    )
