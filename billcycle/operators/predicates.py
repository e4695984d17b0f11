"""Row tests shared by the billing rules.

Each test is a Column expression, so it stays inside whole-stage code
generation and Catalyst can push it toward the scan. Period bounds are
Columns too: run columns when a rule covers many runs, literals when a
report uses one fixed period.

Period conventions differ on purpose: installments fall due in (L, I], while
payment events (transfers expiring, reversals created) count in [L, I).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import code_is, code_is_not


def _run(name: str, given: Column | None) -> Column:
    """The given bound, or the run column of that name."""
    return F.col(name) if given is None else given


def account_scope(df: DataFrame, runs: DataFrame, account_col: str = "account_id") -> DataFrame:
    """Rows of the invoiced accounts, each extended by its run's parameters."""
    return df.join(runs, df[account_col] == runs["run_account_id"], "inner")


def due_in_period(due: Column, last: Column | None = None, inv: Column | None = None) -> Column:
    """L < due <= I: falls due after the last invoice, up to this invoice."""
    return (due > _run("last_invoice_date", last)) & (due <= _run("invoice_date", inv))


def due_by_last_invoice(due: Column, last: Column | None = None) -> Column:
    """due <= L."""
    return due <= _run("last_invoice_date", last)


def due_after_invoice(due: Column, inv: Column | None = None) -> Column:
    """due > I."""
    return due > _run("invoice_date", inv)


def due_on_last_invoice(due: Column, last: Column | None = None) -> Column:
    """due = L, compared as a timestamp (a time of day does not match)."""
    return due == _run("last_invoice_date", last)


def activity_in_period(t: Column, last: Column | None = None, inv: Column | None = None) -> Column:
    """L <= t < I: payment events of the period."""
    return (t >= _run("last_invoice_date", last)) & (t < _run("invoice_date", inv))


def posted_after_production(posted_at: Column, produced: Column | None = None) -> Column:
    """Posted after the last invoice was produced (no upper bound)."""
    return posted_at > _run("last_produced_at", produced)


def posted_since_last_invoice(posted_at: Column, last: Column | None = None) -> Column:
    """Posted at or after the last invoice date (no upper bound)."""
    return posted_at >= _run("last_invoice_date", last)


def posted_before_last_invoice(posted_at: Column, last: Column | None = None) -> Column:
    """Posted before the last invoice date."""
    return posted_at < _run("last_invoice_date", last)


def pending_cancel_gate(term_status: Column, flag: Column | None = None) -> Column:
    """Switch 1 passes every term; switch 0 passes terms not pending
    cancellation; any other switch value passes nothing."""
    f = _run("include_pending_cancel", flag)
    return (f == 1) | ((f == 0) & code_is_not(term_status, "PC"))


def not_pending_cancel(term_status: Column) -> Column:
    return code_is_not(term_status, "PC")


def cancelled(term_status: Column) -> Column:
    return code_is(term_status, "CN", "CNP")


def not_on_hold(hold_type: Column) -> Column:
    """Billing not on hold. A NULL hold type fails, like a term on hold."""
    return code_is_not(hold_type, "HB")


def never_invoiced(first_invoice_id: Column) -> Column:
    return first_invoice_id.isNull()


def not_manual(installment_type: Column) -> Column:
    return code_is_not(installment_type, "M")


def still_open(closed_indicator: Column) -> Column:
    return code_is(closed_indicator, "N")


def not_reinstatement(transaction_type: Column) -> Column:
    return code_is_not(transaction_type, "REIN")


def status_not_r(invoice_status: Column) -> Column:
    return code_is_not(invoice_status, "R")


def status_n(invoice_status: Column) -> Column:
    return code_is(invoice_status, "N")


def positive(amount: Column) -> Column:
    return amount > 0


def active_credit(allocation_status: Column) -> Column:
    return code_is(allocation_status, "A")


def transferred_out(expiration_reason: Column) -> Column:
    return code_is(expiration_reason, "TROU")


def installment_allocation(allocation_type: Column) -> Column:
    return code_is(allocation_type, "IS")


SCHEDULE_STATE_TESTS = {
    "not_manual": lambda: not_manual(F.col("installment_type")),
    "open": lambda: still_open(F.col("closed_indicator")),
    "not_reinstatement": lambda: not_reinstatement(F.col("transaction_type")),
    "not_status_r": lambda: status_not_r(F.col("invoice_status")),
    "status_n": lambda: status_n(F.col("invoice_status")),
}
