"""Write-off rules: write-offs, waivers and their reversals on the invoice.

- R09: write-offs of installments due in (L, I] and never invoiced, whose
  bill item is on the run's account, with the item's term not on hold and
  passing the pending-cancellation switch. A write-off matches an
  installment by id and by the source type the installment implies: IS when
  the installment has a policy term, CH otherwise, so a charge write-off can
  match a term-less installment that shares the charge's id.
- R10: reversals of IS write-offs of installments (with a policy term)
  whose item is on the run's account. No date, status or hold test: a
  reversal is added back on every invoice.
- R11: CH write-offs of the run account's charges due in (L, I]. The charge
  itself is never billed here.
- R12: reversals of CH write-offs of the run account's charges, any date.
  The line carries the write-off's account.

Write-offs are negated sums of the written-off amount; reversals are sums
of the reversed amount, grouped per calendar day of reversal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import norm_code, reversal_date, reversal_type_code
from billcycle.functions.money import neg_sum_money, sum_money
from billcycle.operators import predicates as p
from billcycle.operators.joins import (
    charge_reversal_join,
    charge_write_off_join,
    write_off_join,
    write_off_reversal_join,
)
from billcycle.operators.runs import RUN_KEY, due_envelope
from billcycle.sources.tables import BillingTables


def _r09_test() -> Column:
    return (
        p.pending_cancel_gate(F.col("term_status"))
        & p.not_on_hold(F.col("hold_type"))
        & p.due_in_period(F.col("installment_date"))
        & p.never_invoiced(F.col("first_invoice_id"))
    )


def installment_write_offs(t: BillingTables, runs: DataFrame) -> DataFrame:
    """R09 lines: one per (run, write-off, installment). Installments due
    outside every run's period are dropped before any join."""
    due = t.item_schedules.where(due_envelope(runs, F.col("installment_date")))
    rows = write_off_join(t.replace(item_schedules=due), runs).where(_r09_test())
    return rows.groupBy(
        *RUN_KEY,
        "write_off_id",
        "schedule_id",
        F.col("item_account_id").alias("account_id"),
        F.col("item_term_id").alias("policy_term_id"),
        "policy_reference",
        "requested_at",
        F.col("write_off_type").alias("transaction_type"),
        "installment_date",
        F.col("item_receivable_type").alias("receivable_type"),
    ).agg(neg_sum_money(F.col("wo_amount")).alias("invoice_amount"))


def installment_write_off_reversals(t: BillingTables, runs: DataFrame) -> DataFrame:
    """R10 lines: one per (run, reversal, installment, reversal day), with
    `code`, the installment's transaction type, which describes the line."""
    rows = write_off_reversal_join(t, runs)
    return rows.groupBy(
        *RUN_KEY,
        "reversal_id",
        "schedule_id",
        reversal_date("reversed_at").alias("reversal_date"),
        F.col("item_account_id").alias("account_id"),
        F.col("item_term_id").alias("policy_term_id"),
        "policy_reference",
        F.col("requested_at").alias("effective_date"),
        reversal_type_code("write_off_type").alias("transaction_type"),
        "installment_date",
        F.col("item_receivable_type").alias("receivable_type"),
    ).agg(
        F.min(norm_code("schedule_transaction_type")).alias("code"),
        sum_money(F.col("reversal_amount")).alias("invoice_amount"),
    )


def _charge_constants() -> list[Column]:
    return [
        F.lit(0).cast("bigint").alias("policy_term_id"),
        F.lit("Z").alias("policy_reference"),
        F.lit("CH").alias("receivable_type"),
        F.lit("Charge").alias("description"),
    ]


def charge_write_offs(t: BillingTables, runs: DataFrame) -> DataFrame:
    """R11 lines: one per (run, write-off, charge) for charges due in the
    period. Charges due outside every run's period are dropped before any join."""
    due = t.charges.where(due_envelope(runs, F.col("installment_date")))
    rows = charge_write_off_join(t.replace(charges=due), runs).where(p.due_in_period(F.col("charge_due")))
    summed = rows.groupBy(
        *RUN_KEY,
        "write_off_id",
        "charge_id",
        F.col("charge_account_id").alias("account_id"),
        "requested_at",
        F.col("write_off_type").alias("transaction_type"),
        F.col("charge_due").alias("installment_date"),
    ).agg(neg_sum_money(F.col("wo_amount")).alias("invoice_amount"))
    return summed.select("*", *_charge_constants())


def charge_write_off_reversals(t: BillingTables, runs: DataFrame) -> DataFrame:
    """R12 lines: one per (run, reversal, charge, reversal day); the account
    is the write-off's, which may differ from the run's."""
    rows = charge_reversal_join(t, runs)
    summed = rows.groupBy(
        *RUN_KEY,
        "reversal_id",
        "charge_id",
        reversal_date("reversed_at").alias("reversal_date"),
        F.col("wo_account_id").alias("account_id"),
        reversal_type_code("write_off_type").alias("transaction_type"),
        F.col("charge_due").alias("installment_date"),
    ).agg(sum_money(F.col("reversal_amount")).alias("invoice_amount"))
    return summed.select("*", *_charge_constants())
