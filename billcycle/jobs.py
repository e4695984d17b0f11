"""Ready-to-run billing jobs: each takes a Spark session and the folder that
holds the twelve billing tables, and returns its result as a DataFrame.

Jobs bill every account of `billing_accounts` for one billing period,
`EXAMPLE_PERIOD` unless another `InvoiceParams` is given. Jobs that deliver
files write under `target`. When none is given, they write to a folder of
their own under the setting `spark.billcycle.dir`, the same one each time, or,
where that is unset, to a new folder under the cluster's `spark.checkpoint.dir`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billcycle.operators import amounts, joins, lookups, payments
from billcycle.operators.runs import (
    EXAMPLE_PERIOD,
    InvoiceParams,
    invoice_runs as bind_runs,
    known_runs,
    run_table,
    runs_from_frame,
)
from billcycle.plans import (
    amount_sketches,
    credits,
    debts,
    documents,
    filters,
    installments,
    invoice,
    issued,
    line_changes,
    payment_checks,
    quality,
    reconciliation,
    service_charge,
    statements,
    suspense,
    write_offs,
)
from billcycle.plans.cycles import cycle_params, invoice_cycle_lines
from billcycle.plans.what_if import pending_cancel_what_if as what_if
from billcycle.sinks.delivery import deliver, read_delivered, shared_work_dir
from billcycle.sources.tables import (
    BillingTables,
    billing_tables_load as count_tables,
    load_billing_tables,
    read_table,
)


def _setup(spark: SparkSession, source: str, params: InvoiceParams) -> tuple[BillingTables, DataFrame]:
    t = load_billing_tables(spark, source)
    return t, bind_runs(t.billing_accounts, params)


# Loading and runs


def billing_tables_load(spark: SparkSession, source: str) -> DataFrame:
    return count_tables(load_billing_tables(spark, source))


def invoice_runs(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t = load_billing_tables(spark, source)
    return run_table(bind_runs(t.billing_accounts, params)).drop("run_period")


def account_scope(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return filters.account_scope(t, runs)


# Single-table selections


def schedules_due_in_period(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return filters.schedules_due_in_period(load_billing_tables(spark, source), params)


def schedules_due_by_last_invoice(
    spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    return filters.schedules_due_by_last_invoice(load_billing_tables(spark, source), params)


def schedules_due_after_invoice(
    spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    return filters.schedules_due_after_invoice(load_billing_tables(spark, source), params)


def schedules_due_on_last_invoice(
    spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    return filters.schedules_due_on_last_invoice(load_billing_tables(spark, source), params)


def payment_events_in_period(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return filters.payment_events_in_period(load_billing_tables(spark, source), params)


def posting_cutoff_items(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return filters.posting_cutoff_items(load_billing_tables(spark, source), params)


def pending_cancel_gate(spark: SparkSession, source: str) -> DataFrame:
    return filters.pending_cancel_gate(load_billing_tables(spark, source))


def term_status_filter(spark: SparkSession, source: str) -> DataFrame:
    return filters.term_status_filter(load_billing_tables(spark, source))


def terms_not_on_hold(spark: SparkSession, source: str) -> DataFrame:
    return filters.terms_not_on_hold(load_billing_tables(spark, source))


def never_invoiced_schedules(spark: SparkSession, source: str) -> DataFrame:
    return filters.never_invoiced_schedules(load_billing_tables(spark, source))


def schedule_state_filter(spark: SparkSession, source: str) -> DataFrame:
    return filters.schedule_state_filter(load_billing_tables(spark, source))


def positive_debit_items(spark: SparkSession, source: str) -> DataFrame:
    return filters.positive_debit_items(load_billing_tables(spark, source))


def active_credits(spark: SparkSession, source: str) -> DataFrame:
    return filters.active_credits(load_billing_tables(spark, source))


def net_amounts(spark: SparkSession, source: str) -> DataFrame:
    return filters.net_amounts(load_billing_tables(spark, source))


def receivable_source_type(spark: SparkSession, source: str) -> DataFrame:
    return filters.receivable_source_type(load_billing_tables(spark, source))


def reversal_type_code(spark: SparkSession, source: str) -> DataFrame:
    return filters.reversal_type_codes(load_billing_tables(spark, source))


def reversal_dates(spark: SparkSession, source: str) -> DataFrame:
    return filters.reversal_dates(load_billing_tables(spark, source))


# Aggregates and lookups


def installment_amounts(spark: SparkSession, source: str) -> DataFrame:
    return amounts.installment_amounts(load_billing_tables(spark, source))


def item_balances(spark: SparkSession, source: str) -> DataFrame:
    return amounts.item_balances(load_billing_tables(spark, source))


def open_installments(spark: SparkSession, source: str) -> DataFrame:
    return amounts.open_installments(load_billing_tables(spark, source))


def credit_amounts(spark: SparkSession, source: str) -> DataFrame:
    return amounts.credit_amounts(load_billing_tables(spark, source))


def write_off_amounts(spark: SparkSession, source: str) -> DataFrame:
    return amounts.write_off_amounts(load_billing_tables(spark, source))


def write_off_reversal_amounts(spark: SparkSession, source: str) -> DataFrame:
    return amounts.write_off_reversal_amounts(load_billing_tables(spark, source))


def account_open_balance(spark: SparkSession, source: str) -> DataFrame:
    return amounts.account_open_balance(load_billing_tables(spark, source))


def first_schedule_code(spark: SparkSession, source: str) -> DataFrame:
    return lookups.first_schedule_code(load_billing_tables(spark, source))


def global_schedule_code(spark: SparkSession, source: str) -> DataFrame:
    return lookups.global_schedule_code(load_billing_tables(spark, source))


def code_descriptions(spark: SparkSession, source: str) -> DataFrame:
    return lookups.code_descriptions(load_billing_tables(spark, source))


def repeated_row_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.repeated_row_report(load_billing_tables(spark, source))


def code_value_profile(spark: SparkSession, source: str) -> DataFrame:
    return quality.code_value_profile(load_billing_tables(spark, source))


# Joins


def installment_join(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return joins.installment_join(t, runs).select(
        F.col("schedule_account_id").alias("account_id"),
        "schedule_id",
        "item_id",
        F.col("item_term_id").alias("policy_term_id"),
        "installment_date",
        F.col("item_posted_at").alias("posted_at"),
        "term_status",
        "hold_type",
    )


def credit_join(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return joins.credit_join(t, runs).select(
        "run_account_id",
        "item_id",
        F.col("item_account_id").alias("account_id"),
        "schedule_id",
        F.col("schedule_term_id").alias("policy_term_id"),
        "installment_date",
        F.col("item_posted_at").alias("posted_at"),
        "allocation_status",
        F.col("allocation_amount").alias("amount"),
    )


def write_off_join(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return joins.write_off_join(t, runs).select(
        F.col("item_account_id").alias("account_id"),
        "schedule_id",
        "write_off_id",
        "implied_type",
        "installment_date",
        F.col("wo_amount").alias("original_amount"),
    )


def write_off_reversal_join(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return joins.write_off_reversal_join(t, runs).select(
        F.col("item_account_id").alias("account_id"),
        "schedule_id",
        "write_off_id",
        "reversal_id",
        "write_off_type",
        "reversed_at",
        F.col("reversal_amount").alias("amount"),
    )


def charge_write_off_join(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return joins.charge_write_off_join(t, runs).select(
        F.col("charge_account_id").alias("account_id"),
        "charge_id",
        "write_off_id",
        F.col("charge_due").alias("installment_date"),
        "write_off_type",
        F.col("wo_amount").alias("original_amount"),
    )


def charge_reversal_join(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return joins.charge_reversal_join(t, runs).select(
        F.col("charge_account_id").alias("run_account_id"),
        F.col("wo_account_id").alias("account_id"),
        "charge_id",
        "write_off_id",
        "reversal_id",
        "reversed_at",
        F.col("reversal_amount").alias("amount"),
    )


# Payment adjustments


def transferred_allocations(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return payments.transferred_allocations(t, runs).drop("run_period")


def transferred_amounts(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return payments.transferred_amounts(t, runs).drop("run_period")


def period_payment_reversals(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return payments.period_payment_reversals(t, runs).drop("run_period")


def reversed_allocations(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return payments.reversed_allocations(t, runs).drop("run_period")


def reversed_amounts(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return payments.reversed_amounts(t, runs).drop("run_period")


def payment_adjustments(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    t, runs = _setup(spark, source, params)
    return payments.payment_adjustments(t, runs).drop("run_period")


# Billing rules


def service_charge_line(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return service_charge.service_charge_line(*_setup(spark, source, params))


def current_installments(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return installments.current_installments(*_setup(spark, source, params))


def backdated_installments(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return installments.backdated_installments(*_setup(spark, source, params))


def carried_over_installments(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return installments.carried_over_installments(*_setup(spark, source, params))


def accelerated_installments(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return installments.accelerated_installments(*_setup(spark, source, params))


def double_billed_installments(
    spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    return installments.double_billed_installments(*_setup(spark, source, params))


def new_credits(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return credits.new_credits(*_setup(spark, source, params))


def accelerated_credits(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return credits.accelerated_credits(*_setup(spark, source, params))


def earlier_credits(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return credits.earlier_credits(*_setup(spark, source, params))


def boundary_credits(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return credits.boundary_credits(*_setup(spark, source, params))


def installment_write_offs(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return write_offs.installment_write_offs(*_setup(spark, source, params)).select(
        "account_id",
        "write_off_id",
        "schedule_id",
        "policy_term_id",
        "policy_reference",
        "requested_at",
        "transaction_type",
        "installment_date",
        "invoice_amount",
    )


def installment_write_off_reversals(
    spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    return write_offs.installment_write_off_reversals(*_setup(spark, source, params)).select(
        "account_id",
        "reversal_id",
        "schedule_id",
        "reversal_date",
        "policy_term_id",
        "policy_reference",
        "effective_date",
        "transaction_type",
        "installment_date",
        "invoice_amount",
    )


def charge_write_offs(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return write_offs.charge_write_offs(*_setup(spark, source, params)).select(
        "account_id",
        "write_off_id",
        "charge_id",
        "requested_at",
        "transaction_type",
        "installment_date",
        "invoice_amount",
        "policy_term_id",
        "policy_reference",
        "receivable_type",
        "description",
    )


def charge_write_off_reversals(
    spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    return write_offs.charge_write_off_reversals(*_setup(spark, source, params)).select(
        "run_account_id",
        "account_id",
        "reversal_id",
        "charge_id",
        "reversal_date",
        "transaction_type",
        "installment_date",
        "invoice_amount",
        "policy_term_id",
        "policy_reference",
        "receivable_type",
        "description",
    )


# Invoices


def invoice_line_items(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return invoice.invoice_line_items(*_setup(spark, source, params))


def write_invoice_lines(
    spark: SparkSession, source: str, target: str | None = None, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    """Deliver `invoice_line_items` as a table under `target` and read it back."""
    target = target or shared_work_dir(spark, "invoice_line_items")
    deliver(invoice_line_items(spark, source, params), target)
    return read_delivered(spark, target)


def invoice_runs_by_cycle_table(spark: SparkSession, source: str) -> DataFrame:
    """Invoice lines of every run in the table `billing_runs`: each account on
    its own dates, fee and switch. Runs of unknown accounts have no lines."""
    t = load_billing_tables(spark, source)
    table = read_table(spark, source, "billing_runs").withColumnRenamed("run_id", "run_period")
    runs = known_runs(runs_from_frame(table), t.billing_accounts)
    return invoice.invoice_lines(t, runs).select(F.col("run_period").alias("run_id"), *invoice.PUBLISHED_COLS)


def invoice_line_changes(spark: SparkSession, source: str) -> DataFrame:
    """Why bills changed: lines that appear, vanish or change in number from one run in `billing_runs` to the account's next."""
    runs = read_table(spark, source, "billing_runs")
    return line_changes.invoice_line_changes(runs, invoice_runs_by_cycle_table(spark, source))


def installment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Installments whose closed amounts differ from the payments, credits and write-offs recorded for them."""
    return reconciliation.installment_reconciliation(load_billing_tables(spark, source))


def oldest_debt_first(spark: SparkSession, source: str) -> DataFrame:
    """Which payment covered which installment when the oldest debt is paid first."""
    return debts.oldest_debt_first(load_billing_tables(spark, source))


def overdue_spells(spark: SparkSession, source: str) -> DataFrame:
    """Unbroken periods in which accounts owed money, for collections."""
    return debts.overdue_spells(load_billing_tables(spark, source))


def payment_origin_chains(spark: SparkSession, source: str) -> DataFrame:
    """Where each payment allocation's money was first allocated, over any number of transfers."""
    return payment_checks.payment_origin_chains(load_billing_tables(spark, source))


def payment_subset_match(spark: SparkSession, source: str) -> DataFrame:
    """Open installments that settle an amount held in suspense exactly."""
    return suspense.payment_subset_match(load_billing_tables(spark, source))


def amount_sketches_by_cycle(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Distribution of issued amounts over every span of months, from summaries saved under `target`, one a month."""
    target = target or shared_work_dir(spark, "amount_sketches_by_cycle")
    deliver(amount_sketches.monthly_sketches(read_table(spark, source, "issued_invoice_lines")), target)
    return amount_sketches.amounts_by_span(read_delivered(spark, target))


def suspected_double_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payments that an account probably made twice within a week."""
    return payment_checks.suspected_double_payments(load_billing_tables(spark, source))


def mark_invoiced_installments(
    spark: SparkSession, source: str, target: str | None = None, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    """Write the installments as they stand after the invoice run as a new
    table under `target` and read it back; the ledger itself stays as it is."""
    marked = issued.mark_invoiced_installments(
        *_setup(spark, source, params), read_table(spark, source, "issued_invoice_lines")
    )
    target = target or shared_work_dir(spark, "mark_invoiced_installments")
    deliver(marked, target)
    return read_delivered(spark, target)


def issued_invoice_audit(spark: SparkSession, source: str) -> DataFrame:
    return issued.issued_invoice_audit(
        load_billing_tables(spark, source), read_table(spark, source, "issued_invoice_lines")
    )


def account_statement_history(
    spark: SparkSession, source: str, first_cycle: datetime = datetime(2024, 1, 6), cycles: int = 12
) -> DataFrame:
    return statements.account_statement_history(load_billing_tables(spark, source), cycle_params(first_cycle, cycles))


def account_guard_drops(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return invoice.account_guard_drops(*_setup(spark, source, params))


def line_descriptions(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return invoice.line_descriptions(*_setup(spark, source, params))


def rule_totals(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return invoice.rule_totals(*_setup(spark, source, params))


def invoice_totals(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return invoice.invoice_totals(*_setup(spark, source, params))


def invoice_amount_percentiles(
    spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    return invoice.invoice_amount_percentiles(*_setup(spark, source, params))


def pending_cancel_what_if(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return what_if(load_billing_tables(spark, source), params)


def invoice_cycle_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_cycle: datetime = datetime(2024, 1, 6),
    cycles: int = 12,
) -> DataFrame:
    """Lines of `cycles` monthly billing cycles from `first_cycle`, in one
    job, delivered partitioned by cycle and read back."""
    t = load_billing_tables(spark, source)
    sets: Sequence[InvoiceParams] = cycle_params(first_cycle, cycles)
    lines = invoice_cycle_lines(t, sets)
    target = target or shared_work_dir(spark, "invoice_cycle_backfill")
    deliver(lines, target, partition_by=("cycle_invoice_date",))
    return read_delivered(spark, target, lines.schema).select(*lines.columns)


# Documents


def line_item_xml(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return documents.line_item_xml(*_setup(spark, source, params)).drop("run_period")


def service_charge_xml(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return documents.service_charge_xml(*_setup(spark, source, params)).select("account_id", "element")


def line_items_container_xml(
    spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    return documents.line_items_container_xml(*_setup(spark, source, params)).select(
        "account_id", "line_count", "container"
    )


def invoice_documents(spark: SparkSession, source: str, params: InvoiceParams = EXAMPLE_PERIOD) -> DataFrame:
    return documents.invoice_documents(*_setup(spark, source, params)).select("account_id", "document")


def invoice_delivery_restart(
    spark: SparkSession, source: str, target: str | None = None, params: InvoiceParams = EXAMPLE_PERIOD
) -> DataFrame:
    """Deliver one document per account under `target` and return what a
    reader finds there. Running it again with the same `target` after a stop
    publishes a new complete delivery; nothing partial is ever read."""
    target = target or shared_work_dir(spark, "invoice_documents")
    deliver(invoice_documents(spark, source, params), target)
    return read_delivered(spark, target).select("account_id", "document")
