"""Declared column types of the twelve billing ledger tables.

Every table is read with these types and never with schema inference, so a
column that changes type upstream stops the load instead of silently turning
money into doubles or timestamps into strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
MONEY = DecimalType(19, 4)
TIME = TimestampNTZType()
TEXT = StringType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


BILLING_SCHEMAS: dict[str, StructType] = {
    "billing_accounts": _struct(
        ("account_id", ID),
        ("account_number", TEXT),
        ("billing_plan", TEXT),
        ("created_at", TIME),
    ),
    "policy_terms": _struct(
        ("policy_term_id", ID),
        ("policy_reference", TEXT),
        ("term_status", TEXT),
        ("hold_type", TEXT),
        ("term_start", TIME),
        ("term_end", TIME),
    ),
    "bill_items": _struct(
        ("item_id", ID),
        ("account_id", ID),
        ("policy_term_id", ID),
        ("transaction_date", TIME),
        ("effective_date", TIME),
        ("posted_at", TIME),
        ("item_amount", MONEY),
        ("original_amount", MONEY),
        ("receivable_type", TEXT),
        ("transaction_type", TEXT),
        ("transaction_reference", TEXT),
    ),
    "item_schedules": _struct(
        ("schedule_id", ID),
        ("item_id", ID),
        ("account_id", ID),
        ("policy_term_id", ID),
        ("installment_date", TIME),
        ("installment_type", TEXT),
        ("transaction_type", TEXT),
        ("invoice_status", TEXT),
        ("first_invoice_id", ID),
        ("closed_indicator", TEXT),
        ("schedule_amount", MONEY),
        ("redistributed_amount", MONEY),
        ("written_off_amount", MONEY),
        ("closed_to_cash_amount", MONEY),
        ("closed_to_credit_amount", MONEY),
    ),
    "credit_allocations": _struct(
        ("item_id", ID),
        ("destination_id", ID),
        ("account_id", ID),
        ("allocation_status", TEXT),
        ("amount", MONEY),
    ),
    "payments": _struct(
        ("payment_id", ID),
        ("initial_account_id", ID),
        ("received_at", TIME),
        ("payment_amount", MONEY),
    ),
    "payment_allocations": _struct(
        ("allocation_id", ID),
        ("payment_id", ID),
        ("account_id", ID),
        ("destination_id", ID),
        ("allocation_type", TEXT),
        ("amount", MONEY),
        ("transferred_from_id", ID),
        ("expired_at", TIME),
        ("expiration_reason", TEXT),
        ("transaction_guid", TEXT),
    ),
    "payment_reversals": _struct(
        ("payment_id", ID),
        ("transaction_guid", TEXT),
        ("created_at", TIME),
        ("reason_code", TEXT),
    ),
    "charges": _struct(
        ("charge_id", ID),
        ("account_id", ID),
        ("installment_date", TIME),
        ("invoice_status", TEXT),
        ("charge_amount", MONEY),
        ("charge_type", TEXT),
    ),
    "write_offs": _struct(
        ("write_off_id", ID),
        ("account_id", ID),
        ("policy_term_id", ID),
        ("source_id", ID),
        ("source_type", TEXT),
        ("write_off_type", TEXT),
        ("requested_at", TIME),
        ("original_amount", MONEY),
    ),
    "write_off_reversals": _struct(
        ("reversal_id", ID),
        ("write_off_id", ID),
        ("reversed_at", TIME),
        ("amount", MONEY),
    ),
    "code_lists": _struct(
        ("code", TEXT),
        ("description", TEXT),
        ("list_name", TEXT),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(BILLING_SCHEMAS)

# Tables of the invoicing process itself, read by the few jobs that need them.
INVOICING_SCHEMAS: dict[str, StructType] = {
    "billing_runs": _struct(
        ("run_id", ID),
        ("account_id", ID),
        ("last_invoice_date", TIME),
        ("invoice_date", TIME),
        ("last_produced_at", TIME),
        ("include_pending_cancel", ID),
        ("service_charge", ID),
        ("run_ts", TIME),
    ),
    "issued_invoice_lines": _struct(
        ("invoice_line_id", ID),
        ("invoice_id", ID),
        ("account_id", ID),
        ("schedule_id", ID),
        ("invoice_date", TIME),
        ("invoice_amount", MONEY),
    ),
}

# Tables that arrive continuously in a live ledger; the rest are reference data.
STREAMED_TABLES: tuple[str, ...] = (
    "bill_items",
    "item_schedules",
    "credit_allocations",
    "payment_allocations",
    "payment_reversals",
    "write_offs",
    "write_off_reversals",
)
