"""A hand-made account on which every billing rule fires once or more.

The account, its terms, items and ledger rows are made up for the tests. The
period is the example one: invoiced 2024-05-06, previous invoice dated
2024-02-06 and produced at 00:43:59.380 that night, fee 10.

Columns a table below does not list take these defaults: account ids 24076;
installment type `I`; invoice status and closed indicator `N`; transaction
type `NEW`; receivable type `PREM`; transaction reference `TX`; allocation
status `A`; an item's original amount equals its amount; other money 0;
other times 2024-01-01 00:00; everything else NULL.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from billcycle.sources.schema import BILLING_SCHEMAS, ID, MONEY, TEXT, TIME
from billcycle.sources.tables import BillingTables, conform

ACCOUNT = 24076
DAY0 = datetime(2024, 1, 1)

TEXT_DEFAULTS = {
    "installment_type": "I",
    "invoice_status": "N",
    "closed_indicator": "N",
    "transaction_type": "NEW",
    "receivable_type": "PREM",
    "transaction_reference": "TX",
    "allocation_status": "A",
}


def d(text: str) -> datetime:
    """A timestamp from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS[.fff]'."""
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(text)


def _fill(table: str, given: dict) -> tuple:
    out = []
    for field in BILLING_SCHEMAS[table].fields:
        name, dtype = field.name, field.dataType
        if name in given:
            value = given[name]
            if dtype == MONEY and value is not None:
                value = Decimal(str(value))
            if dtype == TIME and isinstance(value, str):
                value = d(value)
        elif dtype == ID:
            value = ACCOUNT if name.endswith("account_id") else None
        elif dtype == MONEY:
            if table == "bill_items" and name == "original_amount":
                value = Decimal(str(given["item_amount"]))
            else:
                value = Decimal(0)
        elif dtype == TIME:
            value = DAY0
        elif dtype == TEXT:
            value = TEXT_DEFAULTS.get(name)
        else:
            value = None
        out.append(value)
    return tuple(out)


def rows(table: str, header: str, *lines: tuple) -> list[tuple]:
    cols = header.split()
    return [_fill(table, dict(zip(cols, line))) for line in lines]


def golden_rows() -> dict[str, list[tuple]]:
    return {
        "billing_accounts": rows("billing_accounts", "account_id", (ACCOUNT,)),
        "policy_terms": rows(
            "policy_terms",
            "policy_term_id policy_reference term_status hold_type",
            (1, "POL-1", "IF", "NH"),
            (2, "POL-2", "CN", "NH"),
            (3, "POL-3", "PC", "NH"),
            (4, "POL-4", "IF", "HB"),
            (5, "POL-5", "IF", None),
        ),
        "bill_items": rows(
            "bill_items",
            "item_id policy_term_id posted_at item_amount",
            (10, 1, "2024-01-01", 300),
            (11, 1, "2024-03-01", 40),
            (12, 1, "2024-02-06 00:43:59.700", 7),
            (20, 2, "2024-01-01", 130),
            (30, 3, "2024-01-01", 60),
            (40, 4, "2024-01-01", 70),
            (50, 5, "2024-01-01", 90),
            (90, 1, "2024-02-06", -15),
            (91, 1, "2024-01-15", -9),
            (92, 2, "2024-03-01", -20),
        ),
        "item_schedules": rows(
            "item_schedules",
            "schedule_id item_id policy_term_id installment_date schedule_amount "
            "redistributed_amount closed_to_cash_amount first_invoice_id",
            (101, 10, 1, "2024-02-06", 100, 0, 0, None),
            (102, 10, 1, "2024-05-06", 100, 10, 0, None),
            (103, 10, 1, "2024-08-06", 100, 0, 0, None),
            (111, 11, 1, "2024-01-06", 40, 0, 0, None),
            (121, 12, 1, "2024-01-06", 7, 0, 0, 1),
            (201, 20, 2, "2024-08-06", 80, 0, 30, None),
            (202, 20, 2, "2024-11-06", 50, 0, 50, None),
            (301, 30, 3, "2024-03-06", 60, 0, 0, None),
            (401, 40, 4, "2024-03-06", 70, 0, 0, None),
            (501, 50, 5, "2024-03-06", 90, 0, 0, None),
        ),
        "credit_allocations": rows(
            "credit_allocations",
            "item_id destination_id amount",
            (90, 102, 10),
            (90, 102, 5),
            (91, 102, 5),
            (91, 101, 4),
            (92, 201, 20),
        ),
        "payments": rows("payments", "payment_id", (1,), (2,), (3,)),
        "payment_allocations": rows(
            "payment_allocations",
            "allocation_id payment_id destination_id allocation_type amount "
            "transferred_from_id expired_at expiration_reason transaction_guid",
            (1, 1, 101, "IS", 30, None, None, None, "G1"),
            (2, 1, 0, "SU", 30, 1, "2024-02-06", "TROU", "G1"),
            (3, 2, 101, "IS", 25, None, None, None, "G2"),
            (4, 3, 101, "IS", 11, None, None, None, "G3"),
        ),
        "payment_reversals": rows(
            "payment_reversals",
            "payment_id transaction_guid created_at",
            (2, "G2", "2024-03-01"),
            (3, "G3", "2024-05-06"),
        ),
        "charges": rows(
            "charges",
            "charge_id installment_date",
            (900, "2024-03-06"),
            (901, "2023-01-06"),
        ),
        "write_offs": rows(
            "write_offs",
            "write_off_id policy_term_id source_id source_type write_off_type requested_at original_amount",
            (1, 1, 102, "IS", "WO", "2024-03-10", 3),
            (2, None, 900, "CH", "WA", "2024-03-10", 6),
            (3, None, 901, "CH", "WA", "2023-01-10", 8),
        ),
        "write_off_reversals": rows(
            "write_off_reversals",
            "reversal_id write_off_id reversed_at amount",
            (1, 1, "2024-04-01 13:30:00", 2),
            (2, 3, "2023-02-01 09:00:00", 8),
        ),
        # One code twice, one code missing (UNK) and one description that
        # needs XML escaping.
        "code_lists": rows(
            "code_lists",
            "code description",
            ("NEW", "New business"),
            ("NEW", "New policy"),
            ("ENDT", "Endorsement <A & B>"),
            ("REIN", "Reinstatement"),
            ("WO", "Write-off"),
        ),
    }


def golden_tables(spark: SparkSession, overrides: dict[str, list[tuple]] | None = None) -> BillingTables:
    data = golden_rows()
    data.update(overrides or {})
    return BillingTables(
        **{
            name: conform(name, spark.createDataFrame(data[name], BILLING_SCHEMAS[name]))
            for name in BILLING_SCHEMAS
        }
    )


# (rule, schedule or charge id, amount) of every line the account's invoice
# must carry for the example period.
EXPECTED_LINES = [
    ("R00", None, 10),
    ("R01", 102, 90),
    ("R02", 111, 40),
    ("R03", 101, 45),
    ("R03", 111, 40),
    ("R04", 201, 80),
    ("R05", 102, -15),
    ("R06", 201, -20),
    ("R07", 102, -5),
    ("R08", 101, -4),
    ("R09", 102, -3),
    ("R10", 102, 2),
    ("R11", 900, -6),
    ("R12", 901, 8),
]
