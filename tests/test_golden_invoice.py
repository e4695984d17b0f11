"""The hand-made account: every rule, its amount, the pending-cancellation
switch and the XML document."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from dataclasses import replace
from decimal import Decimal

import pytest

from billcycle.operators.runs import EXAMPLE_PERIOD, invoice_runs
from billcycle.plans import documents, invoice
from billcycle.plans.what_if import pending_cancel_what_if

from tests.golden import ACCOUNT, EXPECTED_LINES, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def _lines(tables, params=EXAMPLE_PERIOD):
    runs = invoice_runs(tables.billing_accounts, params)
    return invoice.invoice_lines(tables, runs).collect()


def test_every_rule_fires_with_the_worked_out_amounts(tables):
    got = sorted(
        (r["rule_id"], r["schedule_id"], int(r["invoice_amount"])) for r in _lines(tables)
    )
    assert got == sorted(EXPECTED_LINES, key=lambda x: (x[0], x[1] or 0))


def test_total_due(tables):
    lines = _lines(tables)
    assert len(lines) == 14
    assert sum(r["invoice_amount"] for r in lines) == Decimal(262)
    assert {r["run_account_id"] for r in lines} == {ACCOUNT}


@pytest.mark.parametrize(
    "switch, count, total, absent",
    [
        (0, 14, 262, set()),
        (1, 15, 322, set()),
        (2, 10, 195, {"R01", "R05", "R07", "R09"}),
    ],
)
def test_pending_cancel_switch(tables, switch, count, total, absent):
    lines = _lines(tables, EXAMPLE_PERIOD.with_switch(switch))
    assert len(lines) == count
    assert sum(r["invoice_amount"] for r in lines) == Decimal(total)
    assert not absent & {r["rule_id"] for r in lines}
    if switch == 1:
        assert 301 in {r["schedule_id"] for r in lines if r["rule_id"] == "R01"}


def test_what_if_reports_all_three_switch_values(tables):
    row = pending_cancel_what_if(tables, EXAMPLE_PERIOD).collect()[0]
    assert (row["lines_0"], row["lines_1"], row["lines_2"]) == (14, 15, 10)
    assert (row["total_0"], row["total_1"], row["total_2"]) == (Decimal(262), Decimal(322), Decimal(195))


def test_rule_totals_list_every_rule(tables):
    runs = invoice_runs(tables.billing_accounts, EXAMPLE_PERIOD)
    totals = {r["rule_id"]: r for r in invoice.rule_totals(tables, runs).collect()}
    assert sorted(totals) == list(invoice.ALL_RULES)
    assert sum(r["kept_lines"] for r in totals.values()) == 14
    assert sum(r["kept_amount"] for r in totals.values()) == Decimal(262)
    assert totals["R03"]["kept_lines"] == 2


def test_invoice_totals(tables):
    runs = invoice_runs(tables.billing_accounts, EXAMPLE_PERIOD)
    (row,) = invoice.invoice_totals(tables, runs).collect()
    assert (row["account_id"], row["line_count"], row["invoice_total"]) == (ACCOUNT, 14, Decimal(262))


def test_document_parses_with_service_charge_first(tables):
    runs = invoice_runs(tables.billing_accounts, EXAMPLE_PERIOD)
    (row,) = documents.invoice_documents(tables, runs).collect()
    root = ET.fromstring(row["document"])
    containers = root.findall(".//" + documents.CONTAINER)
    assert len(containers) == 1
    children = list(containers[0])
    assert len(children) == 14
    assert all(c.tag == documents.ELEMENT for c in children)
    fee, rest = children[0], children[1:]
    assert fee.get("Type") == "Z"
    assert fee.get("PolicyTermId") == ""
    assert fee.get("InvoiceAmount") == "10"
    assert "TransactionTypeCode" in fee.attrib
    assert all(c.get("Type") != "Z" and "TransactionTypeCode" not in c.attrib for c in rest)
    # Charge write-offs and their reversals carry an empty transaction
    # reference and, their effective date being NULL, no such attribute.
    charge_lines = [c for c in rest if c.get("Type") in ("WO", "WR") and c.get("ReceivableTypeCode") == "CH"]
    assert all(c.get("TransactionReference") == "" for c in charge_lines)
    assert len(charge_lines) == 2
    assert all("TransactionEffectiveDate" not in c.attrib for c in charge_lines)
    amounts = sorted(Decimal(c.get("InvoiceAmount")) for c in rest)
    assert sum(amounts) == Decimal(252)


def test_document_omits_null_attributes_and_escapes_text(spark):
    # A made-up code whose description holds characters XML must escape.
    from tests.golden import golden_rows, rows

    codes = golden_rows()["code_lists"] + rows("code_lists", "code description", ("ODD", 'Say "hi" & <go>'))
    items = rows(
        "bill_items",
        "item_id policy_term_id posted_at item_amount transaction_type",
        (10, 1, "2024-01-01", 300, "ODD"),
    )
    scheds = rows(
        "item_schedules",
        "schedule_id item_id policy_term_id installment_date schedule_amount transaction_type",
        (102, 10, 1, "2024-05-06", 100, "ODD"),
    )
    t = golden_tables(
        spark,
        {
            "code_lists": codes,
            "bill_items": items,
            "item_schedules": scheds,
            "credit_allocations": [],
            "write_offs": [],
            "write_off_reversals": [],
            "payment_allocations": [],
            "payment_reversals": [],
            "charges": [],
        },
    )
    runs = invoice_runs(t.billing_accounts, EXAMPLE_PERIOD)
    (row,) = documents.invoice_documents(t, runs).collect()
    root = ET.fromstring(row["document"])
    lines = [e for e in root.findall(".//" + documents.ELEMENT) if e.get("Type") != "Z"]
    assert len(lines) == 1
    attrs = lines[0].attrib
    assert attrs["Description"] == 'Say "hi" & <go>'
    assert "&amp; &lt;go" in row["document"]


def test_account_without_lines_gets_an_empty_container(spark):
    t = golden_tables(
        spark,
        {
            "bill_items": [],
            "item_schedules": [],
            "credit_allocations": [],
            "write_offs": [],
            "write_off_reversals": [],
            "charges": [],
        },
    )
    runs = invoice_runs(t.billing_accounts, EXAMPLE_PERIOD)
    lines = invoice.invoice_lines(t, runs).collect()
    assert [r["rule_id"] for r in lines] == ["R00"]
    no_fee = invoice_runs(t.billing_accounts, replace(EXAMPLE_PERIOD, service_charge=0))
    (row,) = documents.invoice_documents(t, no_fee).collect()
    (container,) = ET.fromstring(row["document"]).findall(".//" + documents.CONTAINER)
    assert len(container) == 0
