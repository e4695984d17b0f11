"""Invoice documents parsed back give exactly each account's invoice lines,
and a repeated delivery leaves one document per account; at sf0.01."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from billcycle import jobs
from billcycle.plans import documents
from billcycle.sinks.delivery import deliver, read_delivered


def _time_text(v):
    if v is None:
        return None
    text = v.strftime("%Y-%m-%dT%H:%M:%S")
    if v.microsecond:
        text += f".{v.microsecond:06d}".rstrip("0")
    return text


def _amount_text(v, whole=False):
    if v is None:
        return None
    return str(int(v)) if whole else f"{v:.4f}"


def _expected(row) -> tuple:
    fee = row["rule_id"] == "R00"
    attrs = {
        "Type": row["line_type"],
        "AccountId": str(row["account_id"]) if row["account_id"] is not None else None,
        "PolicyTermId": "" if fee else (str(row["policy_term_id"]) if row["policy_term_id"] is not None else None),
        "PolicyReference": row["policy_reference"],
        "TransactionReference": row["transaction_reference"],
        "TransactionAmount": _amount_text(row["transaction_amount"], fee),
        "TransactionEffectiveDate": _time_text(row["effective_date"]),
        "ReceivableTypeCode": row["receivable_type"],
        "InvoiceAmount": _amount_text(row["invoice_amount"], fee),
    }
    if fee:
        attrs["TransactionTypeCode"] = "S"
    else:
        attrs["Description"] = row["description"]
    return tuple(sorted((k, v) for k, v in attrs.items() if v is not None))


@pytest.fixture(scope="module")
def folder(medium_tables):
    return medium_tables


def test_documents_hold_exactly_the_invoice_lines(spark, folder):
    want = defaultdict(Counter)
    for r in jobs.invoice_line_items(spark, folder).collect():
        want[r["run_account_id"]][_expected(r)] += 1
    docs = jobs.invoice_documents(spark, folder).collect()
    accounts = {r["account_id"] for r in spark.read.parquet(f"{folder}/billing_accounts.parquet").collect()}
    assert sorted(r["account_id"] for r in docs) == sorted(accounts)
    for d in docs:
        root = ET.fromstring(d["document"])
        assert root.tag == "InvoiceCurrentLineItemss"
        (container,) = root.findall(f"./InvoiceCurrentLineItems/{documents.CONTAINER}")
        elements = list(container)
        got = Counter(tuple(sorted(e.attrib.items())) for e in elements)
        assert got == want.get(d["account_id"], Counter()), d["account_id"]
        if elements and any(e.get("Type") == "Z" for e in elements):
            assert elements[0].get("Type") == "Z"


def test_rerun_delivery_leaves_one_document_per_account(spark, folder, scratch_dir):
    target = os.path.join(scratch_dir, "delivery")
    first = jobs.invoice_delivery_restart(spark, folder, target=target)
    n = first.count()
    second = jobs.invoice_delivery_restart(spark, folder, target=target)
    ids = [r["account_id"] for r in second.select("account_id").collect()]
    assert len(ids) == len(set(ids)) == n


def test_a_delivery_stopped_before_its_record_is_never_read(spark, scratch_dir):
    target = os.path.join(scratch_dir, "stopped-delivery")
    rows = spark.range(3)
    rows.write.parquet(f"{target}/attempt-stopped")  # all files written, not recorded
    with pytest.raises(FileNotFoundError):
        read_delivered(spark, target)
    deliver(rows, target)
    spark.range(5).write.parquet(f"{target}/attempt-stopped-again")
    assert read_delivered(spark, target).count() == 3
