"""Transfers, double payments, spells and changed lines on small tables made up here, against trying all."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from billcycle import jobs
from billcycle.plans import reconciliation
from billcycle.plans.debts import oldest_debt_first
from billcycle.plans.line_changes import SAME_LINE, invoice_line_changes
from billcycle.plans.payment_checks import payment_origin_chains, suspected_double_payments
from billcycle.plans.table_digests import differing_keys, differing_ranges, range_digests
from billcycle.sources.schema import BILLING_SCHEMAS
from billcycle.sources.tables import load_billing_tables


@pytest.fixture
def ledger(spark, small_tables):
    """A function from rows by table, as dictionaries, to a ledger that has only these in those tables."""

    def make(**tables):
        made = {}
        for name, rows in tables.items():
            schema = BILLING_SCHEMAS[name]
            made[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
        return load_billing_tables(spark, small_tables).replace(**made)

    return make


def test_chains_of_any_shape_end_at_their_origin(ledger):
    source = {i: i - 1 for i in range(2, 71)}  # a long chain from 1
    source |= {1: None, 100: 5, 101: 5, 102: 100}  # branches
    source |= {200: 999, 201: 200}  # the source is missing
    source |= {300: 302, 301: 300, 302: 301, 303: 301, 304: 303, 310: 310, 311: 310}  # circles and what leads into them
    rows = [{"allocation_id": i, "payment_id": 1, "account_id": i % 7, "transferred_from_id": s} for i, s in source.items()]
    got = {r.allocation_id: tuple(r)[1:] for r in payment_origin_chains(ledger(payment_allocations=rows)).collect()}
    assert got.keys() == source.keys()
    for start in source:
        at, steps = start, 0
        while source[at] in source and steps <= len(source):
            at, steps = source[at], steps + 1
        circle = steps > len(source)
        assert got[start] == ((None, None, None, False, True) if circle else (at, at % 7, steps, source[at] is not None, False))
    assert payment_origin_chains(ledger(payment_allocations=[])).count() == 0


def test_double_payments_are_those_of_all_pairs(ledger):
    rng, begin = random.Random(5), datetime(2024, 2, 20)
    payments = [
        {
            "payment_id": i,
            "initial_account_id": rng.choice([1, 2, None]),
            "received_at": rng.choice([None, *[begin + timedelta(hours=12 * rng.randrange(80)) for _ in range(9)]]),
            "payment_amount": rng.choice([Decimal(5), Decimal(7), Decimal(0), None]),
        }
        for i in range(300)
    ]
    undone = [{"payment_id": rng.randrange(300), "created_at": rng.choice([None, begin + timedelta(hours=12 * rng.randrange(100))])} for _ in range(250)]
    got = {r.payment_id: r.earlier_payment_id for r in suspected_double_payments(ledger(payments=payments, payment_reversals=undone)).collect()}
    want, real = {}, [p for p in payments if p["initial_account_id"] and p["received_at"] and (p["payment_amount"] or 0) > 0]
    for p in real:
        earlier = [
            (q["received_at"], q["payment_id"])
            for q in real
            if (q["initial_account_id"], q["payment_amount"]) == (p["initial_account_id"], p["payment_amount"])
            and (q["received_at"], q["payment_id"]) < (p["received_at"], p["payment_id"])
            and p["received_at"] - q["received_at"] <= timedelta(days=7)
            and not any(r["payment_id"] == q["payment_id"] and r["created_at"] and r["created_at"] <= p["received_at"] for r in undone)
        ]
        if earlier:
            want[p["payment_id"]] = max(earlier)[1]
    assert got == want


def test_money_covers_debts_to_the_cent(ledger):
    """One payment over many months, many in one, rests on either side, and accounts with only one kind."""
    day = datetime(2024, 1, 6)
    zero = dict.fromkeys(["redistributed_amount", "written_off_amount", "closed_to_credit_amount"], Decimal(0))
    owed = [(1, 10, 0), (1, 20, 31), (1, 5, 31), (1, 7, None), (2, 9, 3), (3, 4, 0)]
    paid = [(1, 31, 90), (1, 1, 91), (2, 3, 1), (2, 3, 2), (2, 5, 2), (4, 8, 0)]

    def time(days):
        return None if days is None else day + timedelta(days=days)

    schedules = [
        {"schedule_id": i, "item_id": 1, "account_id": a, "schedule_amount": Decimal(n), "installment_date": time(d), **zero}
        for i, (a, n, d) in enumerate(owed)
    ]
    payments = [
        {"payment_id": i, "initial_account_id": a, "payment_amount": Decimal(n), "received_at": time(d)} for i, (a, n, d) in enumerate(paid)
    ]
    got = oldest_debt_first(ledger(item_schedules=schedules * 2, payments=payments, payment_reversals=[])).collect()
    assert {tuple(r)[:3]: int(r[3]) for r in got} == {
        **{(1, 0, 0): 10, (1, 0, 1): 20, (1, 0, 2): 1, (1, 1, 2): 1, (1, None, 2): 3, (1, None, 3): 7},
        **{(2, 2, 4): 3, (2, 3, 4): 3, (2, 4, 4): 3, (2, 4, None): 2},
        **{(3, None, 5): 4, (4, 5, None): 8},
    }


def test_changes_turn_one_bill_into_the_next(spark, small_tables):
    lines: dict[int, Counter] = {}
    for row in jobs.invoice_runs_by_cycle_table(spark, small_tables).collect():
        lines.setdefault(row.run_id, Counter())[tuple(row[c] for c in SAME_LINE)] += 1
    runs: dict[int, list] = {}
    for row in spark.read.parquet(f"{small_tables}/billing_runs.parquet").collect():
        runs.setdefault(row.account_id, []).append((row.invoice_date is not None, row.invoice_date, row.run_id))
    changes: dict[tuple, list] = {}
    for row in jobs.invoice_line_changes(spark, small_tables).collect():
        changes.setdefault((row.previous_run_id, row.run_id), []).append(row)
    seen = 0
    for own in runs.values():
        ids = [run_id for *_, run_id in sorted(own, key=lambda r: (r[0], r[1] or 0, r[2]))]
        for before, now in zip(ids[:-1], ids[1:], strict=True):
            bill = Counter(lines.get(before, {}))
            for row in changes.pop((before, now), []):
                line = tuple(row[c] for c in SAME_LINE)
                assert bill[line] == row.lines_before != row.lines_now
                bill[line] = row.lines_now
                seen += 1
            assert +bill == lines.get(now, Counter())
    assert seen and not changes


def test_sketches_give_amounts_near_the_asked_rank(spark, small_tables, scratch_dir):
    lines = spark.read.parquet(f"{small_tables}/issued_invoice_lines.parquet").where("invoice_date is not null and invoice_amount is not null")
    months: dict = {}
    for row in lines.collect():
        months.setdefault(row.invoice_date.date().replace(day=1), []).append(row.invoice_amount)
    got = jobs.amount_sketches_by_cycle(spark, small_tables, f"{scratch_dir}/sketches").collect()
    assert len(got) == len(months) * (len(months) + 1) // 2
    for row in got:
        own = sorted(a for m, held in months.items() if row.first_month <= m <= row.last_month for a in held)
        assert row.lines == len(own)
        for q, amount in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            low, high = own.index(amount) + 1, len(own) - own[::-1].index(amount)
            assert low - max(1, len(own) / 100) <= q * len(own) <= high + max(1, len(own) / 100)


def test_digests_lead_to_the_rows_that_differ(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([None, "a", "b"]), rng.choice([None, "a", "b"])) for k in range(-30_000, 30_000, 7)]
    table = spark.createDataFrame(rows, "id bigint, x string, y string")
    swapped = next(r for r in rows[100:] if r[1] is None and r[2])
    other = [(k, y, x) if k == swapped[0] else (k, x, y) for k, x, y in rows[3:]] + [rows[-1], (2_000_000, None, None)]
    copy = spark.createDataFrame(rng.sample(other, len(other)), table.schema)
    ranges = differing_ranges(range_digests(table, "id"), range_digests(copy, "id"))
    assert {r.first for r in ranges.collect()} == {k - k % 1000 for k in (rows[0][0], swapped[0], rows[-1][0], 2_000_000)}
    want = {(k, 1, 0) for k, *_ in rows[:3]} | {(swapped[0], 1, 1), (rows[-1][0], 1, 2), (2_000_000, 0, 1)}
    assert {tuple(r) for r in differing_keys(table, copy, ranges, "id").collect()} == want
    same = differing_ranges(range_digests(table, "id"), range_digests(table.repartition(3), "id"))
    assert differing_keys(table, table, same, "id").count() == 0


def test_larger_ledgers_are_reconciled_in_more_tasks(ledger, monkeypatch):
    monkeypatch.setattr(reconciliation, "_TASK_ROWS", 10)
    rows = [{"schedule_id": i, "account_id": i % 7, "closed_to_cash_amount": Decimal(i % 3)} for i in range(90)]
    paid = [{"allocation_id": i, "destination_id": i, "allocation_type": "IS", "amount": Decimal(1)} for i in range(0, 120, 2)]
    others = dict.fromkeys(["credit_allocations", "write_offs", "write_off_reversals", "payment_reversals"], [])
    found = reconciliation.installment_reconciliation(ledger(item_schedules=rows + rows[:5], payment_allocations=paid, **others))
    assert found.rdd.getNumPartitions() == 10
    want = {i: (i % 7 if i < 90 else None, (i % 3 if i < 90 else 0) - (i % 2 == 0 and 1)) for i in range(120) if i < 90 or i % 2 == 0}
    got = {r.schedule_id: (r.account_id, r.cash_difference) for r in found.collect()}
    assert got == {i: row for i, row in want.items() if row[1]}


def test_lines_are_counted_where_equal_ones_meet(spark, capsys):
    """A count before that would keep nearly every line of a task in memory."""
    runs = spark.createDataFrame([(1, 7, "2024-01-01"), (2, 7, "2024-02-01")], "run_id bigint, account_id bigint, invoice_date string")
    rows = [(str(run), *[name] * len(SAME_LINE)) for run, name in [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b"), (2, "c")]]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("run_id", *SAME_LINE)))
    changes = invoice_line_changes(runs, lines.withColumn("run_id", lines.run_id.cast("bigint")))
    assert {(r.run_id, r.rule_id, r.lines_before, r.lines_now) for r in changes.collect()} == {(2, "a", 2, 1), (2, "c", 0, 1)}
    changes.explain()
    final = capsys.readouterr().out.split("Initial Plan")[-1].splitlines()
    last = max(i for i, step in enumerate(final) if "HashAggregate" in step)
    assert "Exchange" in final[last + 1]
