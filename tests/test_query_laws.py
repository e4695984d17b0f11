"""Queries whose result is left partly open (which row a lookup takes, an
approximate percentile) or that compose other queries are checked against
brute-force versions and the laws they must keep, at sf0.01."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from billcycle import jobs
from billcycle.operators.runs import EXAMPLE_PERIOD, InvoiceParams, invoice_runs, packed_runs
from billcycle.plans.cycles import cycle_params
from billcycle.plans.installments import installment_rows
from billcycle.plans.invoice import invoice_lines
from billcycle.plans.issued import mark_invoiced_installments
from billcycle.sources.tables import load_billing_tables


def _norm_code(v):
    return None if v is None else v.rstrip(" ").upper()


@pytest.fixture(scope="module")
def folder(medium_tables):
    return medium_tables


@pytest.fixture(scope="module")
def schedules(spark, folder):
    return spark.read.parquet(f"{folder}/item_schedules.parquet").select("item_id", "transaction_type").collect()


def test_first_schedule_code_takes_a_code_of_the_item(spark, folder, schedules):
    allowed = defaultdict(set)
    for r in schedules:
        allowed[r["item_id"]].add(_norm_code(r["transaction_type"]))
    got = jobs.first_schedule_code(spark, folder).collect()
    assert sorted(r["item_id"] for r in got) == sorted(allowed)
    for r in got:
        assert r["code"] in allowed[r["item_id"]]


def test_global_schedule_code_is_one_code_of_the_table(spark, folder, schedules):
    got = jobs.global_schedule_code(spark, folder).collect()
    assert len(got) == 1
    assert got[0]["code"] in {_norm_code(r["transaction_type"]) for r in schedules}


def test_code_descriptions_take_a_stored_description(spark, folder):
    stored = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/code_lists.parquet").collect():
        stored[_norm_code(r["code"])].add(r["description"])
    got = jobs.code_descriptions(spark, folder).collect()
    assert sorted(r["code"] for r in got if r["code"] is not None) == sorted(c for c in stored if c is not None)
    for r in got:
        assert r["description"] in stored[r["code"]]


def test_percentiles_are_amounts_within_one_percent_of_rank(spark, folder):
    amounts = defaultdict(list)
    for r in jobs.invoice_line_items(spark, folder).where(F.col("invoice_amount").isNotNull()).collect():
        amounts[r["rule_id"]].append(r["invoice_amount"])
    got = {r["rule_id"]: r for r in jobs.invoice_amount_percentiles(spark, folder).collect()}
    assert set(got) == set(amounts)
    for rule, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[rule]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[rule][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert hi > 0, (rule, col)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (rule, col, lo, hi, target)


def _line_counter(df):
    cols = [c for c in df.columns if c != "cycle_invoice_date"]
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_each_backfill_cycle_equals_a_run_of_that_cycle_alone(spark, folder, scratch_dir):
    first = datetime(2024, 1, 6)
    target = os.path.join(scratch_dir, "backfill")
    back = jobs.invoice_cycle_backfill(spark, folder, target=target, first_cycle=first, cycles=3)
    for params in cycle_params(first, 3):
        cycle = back.where(F.col("cycle_invoice_date") == F.lit(params.invoice_date).cast("timestamp_ntz"))
        alone = jobs.invoice_line_items(spark, folder, params)
        assert _line_counter(cycle) == _line_counter(alone)


def test_what_if_counts_equal_separate_runs_per_switch(spark, folder):
    got = {r["account_id"]: r for r in jobs.pending_cancel_what_if(spark, folder).collect()}
    for flag in (0, 1, 2):
        lines = jobs.invoice_line_items(spark, folder, EXAMPLE_PERIOD.with_switch(flag)).collect()
        per_account = Counter(r["run_account_id"] for r in lines)
        for account, row in got.items():
            assert row[f"lines_{flag}"] == per_account.get(account, 0)
    for row in got.values():
        assert row["lines_2"] <= row["lines_0"] <= row["lines_1"]


def test_guard_drops_and_lines_account_for_every_rule_line(spark, folder):
    kept = Counter(r["rule_id"] for r in jobs.invoice_line_items(spark, folder).collect())
    drops = jobs.account_guard_drops(spark, folder).collect()
    dropped = Counter(r["rule_id"] for r in drops)
    assert set(dropped) <= {"R05", "R06", "R07", "R08", "R12"}
    for r in drops:
        assert r["account_id"] is None or r["account_id"] != r["run_account_id"]
    for r in jobs.rule_totals(spark, folder).collect():
        assert r["kept_lines"] == kept.get(r["rule_id"], 0)
        assert r["rule_lines"] == kept.get(r["rule_id"], 0) + dropped.get(r["rule_id"], 0)


def test_double_billed_are_the_schedules_of_both_rules(spark, folder):
    back = {r["schedule_id"]: r for r in jobs.backdated_installments(spark, folder).collect()}
    carried = {r["schedule_id"]: r for r in jobs.carried_over_installments(spark, folder).collect()}
    got = {r["schedule_id"]: r for r in jobs.double_billed_installments(spark, folder).collect()}
    assert set(got) == set(back) & set(carried)
    for sid, r in got.items():
        assert r["backdated_amount"] == back[sid]["invoice_amount"]
        assert r["carried_amount"] == carried[sid]["invoice_amount"]
        if r["backdated_amount"] is not None and r["carried_amount"] is not None:
            assert r["overlap_amount"] == min(r["backdated_amount"], r["carried_amount"])
        else:
            assert r["overlap_amount"] is None


def test_lines_are_described_by_a_code_of_their_item(spark, folder, schedules):
    codes = defaultdict(set)
    for row in schedules:
        codes[row["item_id"]].add(_norm_code(row["transaction_type"]))
    anywhere = set().union(*codes.values())
    texts = defaultdict(set)
    for row in spark.read.parquet(f"{folder}/code_lists.parquet").collect():
        texts[_norm_code(row["code"])].add(row["description"])
    items = {r["item_id"]: _norm_code(r["transaction_type"]) for r in spark.read.parquet(f"{folder}/bill_items.parquet").collect()}
    seen = set()
    for row in jobs.line_descriptions(spark, folder).collect():
        rule, item = row["rule_id"], row["line_item_id"]
        seen.add(rule)
        if rule <= "R04":
            assert row["code"] in codes[item]
        elif rule <= "R08":
            assert row["code"] == items[item]
        else:
            assert row["code"] in ({"WO"} if rule == "R09" else anywhere)
        assert row["description"] in (texts.get(row["code"]) or {None})
    assert seen == {f"R{k:02d}" for k in range(1, 11)}


def test_containers_count_their_elements(spark, folder):
    for row in jobs.line_items_container_xml(spark, folder).collect():
        assert row["line_count"] == len(ET.fromstring(row["container"]))


def test_runs_from_a_table_equal_each_run_alone(spark, folder):
    table = spark.read.parquet(f"{folder}/billing_runs.parquet").collect()
    lines = defaultdict(Counter)
    for row in jobs.invoice_runs_by_cycle_table(spark, folder).collect():
        lines[row["run_id"]][tuple(row)[1:]] += 1
    busiest = sorted((r for r in table if r["include_pending_cancel"] is not None), key=lambda r: -sum(lines[r["run_id"]].values()))
    for run in busiest[:2]:
        names = ("invoice_date", "last_produced_at", "last_invoice_date", "include_pending_cancel", "service_charge", "run_ts")
        alone = jobs.invoice_line_items(spark, folder, InvoiceParams(**{n: run[n] for n in names}))
        alone = alone.where(F.col("run_account_id") == run["account_id"])
        assert lines[run["run_id"]] == Counter(map(tuple, alone.collect()))


def test_marked_installments_are_not_billed_again(spark, folder, scratch_dir):
    marked = jobs.mark_invoiced_installments(spark, folder, target=f"{scratch_dir}/marked")
    before = load_billing_tables(spark, folder)
    runs = invoice_runs(before.billing_accounts, EXAMPLE_PERIOD)
    after = before.replace(item_schedules=marked)
    assert marked.count() == before.item_schedules.count()
    assert {r["rule_id"] for r in installment_rows(after, runs).select("rule_id").distinct().collect()} <= {"R02"}
    billed = {r["schedule_id"]: r["account_id"] for r in installment_rows(before, runs).collect()}
    used = {r["first_invoice_id"] for r in before.item_schedules.collect()}
    new = defaultdict(set)
    for row in marked.collect():
        if row["schedule_id"] in billed:
            assert row["invoice_status"] == "I" and row["first_invoice_id"] is not None
        if row["first_invoice_id"] not in used:
            new[row["first_invoice_id"]].add(billed[row["schedule_id"]])
    assert new and all(len(accounts) == 1 for accounts in new.values())
    issued_lines = spark.read.parquet(f"{folder}/issued_invoice_lines.parquet")
    again = mark_invoiced_installments(after, runs, issued_lines)
    assert again.exceptAll(marked).count() == marked.exceptAll(again).count() == 0


def test_statement_reconciles_backfill_and_payments(spark, folder, scratch_dir):
    totals, new, seen = Counter(), Counter(), set()
    t = load_billing_tables(spark, folder)
    sets = cycle_params(datetime(2024, 1, 6), 12)
    rows = invoice_lines(t, invoice_runs(t.billing_accounts, sets)).orderBy("run_period").collect()
    entries = []
    for r in rows:
        rule, account, k = r["rule_id"], r["run_account_id"], r["run_period"]
        entry = (
            ("fee", k) if rule == "R00"
            else ("installment", r["schedule_id"]) if rule <= "R04"
            else ("credit", r["line_item_id"], r["schedule_id"]) if rule <= "R08"
            else ("write-off" if rule in ("R09", "R11") else "reversal", r["line_item_id"])
        )
        entries.append((account, entry, k, r["invoice_amount"] or 0))
    first = {}
    for account, entry, k, amount in entries:
        first.setdefault((account, entry), k)
        totals[account, k] += amount
        new[account, k] += amount if first[account, entry] == k else 0
    reversed_at = {}
    for r in t.payment_reversals.collect():
        if r["created_at"] is not None:
            reversed_at[r["payment_id"]] = min(r["created_at"], reversed_at.get(r["payment_id"], r["created_at"]))
    received, returned = Counter(), Counter()
    for r in t.payments.collect():
        for k, p in enumerate(sets):
            for when, into in ((r["received_at"], received), (reversed_at.get(r["payment_id"]), returned)):
                if when is not None and p.last_invoice_date <= when < p.invoice_date:
                    into[r["initial_account_id"], k] += r["payment_amount"] or 0
    got = jobs.account_statement_history(spark, folder).orderBy("account_id", "cycle_invoice_date").collect()
    accounts = sorted(r["account_id"] for r in t.billing_accounts.collect())
    assert [(r["account_id"], r["cycle_invoice_date"]) for r in got] == [(a, p.invoice_date) for a in accounts for p in sets]
    balance = 0
    for i, r in enumerate(got):
        key = (r["account_id"], i % 12)
        balance = (balance if i % 12 else 0) + new[key] - received[key] + returned[key]
        assert tuple(r)[2:] == (totals[key], new[key], received[key], returned[key], balance)


def test_scans_get_the_period_and_invoicing_filters(spark, folder, capsys):
    jobs.current_installments(spark, folder).explain("formatted")
    (pushed,) = [x for x in capsys.readouterr().out.splitlines() if "PushedFilters" in x and "first_invoice_id" in x]
    assert "IsNull(first_invoice_id)" in pushed
    assert "GreaterThan(installment_date" in pushed and "LessThanOrEqual(installment_date" in pushed


def test_cycles_begin_at_the_end_of_shorter_months():
    assert [p.invoice_date.day for p in cycle_params(datetime(2024, 1, 31), 4)] == [29, 31, 30, 31]


def test_packed_runs_bill_what_single_runs_bill(spark, small_tables):
    t = load_billing_tables(spark, small_tables)
    # made up for the test: some installments come again, open or closed
    again = t.item_schedules.where("schedule_id % 5 = 0").withColumn("closed_indicator", F.expr("if(schedule_id % 2 = 0, 'N', 'Y')"))
    t = t.replace(item_schedules=t.item_schedules.unionByName(again))
    sets = cycle_params(datetime(2024, 1, 6), 3)
    packed = packed_runs(t.billing_accounts, sets)
    assert packed.count() == t.billing_accounts.count()  # however many periods there are
    lines = [Counter(map(tuple, invoice_lines(t, r).collect())) for r in (packed, invoice_runs(t.billing_accounts, sets))]
    assert lines[0] == lines[1]
    assert {line[1] for line in lines[0]} == {0, 1, 2}
