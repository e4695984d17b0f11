"""Ledger rows arriving as streams, split and out of order: once everything
has arrived the current lines equal the batch result, and refreshing again
without new files neither repeats nor loses lines."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from billcycle.operators.runs import EXAMPLE_PERIOD, invoice_runs
from billcycle.plans.installments import backdated_installments
from billcycle.plans.invoice import invoice_line_items
from billcycle.sinks.revisions import revisions
from billcycle.sources.tables import SchemaMismatch, load_billing_tables
from billcycle.streaming.ledger_stream import (
    LATE_POSTING_TABLES,
    STREAMED_TABLES,
    current_invoice_lines,
    current_late_postings,
    land_streams,
    late_postings_stream,
)


def _bag(df):
    cols = df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def _arrive(t, inbox, tables, half):
    """Write one half of each table (split by a hash of its rows) into the inbox."""
    for name in tables:
        df = getattr(t, name)
        part = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == half
        df.where(part).write.mode("append").parquet(os.path.join(inbox, f"{name}.parquet"))


def test_late_postings_stream_ends_at_the_batch_result(spark, small_tables, scratch_dir):
    t = load_billing_tables(spark, small_tables)
    want = _bag(backdated_installments(t, invoice_runs(t.billing_accounts, EXAMPLE_PERIOD)))
    base = os.path.join(scratch_dir, "late-postings")
    inbox, state = os.path.join(base, "inbox"), os.path.join(base, "state")
    # installments first, their items later
    _arrive(t, inbox, ["item_schedules"], 0)
    current_late_postings(spark, inbox, small_tables, state)
    _arrive(t, inbox, ["bill_items"], 0)
    _arrive(t, inbox, ["bill_items"], 1)
    _arrive(t, inbox, ["item_schedules"], 1)
    assert _bag(current_late_postings(spark, inbox, small_tables, state)) == want
    assert _bag(current_late_postings(spark, inbox, small_tables, state)) == want
    assert set(LATE_POSTING_TABLES) <= set(STREAMED_TABLES)


def test_invoice_lines_stream_ends_at_the_batch_result(spark, small_tables, scratch_dir):
    t = load_billing_tables(spark, small_tables)
    want = _bag(invoice_line_items(t, invoice_runs(t.billing_accounts, EXAMPLE_PERIOD)))
    base = os.path.join(scratch_dir, "invoice-lines")
    inbox, state = os.path.join(base, "inbox"), os.path.join(base, "state")
    _arrive(t, inbox, STREAMED_TABLES, 1)
    first = _bag(current_invoice_lines(spark, inbox, small_tables, state))
    _arrive(t, inbox, STREAMED_TABLES, 0)
    assert _bag(current_invoice_lines(spark, inbox, small_tables, state)) == want
    assert _bag(current_invoice_lines(spark, inbox, small_tables, state)) == want
    assert first != want


def test_files_with_an_old_date_are_taken_in(spark, small_tables, scratch_dir):
    t = load_billing_tables(spark, small_tables)
    want = _bag(backdated_installments(t, invoice_runs(t.billing_accounts, EXAMPLE_PERIOD)))
    base = os.path.join(scratch_dir, "old-files")
    inbox, state = os.path.join(base, "inbox"), os.path.join(base, "state")
    _arrive(t, inbox, LATE_POSTING_TABLES, 0)
    first = _bag(current_late_postings(spark, inbox, small_tables, state))
    here = {os.path.join(d, f) for d, _, files in os.walk(inbox) for f in files}
    _arrive(t, inbox, LATE_POSTING_TABLES, 1)
    month_ago = time.time() - 30 * 86400
    for folder, _, files in os.walk(inbox):
        for file in files:
            if os.path.join(folder, file) not in here:
                os.utime(os.path.join(folder, file), (month_ago, month_ago))
    assert first != want
    assert _bag(current_late_postings(spark, inbox, small_tables, state)) == want


def test_a_restarted_stream_finds_its_progress(spark, small_tables, scratch_dir):
    """Stopped between landing and delivery, the job goes on where it was."""
    t = load_billing_tables(spark, small_tables)
    want = _bag(backdated_installments(t, invoice_runs(t.billing_accounts, EXAMPLE_PERIOD)))
    lasting = os.path.join(scratch_dir, "lasting")
    spark.conf.set("spark.billcycle.dir", lasting)
    try:
        state = f"{lasting}/late_postings_stream"
        land_streams(spark, small_tables, f"{state}/landed", f"{state}/checkpoints", LATE_POSTING_TABLES)
        assert _bag(late_postings_stream(spark, small_tables)) == want
        assert _bag(late_postings_stream(spark, small_tables)) == want
    finally:
        spark.conf.unset("spark.billcycle.dir")


def test_late_rows_replace_only_the_lines_they_can_change(spark, small_tables, scratch_dir):
    """A row of each streamed table is held back and arrives alone."""
    t = load_billing_tables(spark, small_tables)
    base = os.path.join(scratch_dir, "late-rows")
    inbox, state = os.path.join(base, "inbox"), os.path.join(base, "state")
    billed = invoice_line_items(t, invoice_runs(t.billing_accounts, EXAMPLE_PERIOD))
    account = billed.where("rule_id = 'R01'").orderBy("run_account_id").first().run_account_id
    late = {
        "item_schedules": t.item_schedules.where(F.col("account_id") == account).orderBy(F.desc("schedule_id")).limit(1),
        "write_offs": t.write_offs.where("source_type = 'IS'").orderBy("write_off_id").limit(1),
        "payment_reversals": t.payment_reversals.orderBy("payment_id").limit(1),
    }
    late = {name: spark.createDataFrame(df.collect(), df.schema) for name, df in late.items()}
    for name in STREAMED_TABLES:
        df = getattr(t, name)
        (df.exceptAll(late[name]) if name in late else df).write.parquet(os.path.join(inbox, f"{name}.parquet"))
    current_invoice_lines(spark, inbox, small_tables, state)
    for name, df in late.items():
        df.write.mode("append").parquet(os.path.join(inbox, f"{name}.parquet"))
        lines = current_invoice_lines(spark, inbox, small_tables, state)
        newest = revisions(spark, f"{state}/lines")[-1]
        replaced = spark.read.parquet(f"{state}/lines/{newest.folder}/accounts")
        assert not newest.is_whole and 1 <= replaced.count() <= 3
    assert _bag(lines) == _bag(billed)


def test_a_streamed_file_without_a_column_stops_the_stream(spark, small_tables, scratch_dir):
    t = load_billing_tables(spark, small_tables)
    base = os.path.join(scratch_dir, "narrow-file")
    inbox, state = os.path.join(base, "inbox"), os.path.join(base, "state")
    _arrive(t, inbox, LATE_POSTING_TABLES, 0)
    t.item_schedules.drop("first_invoice_id").limit(5).write.mode("append").parquet(f"{inbox}/item_schedules.parquet")
    with pytest.raises(SchemaMismatch, match=r"item_schedules\.first_invoice_id"):
        current_late_postings(spark, inbox, small_tables, state)
