"""Loading the billing tables: declared types are applied without
inference, and a missing or mistyped column stops the load naming both."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from billcycle import jobs
from billcycle.sources.schema import BILLING_SCHEMAS, TABLE_NAMES
from billcycle.sources.tables import SchemaMismatch, billing_tables_load, load_billing_tables


def _copy_with(spark, small_tables, target, table, change):
    os.makedirs(target)
    for name in TABLE_NAMES:
        src = os.path.join(small_tables, f"{name}.parquet")
        dst = os.path.join(target, f"{name}.parquet")
        if name == table:
            change(spark.read.parquet(src)).write.parquet(dst)
        elif os.path.isdir(src):
            shutil.copytree(src, dst)
        else:
            shutil.copyfile(src, dst)


def test_tables_load_with_declared_types(spark, small_tables):
    t = load_billing_tables(spark, small_tables)
    for name, df in t.items():
        assert df.schema == BILLING_SCHEMAS[name]
    counts = {r["table_name"]: r["row_count"] for r in billing_tables_load(t).collect()}
    assert set(counts) == set(TABLE_NAMES)
    assert counts["item_schedules"] == spark.read.parquet(f"{small_tables}/item_schedules.parquet").count()


def test_missing_column_names_table_and_column(spark, small_tables, scratch_dir):
    target = os.path.join(scratch_dir, "missing-column")
    _copy_with(spark, small_tables, target, "charges", lambda df: df.drop("installment_date"))
    with pytest.raises(SchemaMismatch, match=r"charges\.installment_date"):
        billing_tables_load(load_billing_tables(spark, target))


def test_mistyped_column_names_table_and_column(spark, small_tables, scratch_dir):
    target = os.path.join(scratch_dir, "mistyped-column")
    _copy_with(
        spark, small_tables, target, "write_offs", lambda df: df.withColumn("original_amount", F.col("original_amount").cast("double"))
    )
    with pytest.raises(SchemaMismatch, match=r"write_offs\.original_amount"):
        billing_tables_load(load_billing_tables(spark, target))


def test_part_file_without_a_column_stops_the_load(spark, small_tables, scratch_dir):
    """Wherever it sorts among the part files; Spark alone would fill in NULLs."""
    for number, order in enumerate(("a", "z")):
        target = os.path.join(scratch_dir, f"part-file-{number}")
        _copy_with(spark, small_tables, target, "item_schedules", lambda df: df)
        extra = spark.read.parquet(f"{small_tables}/item_schedules.parquet").drop("first_invoice_id").limit(5)
        part = os.path.join(scratch_dir, f"one-part-{number}")
        extra.coalesce(1).write.parquet(part)
        (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        shutil.copyfile(os.path.join(part, file), os.path.join(target, "item_schedules.parquet", f"{order}.parquet"))
        with pytest.raises(SchemaMismatch, match=r"item_schedules\.first_invoice_id"):
            load_billing_tables(spark, target).item_schedules


def test_a_job_reads_only_the_tables_it_uses(spark, small_tables, scratch_dir):
    target = os.path.join(scratch_dir, "one-table")
    os.makedirs(target)
    spark.read.parquet(f"{small_tables}/policy_terms.parquet").write.parquet(f"{target}/policy_terms.parquet")
    assert jobs.terms_not_on_hold(spark, target).count() == jobs.terms_not_on_hold(spark, small_tables).count()
