"""Minute rounding of run parameters and ISO text of times, in Python and as
columns, whatever the session time zone."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from billcycle.functions.times import iso_text, round_to_minute, round_to_minute_col

CASES = [
    (datetime(2024, 2, 6, 0, 43, 59, 380000), datetime(2024, 2, 6, 0, 44)),
    (datetime(2024, 2, 6, 0, 43, 29, 999000), datetime(2024, 2, 6, 0, 44)),
    (datetime(2024, 2, 6, 0, 43, 29, 998999), datetime(2024, 2, 6, 0, 43)),
    (datetime(2024, 2, 6, 0, 0), datetime(2024, 2, 6, 0, 0)),
    (datetime(2024, 12, 31, 23, 59, 45), datetime(2025, 1, 1, 0, 0)),
    # wall times inside a daylight-saving gap of some zones
    (datetime(2024, 3, 10, 2, 30, 10), datetime(2024, 3, 10, 2, 30)),
    (datetime(2024, 3, 31, 2, 15, 40), datetime(2024, 3, 31, 2, 16)),
]


@pytest.mark.parametrize("value, rounded", CASES)
def test_round_to_minute(value, rounded):
    assert round_to_minute(value) == rounded


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin", "Asia/Kolkata"])
def test_column_rounding_matches_python_in_any_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v,) for v, _ in CASES] + [(None,)], "t timestamp_ntz")
        got = [r["r"] for r in df.select(round_to_minute_col(F.col("t")).alias("r")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [r for _, r in CASES] + [None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_text(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [
                (datetime(2024, 5, 6, 1, 0),),
                (datetime(2024, 5, 6, 1, 0, 0, 380000),),
                (datetime(2024, 3, 10, 2, 30, 10, 5000),),
                (None,),
            ],
            "t timestamp_ntz",
        )
        got = [r["s"] for r in df.select(iso_text(F.col("t")).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-05-06T01:00:00", "2024-05-06T01:00:00.38", "2024-03-10T02:30:10.005", None]


def test_literals_keep_their_wall_time_when_driver_and_session_zones_differ(spark, monkeypatch):
    import time

    from billcycle.functions.times import ntz_literal
    from billcycle.operators.runs import EXAMPLE_PERIOD, invoice_runs

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        (row,) = spark.range(1).select(ntz_literal(datetime(2024, 2, 6)).alias("t")).collect()
        accounts = spark.createDataFrame([(1,)], "account_id bigint")
        (run,) = invoice_runs(accounts, EXAMPLE_PERIOD).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert row["t"] == datetime(2024, 2, 6)
    assert run["last_invoice_date"] == datetime(2024, 2, 6)
    assert run["last_produced_at"] == datetime(2024, 2, 6, 0, 44)
    assert run["run_ts"] == datetime(2024, 5, 6, 1, 0)
