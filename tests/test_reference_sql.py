"""Each query that has a SQL statement of its result returns the same
multiset of rows as that statement run by DuckDB over the same tables, at
sf0.01 and on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from billcycle import jobs
from billcycle.reference_sql import reference_sql
from billcycle.sources.schema import INVOICING_SCHEMAS, TABLE_NAMES

STATEMENTS = reference_sql()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    return v


def _duckdb_rows(folder: str, sql: str, cols: list[str]) -> Counter:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *INVOICING_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{Path(folder) / name}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def _spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, folder)
    assert _spark_rows(df) == _duckdb_rows(folder, STATEMENTS[name], df.columns)
