"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, data_dir: str, sql: str) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
    return sum(want.values())
