"""Comparing a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

VIEWS = [
    "upload_requests",
    "upload_lines",
    "chunk_files",
    "chunk_messages",
    "raw_files",
    "raw_trips",
    "bronze_trips",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables_dir}/{v}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        return v.isoformat()
    return v


def _sort_key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.3f}")
    return (x is None, str(x))


def _rows(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    got = _rows([tuple(r) for r in spark_df.collect()])
    want = _rows(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _equal(a, b), (a, b)
    return len(got)
