"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "website_sessions",
    "website_pageviews",
    "website_orders",
    "website_session_visitors",
    "website_order_items",
    "website_refunds",
)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        if not os.path.exists(f"{location}/{name}.parquet"):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {g} vs {w}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert same_value(a, b), f"row {i} col {j}: {a!r} != {b!r}\n got {g}\nwant {w}"


def assert_matches_sql(df: DataFrame, location: str, sql: str, ordered: bool = False) -> None:
    cols, want = rows_of_sql(duck(location), sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(rows_of_spark(df), want, ordered=ordered)
