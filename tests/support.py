"""Helpers for comparing Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "checkouts",
    "web_sessions",
    "touches",
    "ledger",
    "invoices",
    "firms",
    "identity_links",
]


def canon(value):
    """A hashable, type-tolerant form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.12g}") if value == value else None
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list | tuple):
        return tuple(canon(v) for v in value)
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return value


def spark_rows(df):
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(canon(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(left, right):
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    assert a == b, f"rows differ\nonly in first: {only_a}\nonly in second: {only_b}"
