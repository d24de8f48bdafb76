"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables.

Values are normalised (instants to UTC microseconds, dates and decimals to
text, NaN to a marker) and compared as multisets, so row order is ignored
unless ``ordered`` is set.  Doubles compare exactly: the queries sum money
as integers, so both engines must agree to the last bit.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("customers", "products", "shop_orders", "order_items", "order_updates", "events", "documents")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def spark_rows(df, digits=None):
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def duck_rows(con, sql, digits=None):
    return [tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False, digits=None):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        for i, (g, w) in enumerate(zip(got, want)):
            assert g == w, f"row {i}: {g} != {w}"
        return
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).items())[:3]
        missing = list((cw - cg).items())[:3]
        raise AssertionError(f"rows differ; spark-only {extra}; duckdb-only {missing}")
