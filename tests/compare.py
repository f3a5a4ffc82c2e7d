"""Comparing a DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "ad_events", "adlog_lines", "app_catalog", "stop_words",
    "poi_responses", "geo_responses", "profile_store",
)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("null",)
        return ("f", v + 0.0)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _sort_key(v):
    """Orders rows by their values, with floats coarsened so that last-digit
    differences between engines cannot reorder rows."""
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", round(v[1], 3))
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(_sort_key(r)))


def same(a, b) -> bool:
    """Equal normalized values; floats agree to a relative 1e-9."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        if a and b and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == list(cols), (df.columns, cols)
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert same(g, w), (g, w)
