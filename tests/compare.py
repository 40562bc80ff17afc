"""Comparing result rows as multisets, with times as epoch ms and decimals exactly."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pandas as pd


def _value(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.value // 10**6
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows(seq) -> list[tuple]:
    """Rows as sorted tuples of plain values."""
    out = [tuple(_value(x) for x in r) for r in seq]
    return sorted(out, key=_key)


def duckdb_rows(sf_dir: str, sql: str) -> list[tuple]:
    """``sql`` run by DuckDB over every table of ``sf_dir`` as a view named after it."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[: -len('.parquet')]} AS SELECT * FROM read_parquet('{sf_dir}/{f}')")
    return rows(con.execute(sql).fetchall())


def assert_same(actual, expected):
    a, e = rows(actual), rows(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; only actual: {sorted(sa - se, key=_key)[:5]}; "
            f"only expected: {sorted(se - sa, key=_key)[:5]}"
        )
