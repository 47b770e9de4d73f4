"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["comic_landing", "comic_landing_legacy", "api_polls", "comic_staging", "comic_dim",
          "comic_cost", "comic_views", "comic_reviews"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    con.close()
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    return v


def assert_same_bag(got: list[tuple], want: list[tuple]) -> None:
    key = lambda r: tuple((x is None, str(x)) for x in r)
    g, w = sorted(got, key=key), sorted(want, key=key)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
