"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("shoppers", "products", "shop_orders", "order_lines", "reviews", "rating_events", "incoming_orders",
          "incoming_order_lines", "incoming_shoppers", "incoming_products", "incoming_reviews")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same(a, b, atol: float = 1e-6, rtol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(atol, rtol * max(abs(a), abs(b)))
    return str(a) == str(b)


def assert_frames_match(spark_df, con, sql: str, key=None, atol: float = 1e-6, ordered=False):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        w.sort(key=lambda r: _key([r[i] for i in idx]))
    elif not ordered:
        g.sort(key=_key)
        w.sort(key=_key)
    for rg, rw in zip(g, w):
        for c, x, y in zip(cols, rg, rw):
            assert same(x, y, atol), f"column {c}: {x!r} != {y!r} in {rg} vs {rw}"
