"""Bag comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "txn_lines",
    "basket_lines",
    "article_assortment",
    "assortment_hierarchy",
    "promo_plan",
    "key_families",
    "product_attributes",
    "needs_snapshots",
    "needs_names",
    "price_segment_history",
    "lifestage_history",
]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):  # pandas turns whole numbers with gaps into floats
            out.append((1, f"{round(v, 5):+.5f}"))
        elif isinstance(v, dt.date):
            out.append((1, _as_datetime(v).isoformat()))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def same_value(a, b, tol: float = 1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return _as_datetime(a) == _as_datetime(b)
    return a == b


def _as_datetime(v: dt.date) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return dt.datetime(v.year, v.month, v.day)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-7) -> list[str]:
    """Differences between the two results as messages; empty when equal."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns {list(left.columns)} != {list(right.columns)}")
        common = [c for c in left.columns if c in right.columns]
        left, right = left[common], right[common]
    a, b = sorted(rows_of(left), key=_sort_key), sorted(rows_of(right), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = 0
    for ra, rb in zip(a, b):
        if not all(same_value(x, y, tol) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 3:
                problems.append(f"row {ra} != {rb}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
