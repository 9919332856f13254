"""Comparison of a Spark result with a DuckDB reference result, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = [
    "index_docs",
    "index_history_docs",
    "gauge_docs",
    "news_pages",
    "news_articles",
    "category_docs",
    "asset_docs",
    "fund_docs",
    "fund_flow_csv",
    "fund_flow_html",
    "price_docs",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A non-UTC zone on purpose: the reference statements must not depend on the session zone.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is pd.NaT:
        return None
    return v


def _key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.6g}")
    return (x is None, str(x))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalise(rel.fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a = [r for r in a if not any(_close(r, s) for s in b)]
    b2 = [r for r in b if not any(_close(r, s) for s in a)]
    ca, cb = Counter(a), Counter(b2)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {only_a}\nreference-only {only_b}"


def table_folder(data_dir: str, name: str) -> str:
    """A test-table folder; the small dirty copy ('odd') falls back to sf0.01 where it is absent."""
    import os

    path = f"{data_dir}/{name}"
    if name == "odd" and not os.path.isdir(path):
        return f"{data_dir}/sf0.01"
    return path
