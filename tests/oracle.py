"""Comparing a query's DataFrame with the DuckDB reading of its SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("category_tree", "goods", "price_records", "raw_price_lines", "taxonomy_docs", "index_archive",
          "scraped_prices")
SQL_DIR = Path(__file__).resolve().parent.parent / "jevons" / "plans"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def differences(spark_rows, duck_rows, tol: float = 1e-9, limit: int = 5):
    """Rows that differ between the two results, compared as sorted multisets."""
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(s) != len(d):
        return [("row count", len(s), len(d))] + [(a, b) for a, b in zip(s, d) if not _close(a, b, tol)][:limit]
    out = []
    for a, b in zip(s, d):
        if not _close(a, b, tol):
            out.append((a, b))
            if len(out) >= limit:
                break
    return out


def compare(spark, query_fn, folder: str, name: str, tol: float = 1e-9):
    """Run a query and its SQL over ``folder``; return the list of differences (empty when equal)."""
    df = query_fn(spark, folder)
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(folder)
    res = con.execute(sql_for(name))
    duck_rows = res.fetchall()
    cols_s = df.columns
    cols_d = [c[0] for c in res.description]
    if cols_s != cols_d:
        return [("columns", cols_s, cols_d)]
    return differences(spark_rows, duck_rows, tol)
