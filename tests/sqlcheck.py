"""Comparing a job's rows with the rows of its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "eventlens", "operators", "sql")
TABLES = ["catalog_events", "event_pages", "accounts", "selections", "search_log", "recommendations",
          "ab_assignments", "event_forms", "deletion_requests", "preference_requests", "sign_ins"]


def reference_sql() -> dict[str, str]:
    out = {}
    for path in sorted(glob.glob(os.path.join(SQL_DIR, "*.sql"))):
        with open(path) as f:
            out[os.path.basename(path)[:-4]] = f.read()
    return out


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def compare(df, sql: str, tables_dir: str) -> tuple[int, int, list, list]:
    """(rows of df, rows of SQL, rows only in df, rows only in SQL), as multisets."""
    got = spark_rows(df)
    want = duckdb_rows(sql, tables_dir, df.columns)
    only_got = list((got - want).elements())
    only_want = list((want - got).elements())
    return sum(got.values()), sum(want.values()), only_got, only_want
