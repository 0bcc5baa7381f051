"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["listing_bronze", "feed_lines", "load_log", "report_selections", "listing_removals"]


def duck_result(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    """Rounded values first, so engines that differ in the last bits sort alike; exact values break ties."""
    rounded = tuple((x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in row)
    return rounded, tuple((x is None, repr(x)) for x in row)


def canon(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_sort_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want):
    return len(got) == len(want) and all(_same(g, w) for g, w in zip(got, want))


def diff(spark_df, sql: str, source_dir: str, limit: int = 5):
    """None when equal, else a short description of the difference."""
    cols, ref = duck_result(sql, source_dir)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs reference {cols}"
    got = canon([tuple(r) for r in spark_df.collect()])
    want = canon(ref)
    if same_rows(got, want):
        return None
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:limit]
    only_want = [r for r in want if r not in gs][:limit]
    return f"{len(got)} vs {len(want)} rows; spark only {only_got}; reference only {only_want}"
