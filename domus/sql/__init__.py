"""Reference SQL for DuckDB, one statement per query, over views named like the input tables.

Each query's file states in plain SQL what the query returns, as an
independent test of the Spark code. Shared steps such as cleaning live in
fragments that are spliced in as common table expressions.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def fragment(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def reference_sql() -> dict:
    """Query name -> DuckDB SQL, for every query that has a reference file."""
    out = {}
    for fn in sorted(os.listdir(_HERE)):
        if fn.endswith(".sql") and not fn.startswith("_"):
            name = fn[:-4]
            out[name] = render(fragment(name))
    return out


def render(sql: str) -> str:
    """Replace {{name}} with the named fragment (files starting with '_')."""
    while "{{" in sql:
        start = sql.index("{{")
        stop = sql.index("}}", start)
        sql = sql[:start] + fragment(sql[start + 2:stop].strip()) + sql[stop + 2:]
    return sql
