"""Comparison of a Spark result with the same rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "visits", "purchases", "show_changes", "ad_spend", "profiles", "fx_rates", "cities",
    "sources", "venues", "page_events", "sale_openings",
)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, repr(v)))
    return out


def assert_same_rows(spark_df, root: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Same column names, same number of rows and equal values (floats within tolerance)."""
    cols, expected = duck_rows(root, sql)
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    float_cols = {i for r in got + exp for i, v in enumerate(r) if isinstance(v, float)}
    def key(r):
        return _sort_key(tuple(None if i in float_cols else v for i, v in enumerate(r))) + \
            _sort_key(r)
    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        for i, (a, b) in enumerate(zip(g, e)):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (cols[i], g, e)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (
                    cols[i], g, e)
            else:
                assert a == b, (cols[i], g, e)
