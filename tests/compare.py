"""Order-insensitive comparison of a Spark result with an equivalent DuckDB query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["impressions", "log_lines", "feature_rows", "vocab", "models", "model_weights",
          "events", "documents", "labels"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    def k(v):
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
            return ("f", round(v[1], 6))
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return ("n", "") if v is None else ("v", str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f":
        if not (isinstance(b, tuple) and len(b) == 2 and b[0] == "f"):
            return False
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) or (math.isnan(x) and math.isnan(y))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark rows equal the SQL rows (as multisets, floats to ``rel``)."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (
        spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
    return len(got)
