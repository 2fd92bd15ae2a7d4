"""Run expected-result SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import math

import duckdb

TABLES = ["passengers", "outcomes", "manifest_lines", "vector_rows", "labeled_points", "orders", "lineitem"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6) or a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, con, sql: str) -> None:
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert _same(a, b), (a, b)
