"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(values, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in values), key=repr)


def sql_rows(data_dir: str, sql: str, digits=6):
    con = duck(data_dir)
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall(), digits)


def assert_matches_sql(df, data_dir: str, sql: str, digits=6, rel_tol=None):
    cols, expected = sql_rows(data_dir, sql, digits)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of([tuple(r) for r in df.collect()], digits)
    assert len(got) == len(expected), (len(got), len(expected))
    if rel_tol is None:
        if got != expected:
            diff = [(a, b) for a, b in zip(got, expected) if a != b][:5]
            raise AssertionError(f"rows differ, first: {diff}")
        return
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
