"""Shared helpers for the tests: comparing DataFrames with DuckDB results."""

from __future__ import annotations

import math

import duckdb

from dockflow.sources import schemas

TOLERANCE = 1e-6


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    return value


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(tables_dir: str, sql: str, names=None):
    con = duckdb.connect()
    for name in (names or schemas.ALL_TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql)


def duck_rows(tables_dir: str, sql: str):
    res = duck(tables_dir, sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    out = sorted((tuple(norm(v) for v in r) for r in rows),
                 key=lambda t: tuple((x is None, str(x)) for x in t))
    return cols, out


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= TOLERANCE * max(1.0, abs(y)), (a, e)
            else:
                assert x == y, (a, e)
