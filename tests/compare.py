"""Comparing a Spark result with the same query in DuckDB."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ("business", "checkin", "review", "reviewer")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False, digits: int = 6) -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and rows.

    Rows are compared as multisets unless ``ordered``; doubles are rounded.
    Returns the row count.
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    g, e = normalise(got, digits), normalise(expected, digits)
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
    return len(g)
