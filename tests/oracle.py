"""Helpers that run reference SQL with DuckDB and compare it with Spark results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "points",
    "point_sets",
    "vectors",
    "point_lines",
    "item_stream",
    "feeds",
    "events",
    "embeddings",
]


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df, cols) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same(df, base_dir: str, sql: str) -> None:
    cols, expected = duck_rows(base_dir, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = normalise(spark_rows(df, cols))
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
