"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

import duckdb
from pyspark.sql import DataFrame

SOURCES = ("trips", "zones", "weather_docs", "trip_reports")


@dataclass
class Rows:
    columns: list[str]
    rows: list[tuple]


def duckdb_rows(sql: str, folder: str) -> Rows:
    """Run reference SQL over views of the folder's Parquet tables."""
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return Rows(list(rel.columns), rel.fetchall())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple(
        (x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row
    )


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if rel == 0.0:
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def assert_same_rows(df: DataFrame | Rows, expected: Rows, rel: float = 1e-9) -> None:
    """The frame holds the expected rows as a multiset, floats within tolerance."""
    got = df if isinstance(df, Rows) else spark_rows(df)
    assert got.columns == expected.columns, (got.columns, expected.columns)
    a = sorted((tuple(_norm(v) for v in r) for r in got.rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected.rows), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        assert all(_close(x, y, rel, 0.0 if rel == 0.0 else 1e-9) for x, y in zip(ra, rb)), f"{ra} != {rb}"
