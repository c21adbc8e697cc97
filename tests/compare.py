"""Helpers for comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from reviewlens.sources.tables import INPUT_TABLES

TABLES = (*INPUT_TABLES, "review_pairs")


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(tables: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(query)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(dict(v) if isinstance(v, dict) else v for v in r))
    return out


def assert_same(df, tables: str, query: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(tables, query)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = normalise(spark_rows(df), digits)
    want = normalise(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")
