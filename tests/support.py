"""Comparison helpers: Spark results against DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

PROJECT_TABLES = ["market_snapshots", "api_pages", "coins", "lookup_files"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    table = con.sql(sql).to_arrow_table()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "is_finite") and not isinstance(v, float):
        return float(v)
    return v


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            key.append((1, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((2, f"{float(v):.9e}"))
        else:
            key.append((3, str(v)))
    return tuple(key)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return fa == fb or math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], rel: float = 1e-9) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    a_sorted = sorted(([_norm(v) for v in r] for r in a_rows), key=_sort_key)
    e_sorted = sorted(([_norm(v) for v in r] for r in e_rows), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a_sorted, e_sorted)):
        for c, va, ve in zip(a_cols, ra, re_):
            assert _same(va, ve, rel), f"row {i} column {c}: {va!r} != {ve!r}\n  actual   {ra}\n  expected {re_}"
