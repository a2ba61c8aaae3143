"""Comparing a Spark result with a DuckDB result as bags of rows.

Dates compare as calendar days whatever their Python type; numbers compare
with a relative tolerance, because sums of floating-point values differ in
the last digits when they are added in another order.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from freightlens.sources.tables import SCHEMAS


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, int):
        return float(v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, isinstance(x, float), round(x, 4) if isinstance(x, float) else (x or ""))
                 for x in row)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in frame.itertuples(index=False)]
    return sorted(rows, key=_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def differences(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the two results (empty when equal)."""
    return frame_differences(spark_df.toPandas(), con.execute(sql).df(), limit)


def frame_differences(left: pd.DataFrame, right: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two frames compared as bags of rows (empty when equal)."""
    if list(left.columns) != list(right.columns):
        return [f"columns differ: {list(left.columns)} vs {list(right.columns)}"]
    a, b = rows_of(left), rows_of(right)
    if len(a) != len(b):
        problems = [f"row counts differ: {len(a)} vs {len(b)}"]
        sb = set(b)
        sa = set(a)
        problems += [f"only in first:  {r}" for r in a if r not in sb][:limit]
        problems += [f"only in second: {r}" for r in b if r not in sa][:limit]
        return problems
    problems = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"first  {ra}\n        second {rb}")
            if len(problems) >= limit:
                break
    return problems
