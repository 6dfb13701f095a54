"""Compare a Spark result with the same query in DuckDB over the same landed tables.

Used by the test suite: values are normalised (decimals, dates, floats to nine
significant digits) and compared as multisets of rows, so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from .sources.landed import RAW_TABLES


def duckdb_result(data_dir: str, sql: str, tables=tuple(RAW_TABLES)) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        v = float(f"{v:.9g}")
        return int(v) if v.is_integer() else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def _as_date(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp) and v == v.normalize():
        return v.date()
    return v


def compare(spark_df: DataFrame, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between a Spark result and an expected frame (empty when equal)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: {list(got.columns)} != {list(expected.columns)}"]
    date_cols = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    for c in date_cols:
        expected[c] = expected[c].map(_as_date)
    a, b = _rows(got, list(got.columns)), _rows(expected, list(expected.columns))
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)]
    for r in only_a[:limit]:
        problems.append(f"spark only: {r}")
    for r in only_b[:limit]:
        problems.append(f"expected only: {r}")
    return problems
