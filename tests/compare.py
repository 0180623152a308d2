"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("bank_branches", "bank_customers", "bank_loans", "sensor_records", "manual_windows", "webhook_replies")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, date_column: bool = False):
    if v is None:
        return None
    if date_column and isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, date_columns: set[str]) -> list[tuple]:
    flags = [c in date_columns for c in df.columns]
    df = df.astype(object).where(pd.notna(df), None)
    return [tuple(_norm(v, f) for v, f in zip(row, flags)) for row in df.itertuples(index=False)]


def _key(row: tuple) -> tuple:
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            f = float(v)
            return (1, 0.0, "nan") if math.isnan(f) else (1, round(f, 6), "")
        return (2, 0.0, str(v))

    return tuple(one(v) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Assert equal column names and equal rows, order ignored."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    g, e = sorted(_rows(got, dates), key=_key), sorted(_rows(expected, dates), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for row_g, row_e in zip(g, e):
        assert all(_same(a, b, rel) for a, b in zip(row_g, row_e)), (row_g, row_e)
