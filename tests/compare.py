"""Compare a Spark result with the same statement run by DuckDB over the input tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "score_snapshots", "campaign_plans", "campaign_contacts", "workbooks"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in r)
    return sorted(rows, key=key)


def _close(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, dt.date) or isinstance(b, dt.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    """Same columns in order, same row count, and equal rows up to float tolerance, ignoring order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    for i, (a, b) in enumerate(zip(_rows(got), _rows(expected))):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
