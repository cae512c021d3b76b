"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["images", "staged_images", "prediction_log", "model_registry", "model_weights", "training_runs", "step_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    return v


def values_close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, rel: float = 1e-6, abs_: float = 1e-6):
    """Same columns, same rows (order-insensitive), floats within tolerance."""
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    cols = list(got.columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    key = key or cols
    g = sorted(rows_of(got, cols), key=lambda r: repr([r[cols.index(k)] for k in key]))
    e = sorted(rows_of(exp, cols), key=lambda r: repr([r[cols.index(k)] for k in key]))
    for a, b in zip(g, e):
        assert values_close(a, b, rel, abs_), f"mismatch:\n spark={a}\n duck ={b}"
