"""Training runs end to end, and ids and settings that once led to wrong results."""

from __future__ import annotations

import datetime as dt

import pytest
from convframe.operators.ordered import lag_within_key


def test_neighbouring_large_ids_stay_apart(spark):
    base = 6_500_000_000_000_000_000
    day = dt.datetime(2026, 3, 1)
    rows = [(base + i // 2, day + dt.timedelta(days=i), i) for i in range(6)]
    df = spark.createDataFrame(rows, "id long, at timestamp, label int")
    out = lag_within_key(df, "id", "at", ["label"]).orderBy("at").collect()
    assert [r.has_prev for r in out] == [False, True] * 3
    assert [r.prev_label for r in out if r.has_prev] == [0, 2, 4]
