"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one
task. Here rows are instead range-partitioned on ``(key, order...)``, so a
hot key spreads over many partitions, and each partition receives the few
rows that precede it (the last ``context`` rows of all earlier partitions,
collected from a small per-partition tail pass and broadcast). Each task then
streams its rows in order with that context, so lags and trailing windows
cross partition boundaries exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.session import checkpointed, ship_package


def ordered_apply(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    context: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    out_schema: T.StructType,
) -> DataFrame:
    """Apply ``fn`` to rows in (key, order) order with ``context`` preceding rows prepended.

    ``fn`` receives a pandas frame whose first rows (marked ``_ctx`` True) are
    context and returns the output for all rows; context rows are dropped from
    the result.
    """
    spark = df.sparkSession
    ship_package(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [*key_cols, *order_cols]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort).withColumn("_pid", F.spark_partition_id())
    ranged = checkpointed(ranged)
    cols = df.columns

    def tails(pdfs, _k=context):
        last = None
        for pdf in pdfs:
            last = pdf if last is None else pd.concat([last, pdf]).tail(_k)
            last = last.tail(_k)
        if last is not None and len(last):
            yield last.assign(_seq=range(len(last)))

    tail_schema = T.StructType(ranged.schema.fields + [T.StructField("_seq", T.LongType())])
    tail_rows = ranged.mapInPandas(tails, tail_schema).toPandas()
    ctx: dict[int, pd.DataFrame] = {}
    carry = tail_rows.iloc[0:0][cols]
    for pid in sorted(set(range(n)) | set(tail_rows["_pid"].unique())):
        ctx[pid] = carry
        mine = tail_rows[tail_rows["_pid"] == pid].sort_values("_seq")[cols]
        if len(mine):
            carry = pd.concat([carry, mine]).tail(context)
    bc = spark.sparkContext.broadcast(ctx)
    names = [f.name for f in out_schema.fields]

    def run(pdfs, _bc=bc, _k=context):
        prev = None
        for pdf in pdfs:
            if pdf.empty:
                continue
            if prev is None:
                prev = _bc.value.get(int(pdf["_pid"].iloc[0]), pdf.iloc[0:0][cols])
            own = pdf[cols]
            both = pd.concat([prev.assign(_ctx=True), own.assign(_ctx=False)], ignore_index=True)
            res = fn(both)
            yield res[~both["_ctx"].to_numpy()][names]
            prev = pd.concat([prev, own]).tail(_k)

    return ranged.mapInPandas(run, out_schema)


def lag_within_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """Add ``prev_<col>`` (the previous row's value within the key, by ``order``) and ``has_prev``."""
    extra = [T.StructField(f"prev_{c}", df.schema[c].dataType) for c in cols] + [
        T.StructField("has_prev", T.BooleanType())
    ]
    schema = T.StructType(df.schema.fields + extra)

    def fn(pdf: pd.DataFrame, _cols=tuple(cols), _key=key) -> pd.DataFrame:
        # Compared as they are: a shifted pandas column would turn large ids into floats.
        keys = pdf[_key].to_numpy()
        same = pd.Series(np.r_[False, keys[1:] == keys[:-1]], index=pdf.index)
        out = pdf.copy()
        for c in _cols:
            out[f"prev_{c}"] = pdf[c].shift(1).where(same, None)
        out["has_prev"] = same
        return out

    return ordered_apply(df, [key], [order], 1, fn, schema)


def trailing_mean(df: DataFrame, key: str, order_cols: list[str], value: str, width: int, out_col: str) -> DataFrame:
    """Mean of the non-null ``value`` over each row and the ``width - 1`` rows before it within the key."""
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.DoubleType())])

    def fn(pdf: pd.DataFrame, _key=key, _v=value, _w=width, _o=out_col) -> pd.DataFrame:
        out = pdf.copy()
        vals = pd.to_numeric(pdf[_v], errors="coerce").astype("float64")
        out[_o] = vals.groupby(pdf[_key].to_numpy(), sort=False).transform(
            lambda s: s.rolling(_w, min_periods=1).mean()
        )
        return out

    return ordered_apply(df, [key], order_cols, width - 1, fn, schema)
