"""Hot keys: ordered scans spread one key over many tasks and stay exact; hot groups keep whole results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from convframe.operators.ordered import lag_within_key, trailing_mean


def _skewed(spark):
    rng = np.random.default_rng(5)
    keys = [0] * 6000 + [k for k in range(1, 41) for _ in range(15)]
    order = rng.permutation(len(keys))
    vals = rng.normal(size=len(keys))
    vals[rng.random(len(keys)) < 0.05] = np.nan
    pdf = pd.DataFrame({"k": keys, "o": order, "v": vals})
    return pdf, spark.createDataFrame(pdf).repartition(7)


def test_trailing_mean_on_hot_key(spark):
    pdf, df = _skewed(spark)
    got = trailing_mean(df, "k", ["o"], "v", 50, "m").toPandas().sort_values(["k", "o"]).reset_index(drop=True)
    exp = pdf.sort_values(["k", "o"]).reset_index(drop=True)
    exp["m"] = exp.groupby("k")["v"].transform(lambda s: s.rolling(50, min_periods=1).mean())
    np.testing.assert_allclose(got["m"].to_numpy(), exp["m"].to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True)


def test_lag_on_hot_key(spark):
    pdf, df = _skewed(spark)
    got = lag_within_key(df, "k", "o", ["v"]).toPandas().sort_values(["k", "o"]).reset_index(drop=True)
    exp = pdf.sort_values(["k", "o"]).reset_index(drop=True)
    prev = exp.groupby("k")["v"].shift(1)
    assert (got["has_prev"].to_numpy() == exp.groupby("k").cumcount().gt(0).to_numpy()).all()
    np.testing.assert_allclose(got["prev_v"].astype(float).to_numpy(), prev.to_numpy(), equal_nan=True)


def test_hot_key_spreads_over_partitions(spark):
    _, df = _skewed(spark)
    ranged = df.repartitionByRange(8, "k", "o").withColumn("p", F.spark_partition_id())
    assert ranged.where(F.col("k") == 0).select("p").distinct().count() > 1
