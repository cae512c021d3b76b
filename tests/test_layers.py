"""Hand-checkable cases for the network layers and the column functions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from convframe.functions import columns as C
from convframe.operators import network as N

X = np.arange(16, dtype=float).reshape(1, 4, 4, 1)
K = np.arange(1, 10, dtype=float).reshape(3, 3, 1, 1)


def test_conv2d_is_not_flipped():
    out = N.conv2d(X, K, np.zeros(1))[0, ..., 0]
    assert out.tolist() == [[303, 348], [483, 528]]


def test_max_pool_and_odd_edges():
    assert N.max_pool2d(X, 2)[0, ..., 0].tolist() == [[5, 7], [13, 15]]
    odd = np.arange(25, dtype=float).reshape(1, 5, 5, 1)
    assert N.max_pool2d(odd, 2)[0, ..., 0].tolist() == [[6, 8], [16, 18]]


def test_relu_dense_softmax_loss():
    assert N.relu(np.array([-1.0, 0.0, 2.0])).tolist() == [0, 0, 2]
    assert N.dense(np.array([[1.0, 2.0]]), np.array([[1.0, 2.0], [3.0, 4.0]]), np.array([1.0, -1.0])).tolist() == [
        [8, 9]
    ]
    np.testing.assert_allclose(N.softmax(np.array([[1.0, 2.0, 3.0]]))[0], [0.090031, 0.244728, 0.665241], atol=1e-6)
    np.testing.assert_allclose(N.softmax(np.array([[1000.0, 999.0]]))[0], [0.731059, 0.268941], atol=1e-6)
    assert N.log_softmax_loss(np.array([[1.0, 2.0, 3.0]]), np.array([2]))[0] == pytest.approx(0.407606, abs=1e-6)


def test_flatten_channels_last():
    spec = N.NetworkSpec(height=2, width=2, channels=1, filters=2, kernel=1, pool=1, hidden=1, classes=2)
    params = {"conv_kernel": np.array([[[[1.0, 10.0]]]]), "conv_bias": np.zeros(2)}
    flat = N.forward(params, np.array([[1.0, 2.0, 3.0, 4.0]]), spec, "conv")
    assert flat[0].tolist() == [1, 10, 2, 20, 3, 30, 4, 40]


def test_column_functions(spark):
    # Made-up vectors for the test, including ties, NaN, nulls and wrong lengths.
    rows = [
        (1, [0.1, 0.7, 0.7, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]),
        (2, [float("nan")] + [0.0] * 9),
        (3, None),
        (4, [0.5] * 9),
        (5, [None] + [0.1] * 9),
    ]
    df = spark.createDataFrame(rows, "id int, p array<float>")
    got = {r.id: (r.c, r.m) for r in df.select("id", C.argmax_first("p").alias("c"), C.top_margin("p").alias("m")).collect()}
    assert got[1] == (1, 0.0)
    assert got[2] == (None, None) and got[3] == (None, None) and got[4] == (None, None) and got[5] == (None, None)
    sm = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1000.0, 999.0],)], "z array<double>").select(
        C.softmax("z").alias("s")
    ).collect()
    np.testing.assert_allclose(sm[0].s, [0.090031, 0.244728, 0.665241], atol=1e-6)
    np.testing.assert_allclose(sm[1].s, [0.731059, 0.268941], atol=1e-6)
    lse = spark.createDataFrame([([1.0, 2.0, 3.0],)], "z array<double>").select(
        (C.logsumexp("z") - F.col("z")[2]).alias("l")
    ).first().l
    assert lse == pytest.approx(0.407606, abs=1e-6)


def test_reshape_and_flatten_round_trip(spark):
    df = spark.createDataFrame([(list(range(784)),)], "v array<int>")
    out = df.select(C.reshape_hwc("v").alias("img")).select("img", C.flatten_hwc("img").alias("flat")).first()
    assert out.img[1][2][0] == 30 and out.flat == list(range(784))


def test_reshape_wrong_length_raises(spark):
    df = spark.createDataFrame([(list(range(783)),)], "v array<int>")
    with pytest.raises(Exception):
        df.select(C.reshape_hwc("v")).collect()


def test_unwrap_label_and_split_norm(spark):
    # Made-up label arrays and split strings, including stray white space.
    rows = [([3.0], " Train\t"), ([3.5], "TEST "), ([], None), ([1.0, 2.0], "val"), ([10.0], "train"), (None, "test")]
    df = spark.createDataFrame(rows, "y array<float>, s string")
    got = [(r.l, r.s) for r in df.select(C.unwrap_label("y").alias("l"), C.norm_text("s").alias("s")).collect()]
    assert got == [(3, "train"), (None, "test"), (None, None), (None, "val"), (None, "train"), (None, "test")]


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_micros(1772409600000000 + 3600000000 * 23) AS t")
        r = df.select(C.utc_date("t").alias("d"), C.utc_week_monday("t").alias("w")).first()
        assert str(r.d) == "2026-03-02" and str(r.w) == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reshape_restores_one_and_three_channels(spark):
    from pyspark.sql import functions as F

    from convframe.functions.columns import reshape_hwc

    row = spark.range(1).select(F.sequence(F.lit(0), F.lit(23)).alias("v")).select(
        reshape_hwc("v", 4, 6, 1).alias("one"), reshape_hwc("v", 2, 4, 3).alias("three")).first()
    assert row.one == [[[6 * r + c] for c in range(6)] for r in range(4)]
    assert row.three == [[[12 * r + 3 * c + i for i in range(3)] for c in range(4)] for r in range(2)]
