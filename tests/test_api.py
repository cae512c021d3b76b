"""The operator-level API: tensor functions, layer operators, metrics, staging, gradients, estimator."""

from __future__ import annotations

import numpy as np
import pytest

import bruteforce as B
from convframe.functions import tensors as TF
from convframe.operators import layers, metrics
from convframe.operators import network as N
from convframe.sources import staging


def test_tensor_functions(spark):
    df = spark.createDataFrame([([[1, 2], [3, 4]], 7)], "img array<array<int>>, label int")
    r = df.select(
        TF.add_channel_axis("img").alias("hwc"), TF.add_channel_axis("label", "label").alias("lab"),
    ).select("hwc", "lab", TF.flatten_tensor("hwc").alias("flat"), TF.cast_float32(TF.flatten_tensor("hwc")).alias("f")).first()
    assert r.hwc == [[[1], [2]], [[3], [4]]] and r.lab == [7] and r.flat == [1, 2, 3, 4] and r.f == [1.0, 2.0, 3.0, 4.0]
    p = spark.createDataFrame([([0.1, 0.7, 0.7] + [0.0] * 7, 1), ([0.9] + [0.0] * 9, 2)], "p array<float>, y int")
    got = [(x.c, x.ok) for x in p.select(TF.argmax_class("p").alias("c"), TF.is_correct(TF.argmax_class("p"), "y").alias("ok")).collect()]
    assert got == [(1, True), (0, False)]


def test_layer_chain_equals_fused_forward(spark, sf0001):
    params, scale = B.model_params(sf0001, 2)
    ids, x, _ = B.valid_staged(sf0001)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids[:6], x[:6])], "image_id long, data array<double>")
    out = {r.image_id: r.probs for r in layers.network_forward(df, "data", params, N.NetworkSpec(input_scale=scale)).collect()}
    ref = B.forward(params, x[:6], scale, "probs")
    for i in range(6):
        np.testing.assert_allclose(out[ids[i]], ref[i], atol=1e-9)


def test_metric_operators(spark):
    rows = [(1, 3, 3), (2, 1, 1), (3, 2, 2), (4, 0, 5)]
    df = spark.createDataFrame(rows, "image_id long, predicted_class int, label int")
    assert metrics.accuracy(df).first().accuracy_pct == 75.0
    assert metrics.accuracy(df.limit(0)).first().accuracy_pct is None
    preds = spark.createDataFrame([(i, p) for i, p, _ in reversed(rows)], "image_id long, predicted_class int").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "image_id long, label int")
    assert metrics.accuracy(metrics.align_labels(preds, labels)).first().accuracy_pct == 75.0
    with pytest.raises(metrics.AlignmentError):
        metrics.align_labels(preds.union(preds.limit(1)), labels)
    z = spark.createDataFrame([([1.0, 2.0, 3.0], 2)], "logits array<double>, label int")
    assert metrics.cross_entropy(z).first().mean_loss == pytest.approx(0.407606, abs=1e-6)
    assert metrics.count_images(df).first().n_images == 4


def test_estimator_fit_transform(spark, sf0001, tmp_path):
    from convframe.operators.estimator import ImageClassifier
    from convframe.sources.images import read_images

    train = read_images(spark, sf0001, "train")
    model = ImageClassifier(epochs=1, outDir=str(tmp_path / "est")).fit(train)
    out = model.transform(read_images(spark, sf0001, "test"))
    assert set(out.columns) >= {"image_id", "label", "prediction", "predicted_class"}
    assert out.count() == read_images(spark, sf0001, "test").count() and len(model.history) == 1
