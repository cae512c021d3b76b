"""Scoring and feature jobs agree with a single-process forward pass; evaluation is order-free."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import bruteforce as B
from convframe.plans import scoring


@pytest.fixture(scope="module")
def staged(sf001):
    return B.valid_staged(sf001)


@pytest.fixture(scope="module")
def model2(sf001):
    return B.model_params(sf001, 2)


def _by_id(df, col):
    rows = df.select("image_id", col).collect()
    return {r.image_id: np.asarray(r[col], dtype=np.float64) for r in rows}


def test_logits_and_probabilities(spark, sf001, staged, model2):
    ids, x, _ = staged
    params, scale = model2
    z = B.forward(params, x, scale, "logits")
    got = _by_id(scoring.image_logits(spark, sf001), "logits")
    assert sorted(got) == sorted(ids.tolist())
    for i, k in enumerate(ids):
        np.testing.assert_allclose(got[k], z[i], rtol=1e-5, atol=1e-5)
    preds = scoring.score_staged_images(spark, sf001)
    p = B.forward(params, x, scale, "probs")
    rows = {r.image_id: r for r in preds.collect()}
    for i, k in enumerate(ids):
        np.testing.assert_allclose(rows[k].prediction, p[i], atol=1e-6)
        assert sum(rows[k].prediction) == pytest.approx(1.0, abs=1e-5)
        top2 = np.sort(p[i])[-2:]
        if top2[1] - top2[0] > 1e-6:
            assert rows[k].predicted_class == int(np.argmax(p[i]))


def test_feature_maps(spark, sf001, staged, model2):
    ids, x, _ = staged
    params, scale = model2
    conv = _by_id(scoring.conv_feature_maps(spark, sf001), "features")
    pooled = _by_id(scoring.pooled_features(spark, sf001), "features")
    ref_c = B.forward(params, x[:5], scale, "conv")
    ref_p = B.forward(params, x[:5], scale, "pooled")
    for i in range(5):
        np.testing.assert_allclose(conv[ids[i]], ref_c[i], rtol=1e-5, atol=1e-5)
        np.testing.assert_allclose(pooled[ids[i]], ref_p[i], rtol=1e-5, atol=1e-5)
        assert len(conv[ids[i]]) == 21632 and len(pooled[ids[i]]) == 5408 and pooled[ids[i]].min() >= 0


def test_cross_entropy_and_hidden(spark, sf001, model2):
    params, scale = model2
    ids, lab, x = B.current_valid(sf001, "test")
    z = B.forward(params, x, scale, "logits")
    mx = z.max(axis=1)
    loss = mx + np.log(np.exp(z - mx[:, None]).sum(axis=1)) - z[np.arange(len(lab)), lab]
    r = scoring.cross_entropy_loss(spark, sf001).first()
    assert r.n == len(ids) and r.mean_loss == pytest.approx(loss.mean(), rel=1e-7)
    hard = scoring.hardest_test_images(spark, sf001, k=5).orderBy("rank").collect()
    order = np.lexsort((ids, -loss))[:5]
    assert [h.image_id for h in hard] == ids[order].tolist()
    ev = scoring.evaluate_model(spark, sf001).first()
    assert ev.n_images == len(ids)
    assert ev.n_correct == int((z.argmax(axis=1) == lab).sum())


def test_evaluate_staged_counts(spark, sf001, staged, model2):
    ids, x, ys = staged
    params, scale = model2
    p = B.forward(params, x, scale, "probs")
    ok = [y is not None and len(y) == 1 and y[0] is not None and not np.isnan(y[0]) and float(y[0]).is_integer()
          and 0 <= y[0] <= 9 for y in ys]
    correct = sum(int(np.argmax(p[i]) == int(ys[i][0])) for i in range(len(ids)) if ok[i])
    r = scoring.evaluate_staged_images(spark, sf001).first()
    assert r.n_images == sum(ok) and r.n_correct == correct


def test_alignment_survives_reordering(spark, sf001, tmp_path):
    from convframe.operators.scoring import score
    from convframe.sources.models import load_model

    model = load_model(spark, sf001, 2)
    staged = scoring.valid_staged(spark, sf001)
    a = score(staged, model, "data", keep=["image_id"]).select("image_id", "predicted_class")
    shuffled = staged.orderBy(F.rand(3)).repartition(5)
    shuffled.write.parquet(str(tmp_path / "shuffled"))
    b = score(spark.read.parquet(str(tmp_path / "shuffled")), model, "data", keep=["image_id"])
    assert sorted(a.collect()) == sorted(b.select("image_id", "predicted_class").collect())


def test_bad_model_is_rejected(spark, sf001):
    from convframe.sources.models import ModelError, load_model

    with pytest.raises(ModelError, match="value_count"):
        load_model(spark, sf001, 3)
    with pytest.raises(ModelError, match="missing_tensor"):
        load_model(spark, sf001, 5)
    with pytest.raises(ModelError, match="not_registered"):
        load_model(spark, sf001, 4)


def test_incremental_scoring_appends_once(spark, sf001, tmp_path):
    log_dir = str(tmp_path / "log")
    spark.read.parquet(f"{sf001}/prediction_log.parquet").write.parquet(log_dir)
    first = scoring.incremental_scoring(spark, sf001, model_id=2, log_dir=log_dir).count()
    assert first > 0
    assert scoring.incremental_scoring(spark, sf001, model_id=2, log_dir=log_dir).count() == 0
