"""Principal components, temperatures and shifted scoring against single-process computations."""

from __future__ import annotations

import numpy as np
import pytest

import bruteforce as B
from convframe.plans import calibration, components, robustness, scoring
from oracle import duck


@pytest.fixture(params=["sf0001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_pixel_components_match_numpy(spark, data, tmp_path):
    ids, _, x = B.current_valid(data)
    rows = components.pixel_principal_components(spark, data, out_dir=str(tmp_path)).collect()
    centred = x - x.mean(0)
    variances = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1]
    total = np.square(centred).sum() / len(x)
    assert [r.component for r in rows] == list(range(1, 51))
    assert np.allclose([r.variance for r in rows], variances[:50], rtol=1e-9, atol=1e-9 * total)
    assert np.allclose([r.share for r in rows], variances[:50] / total)
    assert np.allclose([r.cumulative_share for r in rows], np.cumsum(variances[:50]) / total)
    written = {r.image_id: r.coordinates for r in spark.read.parquet(f"{tmp_path}/coordinates").collect()}
    directions = np.array([r.direction for r in spark.read.parquet(f"{tmp_path}/components").orderBy("component").collect()])
    assert np.allclose(directions @ directions.T, np.eye(50), atol=1e-10)
    assert np.allclose(spark.read.parquet(f"{tmp_path}/mean").first().mean, x.mean(0))
    assert sorted(written) == ids.tolist()
    assert np.allclose([written[i] for i in ids], centred @ directions.T, atol=1e-6)


def test_components_of_equal_and_of_no_vectors(spark):
    same = spark.createDataFrame([(1, [3, 4])] * 3, "id long, v array<int>")
    n, mean, variances, _, total = components.principal_components(same, "v", 2, 2)
    assert (n, mean.tolist(), variances.tolist(), total) == (3, [3, 4], [0, 0], 0)
    assert components.principal_components(same.limit(0), "v", 2, 2)[0] == 0


def _loss(p, label, temperature):
    z = np.log(np.clip(p, 1e-7, 1)) / temperature
    return float(np.mean(np.log(np.exp(z).sum(1)) - z[np.arange(len(z)), label]))


def test_temperatures_reach_the_least_loss(spark, data):
    from convframe.plans.predictions import PAIRS_SQL

    pairs = duck(data).execute("WITH" + PAIRS_SQL + " SELECT model_id, label, prediction FROM pairs WHERE usable").fetchall()
    got = {r.model_id: r for r in calibration.fit_temperature_scaling(spark, data).collect()}
    assert set(got) == {m for m, _, _ in pairs}
    for model, row in got.items():
        p = np.array([v for m, _, v in pairs if m == model], float)
        label = np.array([y for m, y, _ in pairs if m == model])
        grid = np.exp(np.linspace(np.log(0.05), np.log(20), 4001))
        assert row.n == len(p) and 0.05 <= row.temperature <= 20
        assert row.loss_before == pytest.approx(_loss(p, label, 1), abs=1e-9)
        assert row.loss_after == pytest.approx(_loss(p, label, row.temperature), abs=1e-9)
        assert row.loss_after <= min(_loss(p, label, t) for t in grid) + 1e-6


def test_sure_cautious_and_perfect_models(spark):
    rng = np.random.default_rng(4)
    true = rng.dirichlet(np.ones(10), 3000)
    label = [int(rng.choice(10, p=p)) for p in true]

    def powered(power):
        q = true**power
        return q / q.sum(1, keepdims=True)

    rows = [(m, y, p.tolist()) for m, power in ((1, 2.0), (2, 0.5)) for p, y in zip(powered(power), label, strict=True)]
    rows += [(3, 4, [0.05] * 4 + [0.55] + [0.05] * 5)] * 5 + [(4, 0, [0.05] * 4 + [0.55] + [0.05] * 5)] * 5
    pairs = spark.createDataFrame(rows, "model_id long, label int, prediction array<double>")
    got = {r.model_id: r.temperature for r in calibration.fit_temperatures(pairs).collect()}
    assert got[1] == pytest.approx(2, rel=0.1) and got[2] == pytest.approx(0.5, rel=0.1)
    assert got[3] < 0.5 and got[4] == pytest.approx(20)
    assert calibration.fit_temperatures(pairs.limit(0)).count() == 0


def test_shifted_images():
    image = np.arange(1, 10).reshape(1, 3, 3)
    assert robustness.shifted(image, 1, -1)[0].tolist() == [[0, 0, 0], [2, 3, 0], [5, 6, 0]]
    assert robustness.shifted(image, 0, 0).tolist() == image.tolist() and not robustness.shifted(image, 3, 0).any()


def test_shift_robustness(spark, data):
    rows = {(r.dy, r.dx): r for r in robustness.shift_robustness(spark, data).collect()}
    assert len(rows) == 25
    assert tuple(rows[0, 0])[2:] == tuple(scoring.evaluate_model(spark, data).first())
    _, label, x = B.current_valid(data, "test")
    params, scale = B.model_params(data, 2)
    down = np.pad(x.reshape(-1, 28, 28), ((0, 0), (2, 0), (0, 1)))[:, :28, 1:]
    assert rows[2, -1].n_correct == (B.forward(params, down.reshape(-1, 784), scale).argmax(1) == label).sum()
