"""Whitening against a dense eigendecomposition, and its solver on matrices with known eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from convframe.llm import whitening
from convframe.sources.tables import table_path


@pytest.mark.parametrize("width, k", [(1, 1), (5, 3), (40, 40), (300, 10)])
def test_eigenpairs_of_random_matrices(width, k):
    x = np.random.default_rng(width).normal(size=(2 * width, width)) * np.linspace(1, 3, width)
    matrix = x.T @ x / len(x)
    values, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, width, k)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-13)


@pytest.mark.parametrize("diagonal", [np.ones(50), np.zeros(9), np.r_[[5.0] * 3, [1.0] * 2, np.zeros(30)], 10.0 ** -np.arange(40)])
def test_eigenpairs_with_ties_and_without_rank(diagonal):
    values, vectors = whitening.leading_eigenpairs(lambda v: diagonal[:, None] * v, len(diagonal), 8)
    assert np.allclose(values, np.sort(diagonal)[::-1][:8], atol=1e-13)
    assert np.abs(diagonal[:, None] * vectors - vectors * values).max() < 1e-12


def test_minres_solves_an_indefinite_system():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    matrix = turn @ np.diag(np.r_[np.linspace(-2, -1, 5), np.linspace(1, 3, 7)]) @ turn.T
    rhs = rng.normal(size=(12, 4))
    assert np.allclose(matrix @ whitening.minres(lambda v: matrix @ v, rhs, 12), rhs, atol=1e-8)


def test_embeddings_match_a_dense_decomposition(spark, odd):
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(table_path(odd, "embeddings")).collect()
            if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    rows.sort(key=lambda r: r[0])
    x = np.floor(64 * np.stack([v for _, v in rows])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    got = whitening.embedding_components(spark, odd).toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == np.repeat([i for i, _ in rows], 32).tolist()
    assert (got.n == n).all() and got.identity_error.max() < 1e-12 and got.identity_error.nunique() == 1
    assert got.deviation[got.component == 1].tolist() == np.square(n * x - sums).sum(1).tolist()
    white, want = got.whitened.to_numpy().reshape(-1, 32), centred @ vectors / np.sqrt(values)
    assert np.allclose(white, want * np.sign((white * want).sum(0)), atol=1e-8)
    assert np.allclose(got.explained[:32], values / np.square(centred).sum() * n, rtol=1e-10)


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], [1.0, 2.0], None, [], [nan, 1.0], [None, 1.0], [inf, 1.0], [1e30, 1.0], [1.0, 2.0, 3.0], [4.0, 0.0]]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, v array<double>, component int")
    assert [r.vec_id for r in whitening.usable_vectors(df, "v").orderBy("vec_id").collect()] == [0, 1, 9]


def test_equal_rows_large_values_and_no_rows(spark):
    same = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (None, [3, 4])], "vec_id long, v array<long>")
    rows = whitening.whiten(same, "v").collect()
    assert len(rows) == 6 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {(3, 0, None, None, None)}
    line = spark.createDataFrame([(1, [0, 0]), (2, [2**40, 0]), (3, [2**30, 0])], "vec_id long, v array<long>")
    got = {(r.vec_id, r.component): r for r in whitening.whiten(line, "v").collect()}
    assert got[2, 1].deviation is None and got[1, 2].whitened is None and got[1, 1].explained == pytest.approx(1)
    assert sum(got[i, 1].whitened ** 2 for i in (1, 2, 3)) == pytest.approx(3)
    assert whitening.whiten(same.limit(0), "v").count() == 0
