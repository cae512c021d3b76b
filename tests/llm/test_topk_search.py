"""Top-k search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from convframe.llm import topk_search
from convframe.sources.tables import table_path


def best_by_hand(query_ids, queries, ids, vectors, k):
    found = set()
    for query_id, query in zip(query_ids, queries, strict=True):
        score = vectors @ query
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query_id][:k]
        found |= {(int(query_id), rank, int(ids[i]), int(score[i])) for rank, i in enumerate(order, 1)}
    return found


@pytest.mark.parametrize("spread", [1, 3, 2**26])
def test_a_block_gives_the_best_rows_with_ties_and_large_values(spread):
    rng = np.random.default_rng(spread)
    ids, x = rng.permutation(700), rng.integers(-spread, spread + 1, (700, 12))
    places = np.argsort(x, 0, kind="stable")
    values = np.take_along_axis(x, places, 0).T
    got = topk_search.search_block(ids[:300], x[:300], ids, places.T, values, 5)
    want = best_by_hand(ids[:300], x[:300], ids, x, 5)
    assert set(zip(*(a.tolist() for a in got), strict=True)) == {(q, i, s) for q, _, i, s in want}


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    x = rng.integers(-100, 100, (2000, 6))
    x[:20] = 150
    places = np.argsort(x, 0, kind="stable")
    seen = []

    class Reader(topk_search.ListReader):
        def advance(self, depth):
            seen.append(depth)
            return super().advance(depth)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(topk_search, "ListReader", Reader)
        topk_search.search_block(np.array([-1]), x[:1], np.arange(2000), places.T, np.take_along_axis(x, places, 0).T, 5)
    assert max(seen) < 2000


def test_embeddings_match_all_inner_products(spark, odd):
    rows = [r for r in spark.read.parquet(table_path(odd, "embeddings")).collect()
            if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    ids, x = np.array([r.vec_id for r in rows]), np.floor(256 * np.array([r.embedding for r in rows], float)).astype(np.int64)
    asked = ids % 50 == 0
    assert {tuple(r) for r in topk_search.nearest_embeddings(spark, odd).collect()} == best_by_hand(ids[asked], x[asked], ids, x, 5)


def test_many_blocks_and_slices_give_the_same_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 10, (500, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>").repartition(3)
    monkeypatch.setattr(topk_search, "SLICE_ROWS", 7)
    blocks = topk_search.sorted_lists(vectors, "vec_id", "vector", 50)
    assert blocks.count() >= 10
    queries = vectors.where("vec_id < 60")
    got = {tuple(r) for r in topk_search.top_k(queries, vectors, 3).collect()}
    assert got == best_by_hand(np.arange(60), x[:60], np.arange(500), x, 3)


def test_few_repeated_and_missing_rows(spark):
    schema = "vec_id long, vector array<long>, rank string"
    rows = [(1, [1, 0], "a"), (2, [2, 0], "a"), (2, [2, 0], "a"), (3, [-1, 5], "a"), (None, [9, 9], "a")]
    vectors = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in topk_search.top_k(vectors.where("vec_id in (1, 2)"), vectors).collect())
    assert got == [(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 3, -1), (2, 1, 1, 2), (2, 2, 3, -2)]
    none = spark.createDataFrame([], schema)
    assert topk_search.top_k(none, vectors).count() == topk_search.top_k(vectors, none).count() == 0
