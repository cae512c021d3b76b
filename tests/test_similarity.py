"""Content search against brute force; sketches within their stated error."""

from __future__ import annotations

import numpy as np
import pytest

import bruteforce as B
from convframe.operators.vectors import nearest_neighbors
from convframe.plans import pixels


@pytest.mark.parametrize("scale", [3, 200])
def test_nearest_neighbors_over_many_blocks_copy_no_rows(spark, scale):
    """Near ties and random vectors are searched exactly, and no row is repeated for the blocks of the other side."""
    rng = np.random.default_rng(scale)
    x, y = rng.integers(0, scale, (300, 12)), rng.integers(0, scale, (700, 12))
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "q long, v array<smallint>")
    refs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(y)], "r long, v array<smallint>")
    found = nearest_neighbors(queries, refs, "q", "r", "v", 12, q_blocks=5, r_blocks=9)
    d = np.square(x[:, None] - y[None]).sum(axis=2)
    assert sorted(map(tuple, found.collect())) == [(i, int(d[i].argmin()), int(d[i].min())) for i in range(300)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "Join Cross" in plan


def test_sketches_within_error(spark, sf001):
    ids, lab, x = B.current_valid(sf001)
    ink = (x > 127).sum(1)
    for r in pixels.approx_ink_quantiles(spark, sf001).collect():
        vals = np.sort(ink[lab == r.label])
        n = len(vals)
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = np.flatnonzero(vals == v) + 1
            assert np.abs(ranks - int(np.ceil(q * n))).min() <= tol
    for r in pixels.approx_distinct_pixel_images(spark, sf001).collect():
        assert r.approx_distinct <= r.images * 1.05
