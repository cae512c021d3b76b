"""Tree sums equal plain sums for any number of partitions."""

from __future__ import annotations

import numpy as np
import pytest

from convframe.operators.reduction import tree_sum


@pytest.fixture
def moments():
    """Made within a function, so that it travels to the workers whole and not by the name of this module."""

    def fold(batches):
        for batch in batches:
            x = batch.column(0).to_numpy()
            yield np.array([len(x), x.sum()]), np.array([[np.square(x).sum()]])

    return fold


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_sums_do_not_depend_on_partitions(spark, moments, partitions):
    (n, total), squares = tree_sum(spark.range(0, 1000, 1, partitions), moments, [(2,), (1, 1)], np.int64)
    assert (n, total, squares[0, 0]) == (1000, 499500, sum(i * i for i in range(1000)))


def test_no_rows_give_zeros(spark, moments):
    totals, squares = tree_sum(spark.range(0), moments, [(2,), (1, 1)])
    assert totals.tolist() == [0, 0] and squares.shape == (1, 1)
