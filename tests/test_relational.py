"""Every job with a SQL statement of its result matches DuckDB over the same Parquet tables."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same, duck


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


def test_reshape_images_matches_sql(spark, sf0001):
    from convframe.plans import scoring

    assert_same(scoring.reshape_images(spark, sf0001), duck(sf0001), scoring.RESHAPE_IMAGES_SQL)
