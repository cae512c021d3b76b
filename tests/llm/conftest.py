"""Small made-up documents with odd rows, shared by the text operators' tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words string, row int, _group string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and blank texts, a repeated row, a null id, a long text and columns with clashing names."""
    rng = random.Random(5)
    long = " ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(900)) for _ in range(30_000))
    rows = [(1, "one plain text of a few words that nobody copies at all", None), (2, None, "en"), (3, "", "en"),
            (4, " \n\t ", "en"), (5, "the same row twice in the table, word for word", "en"),
            (5, "the same row twice in the table, word for word", "en"), (None, "a text without an id", None), (6, long, "de")]
    return spark.createDataFrame([(i, t, x, "w", 7, "g") for i, t, x in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
