"""Small documents made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, `n_links` int, `verdict` string"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, langs=None, ids=None):
        ids = ids if ids is not None else range(len(texts))
        langs = langs or [None] * len(texts)
        rows = [(i, t, g, None if n % 7 == 3 else f"s{n % 3}", 0, "x", 1, "y") for n, (i, t, g) in enumerate(zip(ids, texts, langs, strict=True))]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def words():
    """Invented words."""
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghilmnoprstuv") for _ in range(rng.randint(2, 9))) for _ in range(3000)]


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " ", "\n\n", "é", "a", "...", "a b", "word " * 20_000, "same text here", "same text here"]
