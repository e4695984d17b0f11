"""Small tables that the tests build themselves. All texts are made up."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \t ", "one", "one two", "\n\n", "x" * 5000, "nul \0 in a word", "日本 語 テスト", "A b\u00a0c É"]


@pytest.fixture(scope="session")
def prose():
    """A function that makes `n` words of made-up text from a seed."""

    def make(seed: int, n: int = 80) -> str:
        rng = random.Random(seed)
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]
        return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))

    return make


@pytest.fixture(scope="session")
def documents(spark, prose):
    """A function from texts to a table with columns that operators use themselves."""

    def make(texts):
        rows = [(i, t, i % 3, "note") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, component_id string")

    return make
