"""Fixtures of the text tests: rows with every kind of odd text."""

from __future__ import annotations

import os
import random

import pytest

# The session and data fixtures come from the folder above.

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "two words", "  a  b", "a\n\n b \n c", "l'été don't  'S  x \x1c y",
    "<|endoftext|> a", "é ́x AΣ B", "tab\t x \r\n  ", "日本語 テキスト  　 x", "\U0001F600 \U0001F600a x’s 123",
    "x " * 200, "é" * 3000, "ab" * 999 + " y", "same text twice here", "same text twice here",
]


def words(count: int, seed: int) -> str:
    """Invented words, for tests only."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("th re an on er in ed sh".split()) for _ in range(draw.randint(1, 4)))
                    for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Odd texts, a very long one, a repeated row, a repeated id and null ids."""
    rows = [(number, text) for number, text in enumerate(ODD_TEXTS)]
    rows += [(100, words(60_000, 1)), (101, words(300, 2)), (101, words(300, 2)), (102, "first"),
             (102, "second"), (None, "no id"), (None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """These rows with columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(*row, "en", 1, "x") for row in odd_rows],
        "doc_id long, text string, kind string, length int, shingles string").repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
