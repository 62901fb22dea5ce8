"""Small tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

# Made-up texts for the tests: ordinary ones, odd ones, copies and a very long one.
SENTENCE = "the old clock in the hall struck nine as the rain began to fall on the quiet street and nobody came to the door "
TEXTS = [
    None, "", " \t\n ", "one", "a b", SENTENCE * 3, SENTENCE * 3, SENTENCE * 3 + "again", "é ü 日本語 😀 \x00 end",
    "x" * 5000, "In. " * 400, "word " * 20000, "▁ odd  mark ▁", SENTENCE.upper(), "1 2 3",
]


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, and extra columns named like results of operators."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 2}", len(t or ""), "spans", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, lang string, source string, "
                                                   "n_chars long, spans string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
