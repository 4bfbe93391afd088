"""Small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make(spark):
    """Documents from texts; ``words`` is an extra column that clashes with a name used inside."""

    def build(texts, source="here"):
        return spark.createDataFrame([(i, t, None, source, len(t or ""), "extra") for i, t in enumerate(texts)], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts with nothing, blanks, ties, marks and no spaces in them."""
    return [None, "", " ", "a", "a", "a  b\n\n c ", "<|endoftext|> x", "é́ 日本語 \x01 x", "x" * 5000, "the cat sat " * 900, "'s!'s 12ab\t\n y"]
