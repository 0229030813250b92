"""Small document tables for the corpus tests; all texts are made up for them."""

from __future__ import annotations

import random

WORDS = "river stone lamp under quiet orange seven market window paper green north silver thread cloud basket".split()
ODD_TEXTS = [None, "", " \n\t ", "one", "é ü 中文 🙂", "same words here", "same words here", "<|endoftext|> x<|endoftext|>", "\r\n\r\na  b\x0bc", "a" * 3000]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def documents(spark, texts, sources=None):
    """``texts`` with ids from 0, and columns whose names clash with those the operators add."""
    rows = [(i, text, sources[i] if sources else None, "x", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, length int")


def with_odd_ids(spark, texts):
    """``texts`` with null and repeated ids."""
    rows = [(None if i % 5 == 0 else i // 2, text, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")
