"""Benchmark decontamination: n-gram seeds, then local alignment.

Test items are few beside the corpus, so every task holds a bounded block of
them and marks where a document shares an n-gram with one.  Every passage
around such seeds is aligned with the item word by word (Smith-Waterman),
which also finds copies with words changed, added or lost.  How often a seed
or a copy is in the corpus plays no part.  Passages that hold too few of the
item's words for the least score are not aligned, as they cannot reach it.

Seeds of three words find every copy of an item of more than eight words that
reaches a score of a half with words changed or lost: at most a quarter of its
words are, so three equal ones stand together somewhere.  Copies with a word
added after every second one have no such run and are missed.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import written

#: Words of a seed, and the least alignment score, as a share of the item's words.
SEED_WORDS = 3
#: Items of up to this many words are only matched whole, since parts of them are common wording.
SHORT_WORDS = 8
LEAST_SCORE = 0.5
#: Bytes of test items that a task holds at once.
BLOCK_BYTES = 32 << 20


def alignment(item: Sequence[Hashable], passage: Sequence[Hashable]) -> float:
    """The best local alignment: 1 for each equal word, -1 for each changed, added or lost, over the item's length."""
    names: dict[Hashable, int] = {}
    wanted = [names.setdefault(word, len(names)) for word in item]
    held = np.array([names.get(word, -1) for word in passage], np.int64)
    steps = np.arange(len(held) + 1)
    row = np.zeros(len(held) + 1, np.int64)
    best = 0
    for word in wanted:
        reached = np.zeros_like(row)
        reached[1:] = np.maximum(row[:-1] + np.where(held == word, 1, -1), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(reached, 0) + steps) - steps, 0)
        best = max(best, int(row.max()))
    return best / len(item)


class Items:
    """A block of test items and which of them hold each n-gram."""

    def __init__(self, rows: list[tuple[int, bytes]], seed_words: int, least_score: float) -> None:
        self.least_score = least_score
        self.vocabulary: dict[bytes, int] = {}
        self.words: dict[int, np.ndarray] = {}
        self.holders: dict[tuple[int, ...], list[int]] = {}
        self.seed_lengths: set[int] = set()
        for number, text in rows:
            words = [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in text.split()]
            self.words[number] = np.array(words, np.int32)
            if len(words) < seed_words:
                continue
            length = len(words) if len(words) <= SHORT_WORDS else seed_words
            self.seed_lengths.add(length)
            for seed in {tuple(words[at : at + length]) for at in range(len(words) - length + 1)}:
                self.holders.setdefault(seed, []).append(number)

    def score(self, item: int, passage: list[int]) -> float:
        """The alignment's score, or 0 if the passage holds too few of the item's words for the least one."""
        words, held = self.words[item].tolist(), set(passage)
        reachable = sum(word in held for word in words) / len(words)
        return alignment(words, passage) if reachable >= self.least_score else 0.0

    def copies(self, text: bytes) -> list[tuple[int, float, bytes]]:
        """(item, score, passage) of the copies in a lower-cased text."""
        words = text.split()
        known = np.fromiter((self.vocabulary.get(word, -1) for word in words), np.int64, len(words))
        runs = np.cumsum(np.concatenate([[0], known < 0]))
        found: dict[int, list[int]] = {}
        for n in self.seed_lengths:
            for at in np.flatnonzero(runs[n:] == runs[:-n]).tolist() if len(words) >= n else ():
                for item in self.holders.get(tuple(known[at : at + n].tolist()), ()):
                    found.setdefault(item, []).append(at)
        result = []
        for item, seeds in found.items():
            length = len(self.words[item])
            first = last = seeds[0]
            for seed in [*seeds[1:], 1 << 62]:
                if seed - last > length:  # too far away for the same copy
                    start, end = max(0, first - length), last + 2 * length
                    score = self.score(item, known[start:end].tolist())
                    if score >= self.least_score:
                        result.append((item, score, b" ".join(words[start:end])))
                    first = seed
                last = seed
        return result


def contaminated(
    docs: DataFrame, benchmark: DataFrame, *, seed_words: int = SEED_WORDS, least_score: float = LEAST_SCORE, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """Documents that hold a copy of a test item: the two ids, the best ``score`` and the ``passage`` it is in.

    Letters' case does not count.  Items of up to ``SHORT_WORDS`` words match only
    as a whole, and those of fewer than ``seed_words`` are no evidence and match nothing.  Null texts hold nothing; repeated items and
    documents are reported once per pair of ids.
    """
    items = benchmark.select(F.col(item_column).alias("_item"), F.lower(F.coalesce(text_column, F.lit(""))).cast("binary").alias("_words")).distinct()
    items = written(items.withColumn("_number", F.xxhash64("_item", "_words")), "test-items")
    blocks = 1 + (items.agg(F.sum(F.octet_length("_words"))).first()[0] or 0) // BLOCK_BYTES
    text = F.lower(F.coalesce(text_column, F.lit(""))).cast("binary")

    def copied(block: int) -> DataFrame:
        rows = items.filter(F.pmod("_number", F.lit(blocks)) == block).select("_number", "_words").collect()
        held = Items([(number, bytes(words)) for number, words in rows], seed_words, least_score)

        @F.pandas_udf("array<struct<_number: long, score: double, passage: binary>>")
        def copies(texts: pd.Series) -> pd.Series:
            return pd.Series([held.copies(text) for text in texts], dtype=object)

        return docs.select(F.col(id_column).alias("_doc"), F.explode(copies(text)).alias("_found")).select("_doc", "_found.*")

    found = written(reduce(DataFrame.unionByName, map(copied, range(blocks))), "test-copies")
    best = found.join(items.select("_number", "_item"), "_number").groupBy("_doc", "_item").agg(F.max(F.struct("score", "passage")).alias("_best"))
    return best.select(F.col("_doc").alias(id_column), F.col("_item").alias(item_column), "_best.score", F.col("_best.passage").cast("string").alias("passage"))
