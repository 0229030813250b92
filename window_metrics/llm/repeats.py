"""Removal of byte strings that occur more than once in a corpus.

Sorting every suffix would move many times the corpus.  Two strings of the
given length are equal only if their samples (see ``anchors``) are, so the
samples take the part of a difference cover: they are named and grouped first,
and those that are alone in the corpus settle all strings around them.  What
is left recurses on smaller blocks of neighbouring starts.  A block is settled
if the text that its strings cover together occurs again (all are repeated) or
if the text common to them does not (none is).  Single starts are always
settled.  Copies are counted and never paired.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.anchors import GRAM, runs
from window_metrics.llm.common import DOCUMENT, SAME_DOCUMENT, expanded, identified, other, squeezed, written

#: Starts per block at each level below whole runs.
WIDTHS = (16, 1)
_BLOCK = "array<struct<core: long, cover: long, run: int, first: int, last: int, sample: int>>"


def _name(text: bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) - (1 << 63)


def _whole_runs(text: bytes, length: int) -> list[tuple]:
    """A text's runs: the sample is common to their strings.

    The run's first start and the distances from there to the last one and on
    to the sample share one number, as every run of the corpus is shuffled.
    """
    return [
        (core, _name(text[first : last + length], sample - first), first << 32 | last - first << 16 | sample - last)
        for found in runs(text, length)
        for first, last, sample, core in found.T.tolist()
    ]


def _unpacked(sampled: DataFrame) -> DataFrame:
    """The runs' places as columns, like those of blocks."""
    places = {"first": "place >> 32", "last": "(place >> 32) + (place >> 16 & 65535)", "sample": "(place >> 32) + (place >> 16 & 65535) + (place & 65535)"}
    named = [F.expr(f"int({places[place]})").alias(name) for name, place in {"run": "first", "first": "first", "last": "last", "sample": "sample"}.items()]
    return sampled.select(*DOCUMENT, "core", "cover", *named)


def _blocks(text: bytes, run: int, first: int, last: int, sample: int, width: int, length: int) -> list[tuple]:
    """The starts from ``first`` to ``last`` in blocks by their distance from the sample; ``text`` begins at ``run``."""
    result = []
    for block in range((sample - last) // width, (sample - first) // width + 1):
        near, far = block * width, (block + 1) * width - 1
        begin, end = max(first, sample - far), min(last, sample - near)
        core = text[sample - near - run : sample - far + length - run]
        result.append((_name(core, 2 * near), _name(text[begin - run : end + length - run], 2 * (sample - begin) + 1), run, begin, end, sample))
    return result


def _settled(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks whose strings are all repeated, and one of each kind where blocks with a common core differ."""
    one = F.struct(*DOCUMENT, "run", "first", "last", "sample")
    kinds = written(rows.groupBy("core", "cover").agg(F.count(F.lit(1)).alias("copies"), F.min(one).alias("one")), "kinds")
    repeated = rows.join(kinds.filter("copies > 1").select("core", "cover"), ["core", "cover"]).select(*DOCUMENT, "first", "last")
    differing = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least")).filter("kinds > 1 and least = 1")
    return repeated, kinds.join(differing.select("core"), "core").select("one.*")


def without_repeats(docs: DataFrame, length: int = 200, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere, in any document.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept`` (the other bytes).  Strings never span documents; null and shorter
    texts stay as they are.  Rows that repeat an id count as documents of their
    own.
    """
    if not GRAM <= length <= 1 << 16:
        raise ValueError(f"length must be from {GRAM} to {1 << 16}: {length}")
    texts = identified(docs, id_column, text_column)

    @F.pandas_udf("array<long>")
    def cores(values: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([found[3] for found in runs(text, length)] or [np.empty(0, np.int64)]) for text in values])

    @F.pandas_udf("array<struct<core: long, cover: long, place: long>>")
    def whole_runs(values: pd.Series) -> pd.Series:
        return pd.Series([_whole_runs(text, length) for text in values], dtype=object)

    long_enough = texts.filter(F.octet_length("text") >= length)
    shared = written(long_enough.select(F.explode(cores("text")).alias("core")).groupBy("core").count().filter("count > 1").select("core"), "shared-samples")
    sampled = long_enough.select(*DOCUMENT, F.explode(whole_runs("text")).alias("_run")).select(*DOCUMENT, "_run.*")
    repeated, undecided = _settled(written(_unpacked(sampled.join(shared, "core")), "sampled-runs"))
    found = [repeated]

    runs_left = undecided.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("run", "first", "last", "sample")).alias("_runs"))

    @F.pandas_udf("array<binary>")
    def pieces_of(values: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
        return pd.Series([[text[a : b + length] for a, b in zip(first, last)] for text, first, last in zip(expanded(values), firsts, lasts)], dtype=object)

    cut = squeezed(long_enough).join(other(runs_left), F.expr(SAME_DOCUMENT))
    cut = cut.select(*DOCUMENT, "_runs", pieces_of("text", "_runs.first", "_runs.last").alias("piece"))
    cut = cut.select(*DOCUMENT, F.explode(F.arrays_zip("_runs", "piece")).alias("_run")).select(*DOCUMENT, "_run._runs.*", "_run.piece")
    contexts = written(cut.distinct(), "contexts")
    open_blocks = contexts

    @F.pandas_udf(_BLOCK)
    def blocks(piece: pd.Series, run: pd.Series, first: pd.Series, last: pd.Series, sample: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([_blocks(*row, length) for row in zip(piece, run, first, last, sample, width)], dtype=object)

    for width in WIDTHS:
        rows = open_blocks.select(*DOCUMENT, F.explode(blocks("piece", "run", "first", "last", "sample", F.lit(width))).alias("_block"))
        repeated, undecided = _settled(written(rows.select(*DOCUMENT, "_block.*"), "blocks"))
        found.append(repeated)
        pieces = other(contexts.select(*DOCUMENT, F.col("run").alias("_of_run"), "piece"))
        open_blocks = undecided.join(pieces, F.expr(f"{SAME_DOCUMENT} and run = _of_run"))

    spans = reduce(DataFrame.unionByName, found).groupBy(*DOCUMENT).agg(F.collect_set(F.struct("first", "last")).alias("_spans"))
    spans = other(spans.select(*DOCUMENT, "_spans.first", "_spans.last"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cleaned(values: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        result = []
        for text, first, last in zip(expanded(values), firsts, lasts):
            marks = np.zeros(len(text) + 1, np.int64)
            if first is not None:
                np.add.at(marks, np.asarray(first, np.int64), 1)
                np.add.at(marks, np.asarray(last, np.int64) + length, -1)
            gone = np.cumsum(marks[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            result.append((len(text), len(text) - len(kept), int((gone[1:] > gone[:-1]).sum() + gone[:1].sum()), kept))
        return pd.DataFrame(result, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = squeezed(texts).join(spans, F.expr(SAME_DOCUMENT), "left")
    return joined.select(F.col("_id").alias(id_column), cleaned("text", "first", "last").alias("_cleaned")).select(id_column, "_cleaned.*")
