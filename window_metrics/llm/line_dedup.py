"""Line deduplication by an exact set-similarity join.

A line's tokens are its five-word shingles (a shorter line is one token).  A
later line goes if an earlier one, in order of id and place, has a Jaccard
similarity of 0.8 or more.  Equal lines are found by their name.  For the
others, tokens are ordered from rare to common: lines that similar must share
one of their first tokens, at places that leave room for enough common ones.
Lines that pass these filters are verified on their whole token sets.

Each line is first compared with the earliest one under each shared token,
which settles groups of near copies at a cost in proportion to their size.
Only lines that this leaves are compared with all earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.anchors import BYTES, powers, room
from window_metrics.llm.common import DOCUMENT, SAME_DOCUMENT, distilled, expanded, identified, other, shuffled, squeezed, written

SHINGLE = 5
#: The least similarity, in percent.
SIMILAR = 80
#: Tokens are counted in this many groups to tell rare from common ones.
GROUPS = 1 << 16

#: Words that are hashed together, and about how many bytes of whole texts are.
BLOCK_WORDS = 1 << 17
BLOCK_BYTES = 1 << 17

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_LINE = [*DOCUMENT, "line"]
#: One odd factor for each word of a shingle.
_FACTORS = np.random.default_rng(5).integers(0, 1 << 64, SHINGLE, np.uint64) | np.uint64(1)


def _word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, by the powers of one base; equal words have equal hashes."""
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), BLOCK_WORDS):
        first, last = starts[at : at + BLOCK_WORDS], ends[at : at + BLOCK_WORDS]
        block = text[first[0] : last[-1]]
        forward, backward = powers(room(len(block)))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(BYTES[block] * forward[: len(block)], out=sums[1:])
        hashes[at : at + BLOCK_WORDS] = (sums[last - first[0]] - sums[first - first[0]]) * backward[first - first[0]]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def _shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lines' shingles, and where those of each line begin and the last ones end."""
    held = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[held], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    breaks = np.flatnonzero(held == ord("\n"))
    count = len(starts)
    line = np.full(count + SHINGLE, -1)
    line[:count] = np.searchsorted(breaks, starts)
    hashes = np.zeros(count + SHINGLE, np.uint64)
    hashes[:count] = _word_hashes(held, starts, ends)
    tokens = np.zeros(count, np.uint64)
    within = np.ones(count, bool)
    for place, factor in enumerate(_FACTORS):
        within = line[place : place + count] == line[:count]
        tokens += hashes[place : place + count] * within * factor
    within |= np.diff(line[:count], prepend=-1) != 0  # the only token of a short line
    tokens = tokens[within]
    tokens ^= tokens >> np.uint64(32)
    return tokens.view(np.int64), np.searchsorted(line[:count][within], np.arange(len(breaks) + 2))


def line_tokens(text: bytes) -> list[np.ndarray]:
    """For each line of a text, the distinct hashes of its shingles, sorted; none without words."""
    tokens, bounds = _shingles(text)
    result = []
    for first, last in pairwise(bounds.tolist()):
        own = tokens[first:last]
        own.sort()
        result.append(np.unique(own) if (own[1:] == own[:-1]).any() else own)
    return result


def _blocks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about BLOCK_BYTES, since many short ones are hashed faster together."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def _tokens_by_text(texts: Iterable[bytes]) -> Iterator[list[np.ndarray]]:
    """``line_tokens`` of each text."""
    for block in _blocks(texts):
        lines = iter(line_tokens(b"\n".join(block)))
        for text in block:
            yield list(islice(lines, text.count(b"\n") + 1))


def _groups(tokens: np.ndarray) -> np.ndarray:
    return tokens & (GROUPS - 1)


def _needed(a: str, b: str) -> str:
    """Common tokens that two sets of these sizes need, as SQL."""
    return f"(({a} + {b}) * {SIMILAR} + {99 + SIMILAR}) div {100 + SIMILAR}"


def _token_counts(texts: DataFrame) -> np.ndarray:
    """How many tokens of all lines are in each group."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(GROUPS, np.int64)
        for frame in frames:
            for block in _blocks(frame["text"]):
                counts += np.bincount(_groups(_shingles(b"\n".join(block))[0]), minlength=GROUPS)
        yield pd.DataFrame({"place": np.flatnonzero(counts), "tokens": counts[counts > 0]})

    counts = np.zeros(GROUPS, np.int64)
    for row in texts.select("text").mapInPandas(count, "place int, tokens long").groupBy("place").agg(F.sum("tokens").alias("tokens")).collect():
        counts[row["place"]] = row["tokens"]
    return counts


def _earlier(a: str, b: str) -> Column:
    """Whether the line struct ``a`` comes before ``b``; null ids come first."""
    return F.array_min(F.array(a, b)).eqNullSafe(F.col(a)) & ~F.col(a).eqNullSafe(F.col(b))


def _similar_to_earlier(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Numbers of lines in ``lines`` (all different) that are similar to an earlier one."""
    entries = lines.select("number", "size", F.posexplode("prefix").alias("place", "token"))
    shared = entries.groupBy("token").count().filter("count > 1").select("token")
    hits = written(entries.join(shuffled(shared), "token").join(shuffled(lines.select("number", "at")), "number"), "shared-tokens")

    @F.pandas_udf("array<array<long>>")
    def tokens(values: pd.Series, places: pd.Series) -> pd.Series:
        split = (text.split(b"\n") for text in expanded(values))
        chosen = (b"\n".join([lines[place] for place in wanted]) for lines, wanted in zip(split, places))
        return pd.Series(list(_tokens_by_text(chosen)), dtype=object)

    wanted = other(hits.select("number", "at.*").distinct())
    by_document = wanted.groupBy("_of", "_of_hash").agg(F.collect_list(F.struct("number", "line")).alias("_lines"))
    sets = squeezed(texts).join(by_document, F.expr(SAME_DOCUMENT)).select("_lines.number", tokens("text", "_lines.line").alias("tokens"))
    sets = sets.select(F.explode(F.arrays_zip("number", "tokens")).alias("_set")).select("_set.*")
    sets = written(sets.dropDuplicates(["number"]), "token-sets")

    def verified(later: DataFrame, earlier: DataFrame) -> DataFrame:
        before = earlier.select("token", *(F.col(column).alias(f"_{column}") for column in ("number", "at", "size", "place")))
        room = f"least(size - place, _size - _place) >= {_needed('size', '_size')}"
        pairs = later.join(shuffled(before), "token").filter(_earlier("_at", "at")).filter(room).select("number", "_number").distinct()
        # Both sides rename both columns, so that Spark shuffles the sets once for the two joins.
        own = sets.select(F.col("number").alias("_own"), F.col("tokens").alias("_own_tokens"))
        others = sets.select(F.col("number").alias("_other"), F.col("tokens").alias("_other_tokens"))
        pairs = pairs.join(shuffled(own), F.col("number") == F.col("_own")).join(shuffled(others), F.col("_number") == F.col("_other"))
        common = F.size(F.array_intersect("_own_tokens", "_other_tokens"))
        return pairs.filter(common * 100 >= SIMILAR * (F.size("_own_tokens") + F.size("_other_tokens") - common)).select("number").distinct()

    first = hits.groupBy("token").agg(F.min(F.struct("at", "number", "size", "place")).alias("_first")).select("token", "_first.*")
    settled = written(verified(hits, first), "similar-lines")
    return settled.union(verified(hits.join(settled, "number", "left_anti"), hits))


def without_repeated_lines(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Remove lines that are similar to an earlier line of the corpus.

    Returns the id, the ``text`` left, ``n_lines``, ``n_removed`` and the
    columns named in ``keep``.  Lines without words stay.  Documents stay even if all their lines go; null texts
    become empty.  Rows that agree in id and text count as one document.
    """
    texts = identified(docs, id_column, text_column)
    counts = _token_counts(texts)

    @F.arrow_udf("array<struct<line: int, name: binary, size: int, prefix: array<long>>>")
    def named(values: pa.Array) -> pa.Array:
        none = np.empty(0, np.int64)
        places, names, sizes, prefixes, ends = [], [], [], [none], [0]
        for lines in _tokens_by_text(text.as_py() for text in values):
            for place, tokens in enumerate(lines):
                size = len(tokens)
                if size:
                    first = size - -(-size * SIMILAR // 100) + 1
                    places.append(place)
                    names.append(xxhash.xxh3_128_digest(tokens))
                    sizes.append(size)
                    # Sets of up to three tokens are similar only if they are equal.
                    prefixes.append(tokens[np.argsort(counts[_groups(tokens)], kind="stable")[:first]] if size > 3 else none)
            ends.append(len(places))
        prefix = pa.ListArray.from_arrays(pa.array(np.cumsum([*map(len, prefixes)]), pa.int32()), pa.array(np.concatenate(prefixes)))
        fields = {"line": pa.array(places, pa.int32()), "name": pa.array(names, pa.binary()), "size": pa.array(sizes, pa.int32()), "prefix": prefix}
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([*fields.values()], [*fields]))

    def repeated() -> DataFrame:
        rows = written(texts.select(*DOCUMENT, F.explode(named("text")).alias("_line")).select(*DOCUMENT, "_line.*"), "lines")
        at = F.struct(*_LINE)
        lines = rows.groupBy("name").agg(F.min(F.struct(at.alias("at"), "size", "prefix")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        lines = written(lines.select(F.monotonically_increasing_id().alias("number"), "name", "copies", "_first.*"), "distinct-lines")
        similar = distilled(lambda: _similar_to_earlier(texts, lines), "similar-lines").select("number", F.lit(True).alias("similar"))
        gone = lines.join(similar, "number", "left").filter("similar or copies > 1").select("name", "at", F.coalesce("similar", F.lit(False)).alias("similar"))
        removed = rows.join(shuffled(gone), "name").filter(F.col("similar") | ~F.col("at").eqNullSafe(at))
        return removed.groupBy(*DOCUMENT).agg(F.collect_set("line").alias("_lines"))

    removed = other(distilled(repeated, "repeated-lines"))

    @F.pandas_udf("text binary, n_lines int, n_removed int")
    def rest(values: pd.Series, places: pd.Series) -> pd.DataFrame:
        result = []
        for text, gone in zip(expanded(values), places):
            lines = text.split(b"\n")
            gone = set() if gone is None else set(gone)
            kept = b"\n".join(line for place, line in enumerate(lines) if place not in gone)
            result.append((kept, len(lines), len(gone)))
        return pd.DataFrame(result, columns=["text", "n_lines", "n_removed"])

    kept = F.struct(*keep) if keep else F.struct(F.lit(0))
    whole = identified(docs.withColumn("_kept", kept), id_column, text_column, "_kept")
    joined = squeezed(whole).join(removed, F.expr(SAME_DOCUMENT), "left").select("_id", "_kept", rest("text", "_lines").alias("_rest"))
    return joined.select(F.col("_id").alias(id_column), F.col("_rest.text").cast("string").alias("text"), "_rest.n_lines", "_rest.n_removed", *(f"_kept.{column}" for column in keep))
