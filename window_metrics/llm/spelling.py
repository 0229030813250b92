"""Spelling variants: words one edit apart, found through Bloom-guided neighbourhoods.

The vocabulary's words go into blocked Bloom filters, one for each word length:
a word's hash chooses a block of 64 bits and a few bits in it.  Every word then
generates its neighbourhood, all words that deleting or replacing one letter
gives, and probes them in the filters of their lengths.  Only positives are
shuffled, to an exact join with the vocabulary, which removes the false ones.
Inserted letters need no probe, since the longer word finds the shorter one.

Filters are broadcast in passes of a fixed size.  Each pass holds whole lengths,
or a range of blocks where one length fills several, and sees all neighbours
that fall into it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import utf8, written

#: Letters of words; only A to Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Different words that a task counts before it passes them on.
MOST_WORDS = 200_000
#: Words that one block of 64 bits aims at, and the bits that each sets.
BLOCK_WORDS, WORD_BITS = 2, 5
#: Blocks that are filled together, and those that one broadcast holds at most (16 MB).
CHUNK_BLOCKS = 1 << 12
PASS_BLOCKS = 1 << 21
#: Words whose neighbours are generated together.
_TOGETHER = 4096

_ALPHABET = np.array([code for code in range(256) if re.match(f"[{LETTERS}]", chr(code))], np.uint64)
#: One odd factor for each place of a word; longer words use them again.
_PLACES = np.random.default_rng(12).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)


def _factors(length: int) -> np.ndarray:
    return np.resize(_PLACES, length)


def _letters(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.uint64)


def _mixed(sums: np.ndarray) -> np.ndarray:
    sums = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return sums ^ (sums >> np.uint64(32))


def _blocks(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each hash; ``blocks`` is a power of two."""
    return (hashes >> np.uint64(32)) & np.uint64(blocks - 1)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that a word sets in its block."""
    masks = np.zeros_like(hashes)
    for place in range(WORD_BITS):
        masks |= np.uint64(1) << ((hashes >> np.uint64(6 * place)) & np.uint64(63))
    return masks


def by_length(words: Iterable[str]) -> dict[int, list[str]]:
    found = defaultdict(list)
    for word in words:
        found[len(word)].append(word)
    return found


def vocabulary(docs: DataFrame, least_letters: int, least_count: int, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of letters with at least that many letters and occurrences."""
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, pa.schema([("word", pa.string()), ("n", pa.int64())]))
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                counts.update(pattern.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(counts) > MOST_WORDS:
                    yield passed_on()
        yield passed_on()

    words = docs.select(utf8(text_column)).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def filter_chunks(words: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """``length``, ``chunk`` and ``bits``, the filled blocks of each length's Bloom filter in order."""

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, group in by_length(batch.column(0).to_pylist()).items():
                hashes = _mixed(_letters(group) @ _factors(length))
                places = _blocks(hashes, blocks[length]).astype(np.int64)
                columns = [np.full(len(group), length), places // CHUNK_BLOCKS, places % CHUNK_BLOCKS, _bits(hashes).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["length", "chunk", "block", "mask"])

    def filled(rows: pa.Table) -> pa.Table:
        bits = np.zeros(CHUNK_BLOCKS, np.uint64)
        np.bitwise_or.at(bits, rows["block"].to_numpy(), rows["mask"].to_numpy().view(np.uint64))
        return pa.table({"length": rows["length"][:1], "chunk": rows["chunk"][:1], "bits": pa.array([bits.tobytes()])})

    masks = words.select("word").mapInArrow(placed, "length long, chunk long, block long, mask long")
    return masks.groupBy("length", "chunk").applyInArrow(filled, "length long, chunk long, bits binary")


def passes(blocks: dict[int, int]) -> list[dict[int, tuple[int, int]]]:
    """Ranges of blocks by word length, as many together as one broadcast holds."""
    found, room = [], 0
    for length, count in sorted(blocks.items()):
        for first in range(0, count, PASS_BLOCKS):
            size = min(PASS_BLOCKS, count - first)
            if size > room:
                found.append({})
                room = PASS_BLOCKS
            found[-1][length] = (first, first + size)
            room -= size
    return found


def _neighbours(words: list[str], probe) -> Iterator[tuple[str, str]]:
    """Each word with every neighbour that ``probe(length, hashes)`` lets through: a letter less, or a later letter in place of one."""
    letters, length = _letters(words), len(words[0])
    places, before = _factors(length), np.zeros(len(words), np.uint64)
    after = letters[:, 1:] @ places[: length - 1]
    whole = letters @ places
    for at in range(length):
        own = letters[:, at]
        # Of equal letters in a row, only the first one is deleted.
        first = own != letters[:, at - 1] if at else np.ones(len(words), bool)
        for row in np.flatnonzero(first & probe(length - 1, _mixed(before + after))):
            yield words[row], words[row][:at] + words[row][at + 1 :]
        before += own * places[at]
        if at + 1 < length:
            after -= letters[:, at + 1] * places[at]
        replaced = whole[:, None] + (_ALPHABET - own[:, None]) * places[at]
        rows, others = np.nonzero((own[:, None] < _ALPHABET) & probe(length, _mixed(replaced)))
        for row, other in zip(rows.tolist(), _ALPHABET[others].tolist(), strict=True):
            yield words[row], words[row][:at] + chr(other) + words[row][at + 1 :]


def probed(words: DataFrame, chunks: DataFrame, blocks: dict[int, int], ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """``word`` and ``other`` for every generated neighbour that the filters in ``ranges`` may hold."""
    wanted = [
        (F.col("length") == length) & F.col("chunk").between(first // CHUNK_BLOCKS, (last - 1) // CHUNK_BLOCKS)
        for length, (first, last) in ranges.items()
    ]
    filters = {length: np.zeros(-(-(last - first) // CHUNK_BLOCKS) * CHUNK_BLOCKS, np.uint64) for length, (first, last) in ranges.items()}
    for row in chunks.filter(F.array_contains(F.array(*wanted), True)).toLocalIterator():
        at = row["chunk"] * CHUNK_BLOCKS - ranges[row["length"]][0]
        filters[row["length"]][at : at + CHUNK_BLOCKS] = np.frombuffer(row["bits"], np.uint64)
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def generated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def probe(length: int, hashes: np.ndarray) -> np.ndarray:
            if length not in ranges:
                return np.zeros(hashes.shape, bool)
            first, last = ranges[length]
            places = _blocks(hashes, blocks[length]) - np.uint64(first)  # those before the range wrap around to large numbers
            inside, masks = places < last - first, _bits(hashes)
            return inside & (shared.value[length][np.where(inside, places, 0)] & masks == masks)

        for batch in batches:
            for length, group in by_length(batch.column(0).to_pylist()).items():
                for at in range(0, len(group), _TOGETHER):
                    pairs = list(_neighbours(group[at : at + _TOGETHER], probe))
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.string()) for side in ([a for a, _ in pairs], [b for _, b in pairs])], ["word", "other"])

    near = [length + longer for length in ranges for longer in (0, 1)]
    return words.filter(F.length("word").isin(near)).select("word").mapInArrow(generated, "word string, other string")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of a vocabulary that are one edit apart, both ways."""
    lengths = {row["length"]: row["count"] for row in words.groupBy(F.length("word").alias("length")).count().collect()}
    blocks = {length: 1 << (count // BLOCK_WORDS).bit_length() for length, count in lengths.items()}
    chunks = written(filter_chunks(words, blocks), "filters")
    both = words.select("word", F.lit(None).cast("string").alias("other")).limit(0)
    for ranges in passes(blocks):
        both = both.unionAll(probed(words, chunks, blocks, ranges))
    known = words.withColumnsRenamed({"word": "other", "n": "other_n"})
    pairs = both.join(known, "other").join(words, "word")
    sides = F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(sides))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its ``form``, that one's form and so on lead to; each step doubles the way."""
    ways = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        ways = longer.select("word", "root")
        if longer.filter("next is not null").isEmpty():
            return ways


def variants(
    docs: DataFrame, *, least_letters: int = 6, least_count: int = 5, times: int = 5, text_column: str = "text"
) -> DataFrame:
    """The words of all texts and, for each, the more common word that it may be a variant of.

    A word is a whole run of letters, A to Z lower-cased, with at least
    ``least_letters`` letters and ``least_count`` occurrences ``n``.  Words are
    near each other if one inserted, deleted or replaced letter turns one into
    the other; ``n_near`` counts them.  The near word with the most occurrences,
    the first in alphabetical order of code points if several have them, is the
    ``form`` if it has at least ``times`` as many as the word, and ``form_n`` says
    how many.  ``root`` is where following forms ends, or the word itself.  Null
    and empty texts hold no words; repeated rows count each time.
    """
    words = written(vocabulary(docs, least_letters, least_count, text_column), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    formed = F.col("form_n") >= times * F.col("n")
    judged = written(
        known.select("word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, F.col("form_n")).alias("form_n")),
        "judged-words",
    )
    return judged.join(roots(judged.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
