"""Exact token counts of whole texts, huge ones in overlapping chunks.

A byte-level tokenizer splits a text from left to right into words, each with
the white space before it, and merges bytes only inside them.  Whether a word
starts at a place where white space follows another character depends on
those two characters alone, so every such place is a boundary in the whole
text as well as in any chunk that holds both.  Chunks are encoded with some
overlap and joined at the first such boundary that both have; where the
overlap holds none, it is widened.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from window_metrics.llm.common import measured
from window_metrics.llm.tokens import WordCache, word_cache

#: Characters of a chunk and of the first overlap tried.
CHUNK = 32_768
OVERLAP = 256

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the white space before it.
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def _encoded(counts: WordCache, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets in the text where words of the chunk start, and tokens before each; the chunk's end comes last."""
    words = _WORD.findall(text, start, end)
    offsets = np.cumsum([start, *map(len, words)])
    tokens = np.cumsum([0, *counts.look_up(words)])
    return offsets, tokens


def count_text(counts: WordCache, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of the whole text."""
    total, skipped, start, width = 0, 0, 0, overlap
    offsets, tokens = _encoded(counts, text, 0, chunk + width)
    while offsets[-1] < len(text):
        cut = start + chunk
        next_offsets, next_tokens = _encoded(counts, text, cut, cut + chunk + width)
        # A chunk's own start and end are cuts, not boundaries.
        common = np.intersect1d(offsets[:-1], next_offsets[1:-1])
        if len(common):
            total += int(tokens[np.searchsorted(offsets, common[0])]) - skipped
            skipped = int(next_tokens[np.searchsorted(next_offsets, common[0])])
            offsets, tokens, start, width = next_offsets, next_tokens, cut, overlap
        else:
            width *= 2
            offsets, tokens = _encoded(counts, text, start, cut + width)
    return total + int(tokens[-1]) - skipped


def token_counts(docs: DataFrame, tokenizer: str, limit: int, **columns: str) -> DataFrame:
    """Count the tokens of every whole text; one row per document.

    ``tokenizer`` is the path of a byte-level BPE file, reachable by every
    executor.  Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``.  Null and empty texts have no tokens.
    """

    def count(text: bytes) -> tuple:
        n_tokens = count_text(word_cache(tokenizer, len), text.decode("utf-8", "replace"))
        return len(text), n_tokens, n_tokens > limit

    return measured(docs, count, "n_bytes long, n_tokens long, over_limit boolean", **columns)
