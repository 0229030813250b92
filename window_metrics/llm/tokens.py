"""Tokens of texts through a cache of their words.

The tokenizers used here cut texts where white space follows another
character, before they look for merges, so the ids of a text are those of its
words in a row.  Words repeat, so most of them come from the cache.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
from tokenizers import Tokenizer

#: Words in each half of a cache, and the length up to which it keeps one.
MOST_WORDS = 300_000
LONGEST_WORD = 200


def id_bytes(ids: np.ndarray) -> bytes:
    """The ids as little-endian unsigned 32-bit numbers."""
    return ids.tobytes()


class WordCache:
    """What ``keep`` takes from the ids of each word.

    When the newer half is full it becomes the older one, and what that held is
    forgotten.  Words looked up again move to the newer half, so common words stay.
    """

    def __init__(self, path: str, keep: Callable[[np.ndarray], Any]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A special token between two words keeps them apart and shows where the next one's ids start.
        self._between, token = next((number, token) for number, token in self._tokenizer.get_added_tokens_decoder().items() if token.special)
        self._separator = token.content
        self._drops_blanks = np.array_equal(self._ids(["a a"]), np.tile(self._ids(["a"]), 2))
        self._keep = keep
        self._known: dict[str | bytes, Any] = {}
        self._older: dict[str | bytes, Any] = {}

    def _ids(self, texts: list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([self._separator.join(texts)], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")

    def _encoded(self, words: list[str]) -> Iterator[np.ndarray]:
        """The ids of each word; all words are ASCII, or none is."""
        if self._drops_blanks and words[0].isascii():
            # Blanks are the quicker separators. ASCII characters stay in place when texts are normalized.
            [encoding] = self._tokenizer.encode_batch([" ".join(words)], add_special_tokens=False)
            ids, starts = np.array(encoding.ids, "<u4"), [start for start, _ in encoding.offsets]
            cuts = np.searchsorted(starts, np.cumsum([len(word) + 1 for word in words])).tolist()
            return (ids[first:last] for first, last in zip([0, *cuts], cuts))
        ids = self._ids(words)
        ends = np.flatnonzero(ids == self._between).tolist()
        if len(ends) != len(words) - 1:  # a word holds the special token itself
            return (self._ids([word]) for word in words)
        return (ids[first:last] for first, last in zip([0, *(end + 1 for end in ends)], [*ends, len(ids)], strict=True))

    def look_up(self, words: Sequence[str] | Sequence[bytes]) -> list:
        new = set(words).difference(self._known)
        if len(self._known) + len(new) > MOST_WORDS:
            self._known, self._older, new = {}, self._known, set(words)
        again = [word for word in new if word in self._older]
        self._known.update((word, self._older[word]) for word in again)
        ordered = list(new.difference(again))
        for part in ([word for word in ordered if word.isascii()], [word for word in ordered if not word.isascii()]):
            if part:
                texts = [word.decode("utf-8", "replace") if isinstance(word, bytes) else word for word in part]
                self._known.update(zip(part, map(self._keep, self._encoded(texts)), strict=True))
        found = list(map(self._known.__getitem__, words))
        for word in ordered:
            if len(word) > LONGEST_WORD:
                del self._known[word]
        return found


@functools.lru_cache(maxsize=2)
def word_cache(path: str, keep: Callable[[np.ndarray], Any]) -> WordCache:
    """The cache of a tokenizer file, one per Python worker."""
    return WordCache(path, keep)
