"""Sample positions of a text that equal strings share.

A string of ``length`` bytes is represented by the place of its k-gram with
the smallest hash.  The choice depends on the string alone, so two equal
strings, wherever they stand, have their sample at the same distance from
their start.
"""

from __future__ import annotations

import functools

import numpy as np

#: Bytes of the sampled k-grams.
GRAM = 64
#: Starts that are looked at together.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
#: A number for each byte.
BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


def room(length: int) -> int:
    """A power of two above the length, so that few tables of powers serve all texts."""
    return 1 << max(12, int(length).bit_length())


@functools.cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the k-gram at every place; equal k-grams have equal hashes."""
    forward, backward = powers(room(len(text)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[text] * forward[: len(text)], dtype=np.uint64)])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * backward[: len(text) - GRAM + 1]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def runs(text: bytes, length: int) -> list[np.ndarray]:
    """Runs of starts whose strings have the same sample: first and last start, sample and its hash."""
    whole = np.frombuffer(text, np.uint8)
    found = []
    for begin in range(0, len(whole) - length + 1, BLOCK):
        hashes = _gram_hashes(whole[begin : begin + BLOCK + length - 1])
        places = np.arange(len(hashes), dtype=np.int64)
        least, span, wanted = hashes, 1, length - GRAM + 1
        while span < wanted:  # smallest of twice as many neighbours, the first one where equal
            step = min(span, wanted - span)
            later = least[step:] < least[:-step]
            places = np.where(later, places[step:], places[:-step])
            least = np.where(later, least[step:], least[:-step])
            span += step
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        last = np.append(first[1:], len(places)) - 1
        found.append(np.stack([first + begin, last + begin, places[first] + begin, least[first].view(np.int64)]))
    return found
