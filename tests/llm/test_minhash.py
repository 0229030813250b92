import random

import numpy as np
import pytest

from corpus_texts import ODD_TEXTS, documents, sentence, with_odd_ids
from window_metrics.llm import minhash
from window_metrics.llm.minhash import minima, near_duplicates, shingle_set


def plain_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(texts, similar: int) -> list[tuple]:
    """Every document's set size and smallest reachable id, by comparing all pairs."""
    sets = [plain_set(text) for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if one == high else one for one in root]
    return [(i, len(sets[i]), root[i], root[i] == i) for i in range(len(texts))]


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
    return " ".join(words)


def copies(seed: int) -> list[str]:
    """Copies with few and many changed words, and others cut short at either end."""
    rng = random.Random(seed)
    originals = [sentence(rng, words) for words in (8, 40, 200, 200)]
    changed = [edited(rng, text, rng.randrange(1 + len(text.split()) // 12)) for text in originals for _ in range(40)]
    cut = [" ".join(originals[2].split()[rng.randrange(30) : 200 - rng.randrange(30)]) for _ in range(20)]
    texts = [*originals, *changed, *cut, *originals]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_bytes", [minhash.BLOCK_BYTES, 20_000])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", block_bytes)
    texts = [*ODD_TEXTS, *copies(3), "word " * 20_000]
    rows = near_duplicates(documents(spark, texts), shingle=3, similar=85).collect()
    assert sorted(map(tuple, rows)) == expected(texts, 85)


def test_minima_agree_as_often_as_sets_are_similar():
    rng = random.Random(5)
    shared = []
    for _ in range(60):
        words = [str(rng.random()) for _ in range(460)]
        first, second = (shingle_set(" ".join(part).encode(), 1) for part in (words[:400], words[60:]))
        shared.append(np.mean(minima(first) == minima(second)))
    assert abs(np.mean(shared) - 340 / 460) < 0.02


def test_odd_ids_and_no_documents(spark):
    rows = near_duplicates(with_odd_ids(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert near_duplicates(documents(spark, [])).count() == 0
