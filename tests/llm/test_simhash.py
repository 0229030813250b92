import random

import pytest
import xxhash

from corpus_texts import ODD_TEXTS, documents, sentence, with_odd_ids
from window_metrics.llm.components import components
from window_metrics.llm.simhash import close_links, near_duplicates


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(values, linked) -> dict:
    """The smallest value that each one reaches, pair by pair."""
    root = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    long = [sentence(rng, 120) for _ in range(6)]
    texts = [*ODD_TEXTS, *long, *(text + " end" for text in long), *(text.replace("river", "brook", 1) for text in long), *long]
    prints = [plain_fingerprint(text or "") for text in texts]
    root = roots(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = sorted(near_duplicates(documents(spark, texts)).collect())
    assert [tuple(row) for row in rows] == [(i, f"{prints[i]:016x}", root[i]) for i in range(len(texts))]


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4, 5])
def test_links_connect_close_fingerprints_only(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, -1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value - (1 << 64) if value >> 63 else value)
            value ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(7))) & ((1 << 64) - 1)
    frame = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    expected = roots(values, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits)
    found = {row["node"]: row["root"] for row in components(close_links(frame, max_bits)).collect()}
    assert {value: found.get(value, value) for value in values} == expected


def test_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    found = {tuple(row) for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 201)} | {(i, 1000) for i in range(1001, 1300)}


def test_odd_ids_and_no_documents(spark):
    assert near_duplicates(with_odd_ids(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert near_duplicates(documents(spark, [])).count() == 0


def test_neighbouring_values_are_not_broadcast(spark):
    prints = spark.createDataFrame([(1,), (3,)], "fingerprint long")
    plan = close_links(prints, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
