import zlib
from collections import Counter, defaultdict

import pytest

from corpus_texts import ODD_TEXTS, documents, with_odd_ids
from window_metrics.llm.sharding import interleaved_shards


def test_shards_match_the_mixture_and_have_equal_counts(spark):
    sources = ["hot"] * 700 + [f"s{i % 6}" for i in range(280)] + [None] * 21
    texts = [f"text {i}" for i in range(len(sources))]
    rows = interleaved_shards(documents(spark, texts, sources), 7, seed=3).collect()
    assert sorted(row["doc_id"] for row in rows) == list(range(len(sources)))
    slots, mixture = defaultdict(list), Counter()
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        mixture[row["shard"], sources[row["doc_id"]]] += 1
        assert row["size"] == len(texts[row["doc_id"]]) + 8 and row["text_crc32"] == zlib.crc32(texts[row["doc_id"]].encode())
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, count in Counter(sources).items():
        assert all(abs(mixture[shard, source] - count / 7) <= 2 for shard in range(7))


def test_small_sources_are_spread_over_all_shards(spark):
    sources = ["large"] * 1200 + [f"single {i}" for i in range(600)] + [f"pair {i // 2}" for i in range(600)]
    rows = interleaved_shards(documents(spark, ["text"] * len(sources), sources), 8).collect()
    for kind, expected in {"large": 150, "single": 75, "pair": 75}.items():
        held = Counter(row["shard"] for row in rows if sources[row["doc_id"]].startswith(kind))
        assert all(abs(held[shard] - expected) < 35 for shard in range(8)), kind


@pytest.mark.parametrize("texts", [[], ["one"], ODD_TEXTS])
def test_few_and_odd_rows(spark, texts):
    rows = interleaved_shards(with_odd_ids(spark, texts), 3).collect()
    assert sorted((row["shard"], row["slot"]) for row in rows) == sorted((3 * i // len(texts), i - -(-(3 * i // len(texts)) * len(texts) // 3)) for i in range(len(texts)))
