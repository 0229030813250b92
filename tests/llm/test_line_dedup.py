import random
from collections import Counter

import pytest

from corpus_texts import ODD_TEXTS, documents, sentence, with_odd_ids
from window_metrics.llm import line_dedup
from window_metrics.llm.common import written
from window_metrics.llm.line_dedup import without_repeated_lines


def shingles(line: str) -> frozenset:
    words = line.encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain(rows: list[tuple]) -> list[tuple]:
    """Every line against every earlier one; rows that agree in id and text are one document."""
    order = sorted({row for row in rows}, key=lambda row: (row[0] is not None, row[0] or 0))
    seen, kept = [], {}
    for doc in order:
        rest = []
        for line in doc[1].split("\n"):
            tokens = shingles(line)
            if not tokens or not any(100 * len(tokens & other) >= 80 * len(tokens | other) for other in seen):
                rest.append(line)
            if tokens:
                seen.append(tokens)
        kept[doc] = "\n".join(rest)
    return [(row[0], kept[row]) for row in rows]


def texts() -> list:
    rng = random.Random(4)
    lines = [sentence(rng, rng.choice([3, 9, 30, 60, 90])) for _ in range(40)]

    def changed(line: str) -> str:
        words = line.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        return " ".join(words)

    return [*ODD_TEXTS, *("\n".join(rng.choice([changed, str.upper, str])(rng.choice(lines)) for _ in range(6)) for _ in range(60))]


def test_lines_equal_comparing_all_pairs(spark):
    frame = documents(spark, texts())
    rows = [(row["doc_id"], row["text"] or "") for row in frame.collect()]
    found = without_repeated_lines(frame).collect()
    assert sorted((row["doc_id"], row["text"]) for row in found) == plain(rows)
    assert sum(row["n_removed"] for row in found) > 100


@pytest.mark.parametrize("values", [[], ODD_TEXTS, texts()[:30]])
def test_odd_ids_keep_their_rows(spark, values):
    frame = with_odd_ids(spark, values)
    found = without_repeated_lines(frame)
    assert Counter(row["doc_id"] for row in found.collect()) == Counter(row["doc_id"] for row in frame.collect())


def test_tokens_of_all_lines_are_not_broadcast(spark, monkeypatch):
    plans = {}

    def noted(frame, name):
        plans[name] = frame._jdf.queryExecution().executedPlan().toString()
        return written(frame, name)

    monkeypatch.setattr(line_dedup, "written", noted)
    without_repeated_lines(documents(spark, texts()))
    assert "SortMergeJoin" in plans["shared-tokens"]
    assert "BroadcastHashJoin" not in plans["shared-tokens"] + plans["similar-lines"]
