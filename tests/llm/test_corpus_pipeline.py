import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_texts import sentence
from window_metrics.llm.common import load, written
from window_metrics.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from window_metrics.llm.tokens import id_bytes, word_cache


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_pass_on_what_they_keep(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    docs = load(spark, folder, "documents")
    columns, ids = docs.dtypes, None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, docs, folder), "stage")
        assert kept.dtypes == columns, name
        now = {row["doc_id"] for row in kept.select("doc_id").collect()}
        assert now and (ids is None or now <= ids)
        docs, ids = kept, now
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row["doc_id"] for row in sequences.collect()} == ids


def test_no_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = load(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    assert docs.count() == 0


def test_sequences_hold_the_tokens_of_all_documents(spark, data_dir):
    rng = random.Random(6)
    texts = [sentence(rng, words) for words in (3, 40, 500, 3000)]
    rows = corpus_pipeline.training_sequences(spark, table(spark, list(enumerate(texts))), data_dir).collect()
    sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert len(sequences[row["sequence_id"]]) == 4 * row["offset"]
        sequences[row["sequence_id"]] += row["ids"]
    assert all(len(ids) <= 4 * SEQUENCE_TOKENS for ids in sequences.values())
    cache = word_cache(tokenizer_file("word_bpe_49k.json"), id_bytes)
    for number, text in enumerate(texts):
        pieces = sorted((row["piece"], sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]) for row in rows if row["doc_id"] == number)
        assert b"".join(ids for _, ids in pieces) == b"".join(cache.look_up(text.encode().split())) + bytes(4)


def table(spark, rows):
    """(id, text) rows as a documents table."""
    return spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars int")


def test_null_and_repeated_ids_do_not_decide_what_goes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rng = random.Random(4)
    copied, single, clean = (sentence(rng, 80) for _ in range(3))
    docs = table(spark, [(None, copied), (7, copied), (7, copied), (7, single), (9, copied), (None, clean), (None, clean)])
    kept = corpus_pipeline.single_documents(spark, docs, folder).collect()
    assert Counter((row["doc_id"], row["text"]) for row in kept) == Counter([(7, copied), (7, single), (None, clean)])
    item = max((row["text"] for row in load(spark, folder, "benchmark").collect()), key=len)
    docs = table(spark, [(None, f"{clean} {item}"), (7, item), (7, single), (None, clean)])
    kept = corpus_pipeline.untested_documents(spark, docs, folder).collect()
    assert {(row["doc_id"], row["text"]) for row in kept} == {(7, single), (None, clean)}


def test_all_columns_pass_through_the_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rng = random.Random(5)
    texts = [f"{sentence(rng, 80)}." for _ in range(3)]
    extra = {"n_lines": F.lit("own"), "n_removed": F.col("doc_id") * 2, "others": F.lit(1), "row": F.lit(2), "number": F.lit(3), "digest": F.lit(4)}
    docs = table(spark, list(enumerate(texts))).withColumns(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
        assert sorted(kept.collect()) == sorted(docs.collect()), name


def test_report_adds_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    kinds = ("documents", "lines", "tokens")
    totals = defaultdict(lambda: [0] * 6)
    for row in corpus_pipeline.report(spark, folder).collect():
        for place, name in enumerate([f"{side}_{kind}" for side in ("removed", "kept") for kind in kinds]):
            assert row[name] >= 0
            totals[row["step"]][place] += row[name]
    docs = load(spark, folder, "documents")
    texts = [row["text"] or "" for row in docs.select("text").collect()]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    sizes = [len(texts), sum(text.count("\n") + 1 for text in texts if text), sum(len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts)]
    for _, (step, found) in zip(corpus_pipeline.STAGES[:-1], sorted(totals.items())):
        assert [removed + kept for removed, kept in zip(found[:3], found[3:])] == sizes, step
        sizes = found[3:]
    assert len(totals) == len(corpus_pipeline.STAGES) - 1
