"""From raw documents to packed training sequences, stage by stage.

Every stage works on what the one before it kept.  Its result is written as a
table before the next one starts, so a lost executor repeats one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_metrics.llm import decontamination, line_dedup, packing, quality, simhash, token_counts
from window_metrics.llm.common import load, utf8, written
from window_metrics.llm.queries import SEQUENCE_TOKENS, TOKEN_LIMIT, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bad lines go, and with them documents that lose too much or are bad as a whole."""
    return quality.cleaned(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that resemble an earlier one go; documents stay, if only with an empty text."""
    others = F.struct(*(column for column in docs.columns if column != "text"))
    rest = line_dedup.without_repeated_lines(docs.select("doc_id", "text", others.alias("others")), keep=["others"])
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return rest.select(*(changed.get(column, F.col(f"others.{column}")).alias(column) for column in docs.columns))


def single_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, that with the smallest id stays; one without an id only if none has one.

    Ids may be repeated, so rows are numbered, and the numbers written with them so that they stay the same.
    """
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", F.xxhash64("row.text").alias("hash"), "number")
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "row.text"), shingle=3, max_bits=2, id_column="key")
    gone = groups.filter("component_id.number <> key.number").select("key.number")
    return rows.join(gone, "number", "left_anti").select("row.*")


def untested_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item go.

    That depends on their texts alone, so they are known by these: ids may be null or repeated.
    """
    rows = docs.select(F.struct("*").alias("row"), F.md5(utf8("text")).alias("digest"))
    found = decontamination.contaminated(rows.select("digest", "row.text"), load(spark, folder, "benchmark"), id_column="digest")
    return rows.join(found.select("digest"), "digest", "left_anti").select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of the remaining documents, and where they stand in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.packed(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("SimHash near-dedup", single_documents),
    ("benchmark decontamination", untested_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


def _sizes(docs: DataFrame) -> DataFrame:
    """``documents``, ``lines`` and ``tokens`` by source and language; an empty text has no lines."""
    lines = F.when(F.length("text") > 0, F.size(F.split("text", "\n"))).otherwise(0)
    rows = docs.select(F.struct("source", "lang", lines.alias("lines")).alias("row"), "text")
    counted = token_counts.token_counts(rows, tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT, id_column="row")
    totals = [F.count(F.lit(1)).alias("documents"), F.sum("row.lines").alias("lines"), F.sum("n_tokens").alias("tokens")]
    return written(counted.groupBy("row.source", "row.lang").agg(*totals), "sizes")


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, lines and tokens that each filtering stage removed and left, by source and language.

    Packing comes last and removes nothing, so it is left out.
    """
    docs = load(spark, folder, "documents")
    before, found = _sizes(docs), []
    names = before.columns[2:]
    for place, (name, stage) in enumerate(STAGES[:-1], 1):
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
        after = _sizes(docs)
        same = F.expr("before.source <=> after.source and before.lang <=> after.lang")
        left = {kind: F.coalesce(f"after.{kind}", F.lit(0)) for kind in names}
        removed = [(F.col(f"before.{kind}") - left[kind]).alias(f"removed_{kind}") for kind in names]
        kept = [left[kind].alias(f"kept_{kind}") for kind in names]
        stages = before.alias("before").join(after.alias("after"), same, "left")
        found.append(stages.select(F.lit(place).alias("step"), F.lit(name).alias("stage"), "before.source", "before.lang", *removed, *kept))
        before = after
    return reduce(DataFrame.unionByName, found)
