"""The corpus operators applied to the ``documents``, ``pages`` and ``benchmark`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_metrics.llm import decontamination, licenses, line_dedup, minhash, packing, quality, repeats, sharding, simhash, token_counts, warc, whitening
from window_metrics.llm.common import load
from window_metrics.plans.workspace import fresh_folder

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512
SHARDS = 24


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 2048."""
    pieces = packing.token_pieces(load(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit."""
    return token_counts.token_counts(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it; each shard matches the mixture of sources."""
    shards = sharding.interleaved_shards(load(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan_licenses(load(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(load(spark, folder, "documents"), shingle=3, max_bits=2)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents with almost the same word shingles, and whether it stays."""
    return minhash.near_duplicates(load(spark, folder, "documents"), shingle=3, similar=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality.quality(load(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the WARC archives written for it."""
    archives = fresh_folder(spark, "archives")
    index = warc.write_archives(load(spark, folder, "pages"), archives)
    return warc.read_records(index, archives).select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited ones included."""
    return decontamination.contaminated(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that the corpus holds twice."""
    cleaned = repeats.without_repeats(load(spark, folder, "documents"), 200)
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that resemble an earlier one."""
    return line_dedup.without_repeated_lines(load(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's entries along the eight largest principal components."""
    rows = whitening.whitened(load(spark, folder, "embeddings"), most=8)
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
