"""SimHash near-duplicates by multi-index hashing.

A fingerprint is split into two segments, and a table for each segment holds
all fingerprints by its value.  Two fingerprints within the allowed distance
are close in at least one segment, so each one looks up the small ball of
values around its own in either table, and the whole distance of what it finds
is verified.  Copies share one fingerprint and are linked once, and only so
many different fingerprints lie within a few bits of each other, so a large
group of near-duplicates costs no more links for each of its members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import shuffled, utf8, written
from window_metrics.llm.components import components

SEGMENT_BITS = 32


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``fingerprint`` (a long holding the 64 bits) of every document; null and empty texts have 0."""

    @F.pandas_udf("long")
    def all_fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return docs.select(id_column, all_fingerprints(utf8(text_column)).alias("fingerprint"))


def _ball(radius: int) -> list[int]:
    """The changes of at most ``radius`` bits of a segment; none for a negative radius."""
    return [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), size)]


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between all distinct fingerprints with at most ``max_bits`` (0 to 5) different bits."""
    if not 0 <= max_bits <= 5:
        raise ValueError(f"max_bits must be from 0 to 5: {max_bits}")
    segments = [F.shiftrightunsigned("fingerprint", SEGMENT_BITS * place).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)) for place in range(2)]
    tables = prints.select("fingerprint").distinct().select(F.col("fingerprint").alias("b"), F.posexplode(F.array(*segments)).alias("segment", "value"))
    # More changed bits than both radii allow would be more than max_bits together.
    balls = [F.array(*map(F.lit, _ball(radius))).cast("array<long>") for radius in (max_bits // 2, (max_bits - 1) // 2)]
    flips = F.explode(F.element_at(F.array(*balls), F.col("segment") + 1)).alias("flip")
    probes = tables.select(F.col("b").alias("a"), "segment", F.col("value").alias("own"), flips)
    # Of two different values only the smaller one looks for the other.
    probes = probes.withColumn("value", F.col("own").bitwiseXOR(F.col("flip"))).where("value >= own").drop("own", "flip")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return probes.join(shuffled(tables), ["segment", "value"]).where((F.col("a") != F.col("b")) & (distance <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links reach.  Documents
    without words share the fingerprint 0 and are linked like others.  Repeated
    rows stay; a null id takes part in links but is no component's smallest.
    """
    prints = written(fingerprints(docs, shingle=shingle, id_column=id_column, text_column=text_column), "fingerprints")
    roots = components(close_links(prints, max_bits))
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("_least"))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "_least", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("_least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
