"""Sharding by proportional stratified interleaving.

Every source's rows are shuffled with a seed and spread evenly over the whole
order: row ``r`` of a source with ``n`` rows stands at ``(r + offset) / n``.
The offset, from 0 to 1, is drawn for each source, so that sources of one or a
few rows are spread over the whole order as well.
Sorting all rows by that fraction mixes the sources in proportion everywhere,
so equal cuts of the order are shards that all match the corpus's mixture, to
within a row per source at either end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import ranked, unit_hash, utf8


def interleaved_shards(docs: DataFrame, shards: int, *, seed: int = 0, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Assign every row a shard and a place in it.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0).  Shards' row counts
    differ by one at most.  A null source is a source of its own, null texts
    are empty, repeated rows each get a place, and an empty table gives none.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive: {shards}")
    rows = docs.count()
    source = F.col(source_column).cast("string")
    light = docs.select(
        F.col(id_column).alias("_id"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("_source"),
        (F.octet_length(utf8(text_column)) + 8).cast("long").alias("size"),
        F.crc32(utf8(text_column)).alias("text_crc32"),
    ).withColumn("_random", unit_hash("_id", "text_crc32", seed=seed))
    sizes = light.groupBy("_source").agg(F.count(F.lit(1)).alias("_of"))
    within = ranked(light, rows, ["_source"], "_random", ["_id", "text_crc32", "size"], "_rank")
    spread = within.join(sizes, "_source").withColumn("_fraction", (F.col("_rank") + unit_hash("_source", seed=seed)) / F.col("_of"))
    order = ranked(spread, rows, [], "_fraction", ["_random", "_id", "_source", "_rank"], "_position")
    return order.withColumn("shard", F.expr(f"int((_position * {shards}) div {max(1, rows)})")).select(
        F.col("_id").alias(id_column),
        "size",
        "text_crc32",
        "shard",
        F.expr(f"_position - (shard * {rows}L + {shards - 1}) div {shards}").alias("slot"),
    )
