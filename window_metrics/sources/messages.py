"""Message payloads: encoding results, decoding published metrics, stream endpoints.

The boundary with a broker is a ``value`` column of bytes (plus any broker
columns such as ``message_id`` and ``publish_time``).  Any Structured Streaming
source or sink with that shape fits: Kafka in deployment, Parquet or JSON
folders where no broker is at hand.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from window_metrics.functions.json_fields import (
    is_absent_or_null,
    is_utf8,
    json_integer,
    json_number,
    json_string,
    parse_object,
    payload_text,
)
from window_metrics.operators.events import assert_rows
from window_metrics.operators.payloads import computed_once
from window_metrics.schema import CLIENT_METRICS_COLUMNS, CLIENT_METRICS_SCHEMA, MESSAGE_SCHEMA


def encode_messages(rows: DataFrame, columns: Sequence[str] = CLIENT_METRICS_COLUMNS) -> DataFrame:
    """One UTF-8 JSON object per row in a binary ``value`` column; nulls are written as null."""
    payload = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return rows.select(F.encode(payload, "UTF-8").alias("value"))


def decode_metric_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Published per-client metrics back as typed rows; other columns are copied first.

    Integers stay integers, the two metrics become doubles, text is unchanged
    and a missing key gives null.  A payload that is not a UTF-8 JSON object,
    or has a value of another type, fails the query even if only its rows are
    counted: a metrics topic only ever carries such objects.
    """
    text = payload_text(F.col(value))
    others = [c for c in messages.columns if c != value]
    # Most messages are spelled as encode_messages spells them: a quick reading that gives the same text again
    # has the right types. Only the others are read with a check of each member's type.
    quick = F.from_json(text, CLIENT_METRICS_SCHEMA, {"allowNonNumericNumbers": "false"})
    staged = messages.select(*others, text.alias("_text"), F.when(is_utf8(text), quick).alias("_quick"))
    same = F.to_json("_quick", {"ignoreNullFields": "false"}).eqNullSafe(F.col("_text"))
    staged = staged.select(*others, "_text", F.when(same, F.col("_quick")).alias("_quick"))
    text, known = F.col("_text"), F.col("_quick").isNotNull()
    parsed = F.when(~known & is_utf8(text), parse_object(text, CLIENT_METRICS_COLUMNS))
    staged = staged.select(*others, "_quick", parsed.alias("_metrics"))
    o = F.col("_metrics")
    readers = {
        "client_name": json_string,
        "nr_events": json_integer,
        "total_nr_words": json_integer,
        "slowest_translation": json_number,
        "average_delivery_time": json_number,
        "date": json_string,
    }
    fields = [F.when(known, F.col(f"_quick.{name}")).otherwise(read(o, name)).alias(name) for name, read in readers.items()]
    typed = staged.select(*others, known.alias("_known"), "_metrics", *fields)
    problem = F.when(F.col("_known"), F.lit(None)).when(o.isNull(), F.lit("metrics message is not a UTF-8 JSON object"))
    for name in readers:
        mistyped = F.col(name).isNull() & ~is_absent_or_null(o, name)
        problem = problem.when(mistyped, F.lit(f"metrics message has a {name} of another type"))
    checked = computed_once(typed.withColumn("_problem", problem).drop("_known", "_metrics"))
    return assert_rows(checked, F.col("_problem")).drop("_problem")


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    source_format: str = "parquet",
    schema=MESSAGE_SCHEMA,
    **options: str,
) -> DataFrame:
    """A streaming DataFrame of messages.

    For file formats give ``path`` and the message ``schema``; for Kafka give
    ``source_format="kafka"`` and its options (the ``value`` column is bytes
    there too).
    """
    reader = spark.readStream.format(source_format).options(**options)
    if source_format != "kafka" and schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def message_sink(
    messages: DataFrame,
    checkpoint: str,
    *,
    path: str | None = None,
    sink_format: str = "parquet",
    query_name: str | None = None,
    **options: str,
) -> DataStreamWriter:
    """An append-mode writer for a message stream, checkpointed at ``checkpoint``.

    File sinks commit each micro-batch exactly once, so a restart neither
    loses nor repeats rows; Kafka sinks are at-least-once.
    """
    writer = (
        messages.writeStream.format(sink_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .options(**options)
    )
    if path is not None:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    return writer
