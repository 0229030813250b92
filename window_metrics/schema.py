"""Schemas of translation events, message payloads and published metrics."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The status that marks a finished translation; compared exactly.
DELIVERED = "translation_delivered"

# Event fields in the order producers write them.
TEXT_FIELDS = (
    "timestamp",
    "translation_id",
    "source_language",
    "target_language",
    "client_name",
    "event_name",
)
INTEGER_FIELDS = ("nr_words", "duration")
EVENT_FIELDS = TEXT_FIELDS + INTEGER_FIELDS

EVENT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TEXT_FIELDS]
    + [StructField(name, LongType()) for name in INTEGER_FIELDS]
)

# A broker message as a consumer receives it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

MOVING_AVERAGE_COLUMNS = ("date", "average_delivery_time")
MOVING_AVERAGE_SCHEMA = StructType(
    [StructField("date", StringType()), StructField("average_delivery_time", DoubleType())]
)

CLIENT_METRICS_COLUMNS = (
    "client_name",
    "nr_events",
    "total_nr_words",
    "slowest_translation",
    "average_delivery_time",
    "date",
)
CLIENT_METRICS_SCHEMA = StructType(
    [
        StructField("client_name", StringType()),
        StructField("nr_events", LongType()),
        StructField("total_nr_words", LongType()),
        StructField("slowest_translation", DoubleType()),
        StructField("average_delivery_time", DoubleType()),
        StructField("date", StringType()),
    ]
)
