"""Queries over message tables: decoding, validation, encoding and reading metrics back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from window_metrics.operators import metrics as m
from window_metrics.operators.payloads import decode_events, payload_problems, strict_scan
from window_metrics.schema import CLIENT_METRICS_COLUMNS
from window_metrics.sources.messages import decode_metric_messages, encode_messages as encode
from window_metrics.sources.tables import EVENT_PAYLOADS, METRIC_PAYLOADS, TRANSLATION_EVENTS, read_table


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event rows of every event message that is a UTF-8 JSON object, with broker id and time."""
    return decode_events(read_table(spark, folder, EVENT_PAYLOADS))


def jsonl_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Event lines read strictly with the event schema, plus the parsed event time."""
    return strict_scan(read_table(spark, folder, EVENT_PAYLOADS).select("value"))


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Event messages that would stop a job, once per message id, with the first reason."""
    return payload_problems(read_table(spark, folder, EVENT_PAYLOADS))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client metrics of the event table, each encoded as one JSON message payload."""
    return encode(m.client_metrics(read_table(spark, folder, TRANSLATION_EVENTS)))


def metrics_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Published metrics messages as typed rows, redelivered copies included."""
    return decode_metric_messages(read_table(spark, folder, METRIC_PAYLOADS))


def ordered_report(spark: SparkSession, folder: str) -> DataFrame:
    """Published metrics in time order of window end, then client name (nulls last)."""
    rows = decode_metric_messages(read_table(spark, folder, METRIC_PAYLOADS)).select(*CLIENT_METRICS_COLUMNS)
    return m.chronological(rows, ("client_name",), split_ties=True)
