"""Per-client metrics published to a topic, and the subscriber that lands them as a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_metrics.operators.payloads import CLIENT_METRICS
from window_metrics.plans.workspace import fresh_folder
from window_metrics.schema import CLIENT_METRICS_COLUMNS
from window_metrics.sources.messages import decode_metric_messages, read_message_stream
from window_metrics.sources.tables import EVENT_PAYLOADS, stream_path
from window_metrics.sources.topics import Topic, folder_topic
from window_metrics.streaming.jobs import DRAIN, await_all, run_message_job, start_rows_job

LANDED = (
    "value BINARY, client_name STRING, nr_events BIGINT, total_nr_words BIGINT, "
    "slowest_translation DOUBLE, average_delivery_time DOUBLE, date STRING"
)


def publish_client_metrics(messages: DataFrame, topic: Topic, folder: str, **options) -> list:
    """Publish the metrics of an event message stream to ``topic``; progress, state and quarantine stay under ``folder``.

    ``options`` are those of the streaming job, such as ``size``, ``period``, ``delay_seconds`` and ``trigger``.
    """
    return run_message_job(messages, CLIENT_METRICS, folder, sink_format=topic.format, sink_options=topic.sink, **options)


def land_client_metrics(spark: SparkSession, topic: Topic, folder: str, trigger: Mapping[str, object] = DRAIN) -> DataFrame:
    """Subscribe to ``topic`` and land each message under ``folder`` with the columns that it holds; returns the table.

    Calling it again with the same folder adds only messages published since.
    """
    value = F.col("value")
    rows = decode_metric_messages(topic.messages(spark).select(value, value.alias("_payload")), "_payload")
    query = start_rows_job(rows.select("value", *CLIENT_METRICS_COLUMNS), f"{folder}/table", f"{folder}/checkpoint", trigger=trigger)
    if dict(trigger) == DRAIN:
        await_all([query])
    return spark.read.schema(LANDED).parquet(f"{folder}/table")


def client_metrics_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain over the event message table: metrics stream, topic, subscriber, table."""
    run = fresh_folder(spark, "client-metrics-topic")
    topic = folder_topic(f"{run}/topic")
    publish_client_metrics(read_message_stream(spark, stream_path(folder, EVENT_PAYLOADS)), topic, f"{run}/publisher")
    return land_client_metrics(spark, topic, f"{run}/subscriber")
