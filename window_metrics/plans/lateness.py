"""How many events each watermark delay would cost a per-client stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_metrics.functions.timestamps import epoch_second
from window_metrics.operators.lateness import dropped_events
from window_metrics.operators.payloads import CLIENT_METRICS, split_for_job
from window_metrics.plans.workspace import fresh_folder
from window_metrics.sources.tables import EVENT_PAYLOADS, WINDOW_SETTINGS, read_table


def dropped_messages(messages: DataFrame, settings: DataFrame) -> DataFrame:
    """``dropped_events`` over the delivered events of messages that the per-client job accepts; redelivered copies each count.

    The two times of every such event are stored first, so that messages are parsed once.
    """
    kept, _ = split_for_job(messages.select("publish_time", "value"), CLIENT_METRICS)
    stored = fresh_folder(messages.sparkSession, "event-times")
    times = kept.select("publish_time", epoch_second(F.col("event_time")).alias("event_second"))
    times.write.parquet(stored)
    return dropped_events(messages.sparkSession.read.schema(times.schema).parquet(stored), settings)


def watermark_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late and lost events of the event message table for every setting, to choose a delay."""
    return dropped_messages(read_table(spark, folder, EVENT_PAYLOADS), read_table(spark, folder, WINDOW_SETTINGS))
