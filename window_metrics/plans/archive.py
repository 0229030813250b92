"""The event topic kept as JSON Lines by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from window_metrics.plans.workspace import fresh_folder
from window_metrics.sources.messages import read_message_stream
from window_metrics.sources.tables import EVENT_PAYLOADS, stream_path
from window_metrics.streaming.archive import read_archive, run_archive


def event_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the event message stream and read the archive back."""
    archive = fresh_folder(spark, "event-archive")
    run_archive(read_message_stream(spark, stream_path(folder, EVENT_PAYLOADS)), archive)
    return read_archive(spark, archive)
