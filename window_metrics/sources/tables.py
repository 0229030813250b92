"""Named tables stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSLATION_EVENTS = "translation_events"
EVENT_PAYLOADS = "event_payloads"
METRIC_PAYLOADS = "metric_payloads"
WINDOW_SETTINGS = "window_settings"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path of table ``name`` for a file stream source.

    Stream sources take folders or globs, not single files; this glob matches
    exactly ``<name>.parquet``, whether it is one file or a folder of parts.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; columns are pruned and filters pushed at scan time."""
    return spark.read.parquet(table_path(folder, name))
