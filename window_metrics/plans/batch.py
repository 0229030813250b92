"""Batch queries over the translation event table.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.  Window shapes default to the deployed
10-minute windows every minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from window_metrics.functions.numbers import translation_speed as speed_of
from window_metrics.functions.timestamps import parse_event_time
from window_metrics.operators import metrics as m
from window_metrics.operators.events import assert_rows, delivered
from window_metrics.sources.tables import TRANSLATION_EVENTS, read_table


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRANSLATION_EVENTS)


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's timestamp text and its parsed UTC instant; an invalid one fails the query."""
    rows = events(spark, folder).select("translation_id", "timestamp")
    parsed = parse_event_time(F.col("timestamp"))
    checked = assert_rows(rows, F.when(parsed.isNull(), F.lit("invalid event time")))
    return checked.select("translation_id", "timestamp", parsed.alias("event_time"))


def delivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered events, unchanged, repeats kept."""
    return delivered(events(spark, folder))


def translation_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Words per second of each delivered translation, unrounded."""
    kept = delivered(events(spark, folder)).select("translation_id", "client_name", "nr_words", "duration")
    speed = speed_of(F.col("nr_words"), F.col("duration"))
    checked = assert_rows(kept, F.when(speed.isNull(), F.lit("delivered event needs nr_words and a nonzero duration")))
    return checked.select("translation_id", "client_name", "nr_words", "duration", speed.alias("speed"))


def window_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every (event, 10-minute window) pair, windows sliding by one minute."""
    return m.window_assignment(events(spark, folder))


def moving_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Event count and total duration per 10-minute window, every minute."""
    return m.moving_totals(events(spark, folder))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean duration of all events per 10-minute window, every minute."""
    return m.moving_average(events(spark, folder))


def moving_average_report(spark: SparkSession, folder: str) -> DataFrame:
    """The moving average in time order of window end."""
    return m.chronological(moving_average(spark, folder))


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded per-client totals of delivered events per 10-minute window."""
    return m.window_totals(events(spark, folder))


def client_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client delivery metrics per 10-minute window, every minute."""
    return m.client_metrics(events(spark, folder))


def client_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client metrics in time order of window end, then client name."""
    return m.chronological(client_metrics(spark, folder), ("client_name",))


def tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client metrics over fixed, non-overlapping 10-minute windows."""
    return m.client_metrics(events(spark, folder), 600, 600)


def uneven_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client metrics over 90-second windows starting every minute."""
    return m.client_metrics(events(spark, folder), 90, 60)


def gapped_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client metrics over 30-second windows starting every minute (gaps between windows)."""
    return m.client_metrics(events(spark, folder), 30, 60)


def wide_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client metrics over 6-hour windows starting every minute (360 windows per event)."""
    return m.client_metrics(events(spark, folder), 21600, 60)


def direct_plan_client_metrics(spark: SparkSession, folder: str, size: int = 600, period: int = 60) -> DataFrame:
    """Client metrics through the one-shuffle direct plan (a cross-check of the pane plan)."""
    return m.client_metrics(events(spark, folder), size, period, plan="direct")

