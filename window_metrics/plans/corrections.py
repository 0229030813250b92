"""Corrections of per-client windows that daily runs published without their late events.

A run takes the messages of one UTC day of publishing and closes every window
that ends by the latest event time of the runs before it.  Events that come
for a closed window are late; the windows they belong to are computed again
from all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from window_metrics.functions.numbers import translation_speed
from window_metrics.functions.timestamps import epoch_second, window_label
from window_metrics.operators.metrics import client_measures, client_metrics_from_totals
from window_metrics.operators.payloads import CLIENT_METRICS, split_for_job
from window_metrics.operators.windows import WINDOW_END, WindowShape, aggregate_windows, end_range
from window_metrics.plans.workspace import fresh_folder
from window_metrics.schema import CLIENT_METRICS_COLUMNS
from window_metrics.sources.messages import encode_messages
from window_metrics.sources.tables import EVENT_PAYLOADS, read_table

CORRECTION = "client_name string, nr_events long, total_nr_words long, slowest_translation double, average_delivery_time double, date string, late_events long"


def _stored_events(messages: DataFrame) -> DataFrame:
    """Events that the per-client job accepts, with their ``run``, stored so that messages are parsed once."""
    kept, _ = split_for_job(messages.select("publish_time", "value"), CLIENT_METRICS)
    events = kept.select(
        F.floor(epoch_second(F.col("publish_time")) / 86400).alias("run"),
        epoch_second(F.col("event_time")).alias("event_second"),
        "client_name",
        "nr_words",
        "duration",
        translation_speed(F.col("nr_words"), F.col("duration")).alias("speed"),
    )
    stored = fresh_folder(messages.sparkSession, "events-by-run")
    events.write.parquet(stored)
    return messages.sparkSession.read.schema(events.schema).parquet(stored)


def late_windows(events: DataFrame, size: int, period: int) -> DataFrame:
    """``client``, ``end`` and ``late_events`` of every window that a run had closed before more of its events came."""
    # One row per day, so the running maximum over all days is small work for one task.
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    latest = events.groupBy("run").agg(F.max("event_second").alias("latest"))
    closed = latest.select("run", F.max("latest").over(earlier).alias("closed_until"))
    first, last = end_range(F.col("event_second"), size, period)
    late = events.select("run", "client_name", "event_second").join(closed, "run").where((first <= last) & (first <= F.col("closed_until")))
    ends = F.filter(F.sequence(first, last, F.lit(period).cast("long")), lambda end: end <= F.col("closed_until"))
    missed = late.select(F.col("client_name").alias("client"), F.explode(ends).alias("end"))
    return missed.groupBy("client", "end").agg(F.count("*").alias("late_events"))


def corrected_windows(messages: DataFrame, size: int = 600, period: int = 60) -> DataFrame:
    """Full per-client metrics of every window with a late event, and ``late_events``, their number.

    ``messages`` has ``publish_time`` and ``value``; those that the per-client
    job would set aside are left out, and redelivered copies each count.  The
    windows are found first, and only events that fall into them are aggregated.
    """
    events = _stored_events(messages)
    found = late_windows(events, size, period)
    pane = WindowShape(size, period).pane
    covered = F.explode(F.sequence(F.col("end") - size, F.col("end") - pane, F.lit(pane).cast("long")))
    panes = found.select("client", covered.alias("pane")).distinct()
    second = F.col("event_second")
    inside = F.col("client_name").eqNullSafe(F.col("client")) & (second - F.pmod(second, F.lit(pane)) == F.col("pane"))
    totals = aggregate_windows(events.join(panes, inside, "left_semi"), ["client_name"], client_measures(), size, period)
    late = totals.join(found, F.col("client_name").eqNullSafe(F.col("client")) & (F.col(WINDOW_END) == F.col("end")))
    labelled = late.withColumn("date", window_label(F.col(WINDOW_END)))
    return client_metrics_from_totals(labelled, ("late_events",)).select(*CLIENT_METRICS_COLUMNS, "late_events")


def client_metrics_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the corrections of the event message table, one JSON message each, and read them back."""
    published = fresh_folder(spark, "corrections")
    rows = corrected_windows(read_table(spark, folder, EVENT_PAYLOADS))
    encode_messages(rows, rows.columns).write.parquet(published)
    messages = spark.read.schema("value binary").parquet(published)
    return messages.select(F.from_json(F.col("value").cast("string"), CORRECTION, {"mode": "FAILFAST"}).alias("_row")).select("_row.*")
