"""Window metrics over translation events.

* ``moving_totals`` / ``moving_average``: every event, whatever its status,
  in one global series per window (the moving mean delivery time).
* ``window_totals`` / ``client_metrics``: delivered events only, per client
  and window: count, words, lowest words per second and mean duration.

Inputs carry the event fields (``timestamp`` text, ``duration``, and for the
client metrics ``event_name``, ``client_name`` and ``nr_words``).  An invalid
event time, or for delivered events a missing word count or a null or zero
duration, fails the query instead of silently skewing a mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.functions.numbers import round_hundredths
from window_metrics.functions.timestamps import window_label
from window_metrics.functions.numbers import translation_speed
from window_metrics.operators.events import checked_deliveries, checked_event_times, with_event_second
from window_metrics.operators.windows import (
    WINDOW_END,
    WindowShape,
    aggregate_windows,
    assign_windows,
    count_rows,
    least,
    total,
)
from window_metrics.schema import CLIENT_METRICS_COLUMNS

def _shape(size: int, period: int) -> WindowShape:
    return WindowShape(int(size), int(period))


def timed_events(events: DataFrame) -> DataFrame:
    """Events with a checked ``event_time`` and its epoch ``event_second``."""
    return with_event_second(checked_event_times(events))


def moving_totals(events: DataFrame, size: int = 600, period: int = 60, *, plan: str = "panes") -> DataFrame:
    """Per window: ``date`` (window end), ``nr_events`` and ``total_duration`` over all events."""
    shape = _shape(size, period)
    prepared = timed_events(events).select("event_second", "duration")
    totals = aggregate_windows(
        prepared,
        [],
        [count_rows("nr_events"), total("total_duration", "duration")],
        shape.size,
        shape.period,
        plan=plan,
    )
    return totals.select(window_label(F.col(WINDOW_END)).alias("date"), "nr_events", "total_duration")


def moving_average(events: DataFrame, size: int = 600, period: int = 60, *, plan: str = "panes") -> DataFrame:
    """Per window: ``date`` and the unrounded mean ``duration`` of every event in it."""
    totals = moving_totals(events, size, period, plan=plan)
    return totals.select(
        "date",
        (F.col("total_duration").cast("double") / F.col("nr_events").cast("double")).alias("average_delivery_time"),
    )


def prepared_deliveries(events: DataFrame) -> DataFrame:
    """Delivered events with checked event second, word count, duration and speed."""
    kept = with_event_second(checked_deliveries(events))
    return kept.select(
        "client_name",
        "event_second",
        "nr_words",
        "duration",
        translation_speed(F.col("nr_words"), F.col("duration")).alias("speed"),
    )


def window_totals(
    events: DataFrame,
    size: int = 600,
    period: int = 60,
    *,
    plan: str = "panes",
    keys: tuple[str, ...] = ("client_name",),
) -> DataFrame:
    """Unrounded per-client totals of delivered events per window.

    Columns: ``client_name, date, nr_events, total_nr_words, total_duration,
    slowest_translation``.  Client names are compared exactly; null is a group.
    """
    shape = _shape(size, period)
    totals = aggregate_windows(
        prepared_deliveries(events),
        list(keys),
        client_measures(),
        shape.size,
        shape.period,
        plan=plan,
    )
    return totals.select(
        *keys,
        window_label(F.col(WINDOW_END)).alias("date"),
        "nr_events",
        "total_nr_words",
        "total_duration",
        "slowest_translation",
    )


def client_measures():
    return [
        count_rows("nr_events"),
        total("total_nr_words", "nr_words"),
        total("total_duration", "duration"),
        least("slowest_translation", "speed"),
    ]


def client_metrics_from_totals(totals: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Round window totals into the published per-client metrics row."""
    return totals.select(
        *extra_keys,
        "client_name",
        "nr_events",
        "total_nr_words",
        round_hundredths(F.col("slowest_translation")).alias("slowest_translation"),
        round_hundredths(F.col("total_duration").cast("double") / F.col("nr_events").cast("double")).alias(
            "average_delivery_time"
        ),
        "date",
    )


def client_metrics(events: DataFrame, size: int = 600, period: int = 60, *, plan: str = "panes") -> DataFrame:
    """Per client and window over delivered events: ``nr_events``, ``total_nr_words``,
    ``slowest_translation`` (least words per second) and ``average_delivery_time``,
    both rounded to hundredths, plus ``date`` (window end)."""
    return client_metrics_from_totals(window_totals(events, size, period, plan=plan)).select(
        *CLIENT_METRICS_COLUMNS
    )


def window_assignment(events: DataFrame, size: int = 600, period: int = 60) -> DataFrame:
    """One row per (event, window holding it): ``translation_id, client_name, event_name, date``."""
    shape = _shape(size, period)
    timed = timed_events(events).select("translation_id", "client_name", "event_name", "event_second")
    fanned = assign_windows(timed, shape.size, shape.period)
    return fanned.select(
        "translation_id", "client_name", "event_name", window_label(F.col(WINDOW_END)).alias("date")
    )


def chronological(metrics: DataFrame, keys: tuple[str, ...] = (), *, split_ties: bool = False) -> DataFrame:
    """Rows ordered by window end, then by ``keys`` ascending with nulls last.

    The label text sorts in time order; strings compare by code point.  The
    sort is a range-partitioned distributed sort, not a collect.  With
    ``split_ties``, rows equal in every key (such as redelivered copies of one
    message) are told apart by a row id, so range partitioning can split even
    a very large group of equal rows across tasks; their relative order is
    otherwise free.
    """
    order = [F.col("date").asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]
    if not split_ties:
        return metrics.orderBy(*order)
    columns = metrics.columns
    with_id = metrics.withColumn("_row_id", F.monotonically_increasing_id())
    return with_id.orderBy(*order, F.col("_row_id")).select(*columns)
