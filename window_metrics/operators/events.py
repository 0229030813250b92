"""Row-level steps on translation events: status filter, event time, speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from window_metrics.functions.numbers import required
from window_metrics.functions.timestamps import epoch_second, parse_event_time
from window_metrics.schema import DELIVERED


def delivered(events: DataFrame, status: str = "event_name") -> DataFrame:
    """Keep events whose status is exactly ``translation_delivered``.

    Case, blanks and spelling matter; a null status is left out.  The filter
    is a plain comparison so Catalyst pushes it into the Parquet scan.
    """
    return events.where(F.col(status) == F.lit(DELIVERED))


def with_event_time(
    events: DataFrame,
    text: str = "timestamp",
    out: str = "event_time",
    *,
    strict: bool = True,
) -> DataFrame:
    """Add the parsed UTC event time.

    With ``strict`` an invalid or missing timestamp makes the query fail, as
    the metrics jobs require; otherwise it becomes null.
    """
    parsed = parse_event_time(F.col(text))
    if strict:
        parsed = required(parsed, f"invalid event time in column '{text}'")
    return events.withColumn(out, parsed)


def _fail_on(problem: Column, value: Column) -> Column:
    return F.when(problem.isNull(), value).otherwise(F.raise_error(problem))


def checked_event_times(events: DataFrame, out: str = "event_time") -> DataFrame:
    """Add ``event_time`` for the moving average; reading it fails the query on an
    invalid timestamp or a missing duration.

    The checks sit in the event time itself, which every window aggregation
    reads, so no column pruning (a count, say) can skip them.
    """
    parsed = parse_event_time(F.col("timestamp"))
    problem = F.when(parsed.isNull(), F.lit("event with an invalid event time")).when(
        F.col("duration").isNull(), F.lit("event without duration")
    )
    return events.withColumn(out, _fail_on(problem, parsed))


def checked_deliveries(events: DataFrame, out: str = "event_time") -> DataFrame:
    """Delivered events with ``event_time``; reading it fails the query on an invalid
    timestamp, a missing word count or a null or zero duration."""
    parsed = parse_event_time(F.col("timestamp"))
    duration = F.col("duration")
    problem = (
        F.when(parsed.isNull(), F.lit("delivered event with an invalid event time"))
        .when(F.col("nr_words").isNull(), F.lit("delivered event without nr_words"))
        .when(duration.isNull() | (duration == F.lit(0)), F.lit("delivered event with a null or zero duration"))
    )
    return delivered(events).withColumn(out, _fail_on(problem, parsed))


def assert_rows(rows: DataFrame, problem: Column) -> DataFrame:
    """Fail the query on the first row whose ``problem`` is not null; return the rows otherwise.

    A filter is never pruned, so the check holds whichever columns are read.
    """
    return rows.where(F.when(problem.isNull(), F.lit(True)).otherwise(F.raise_error(problem)))


def with_event_second(events: DataFrame, time: str = "event_time", out: str = "event_second") -> DataFrame:
    """Add whole epoch seconds of the event time; window edges are whole seconds,
    so the second an event falls in decides its windows."""
    return events.withColumn(out, epoch_second(F.col(time)))
