"""Which events a stream would drop as late, for each window shape and watermark delay.

A stream's watermark is the latest event time among the messages published so
far, minus the delay.  An event that arrives when the watermark has reached the
end of one of its windows is late for that window.

The running maximum of event times is taken in steps, so that no task sees all
events: over the days, over the seconds of each day, and over the distinct
publish times of each second, of which there are at most a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from window_metrics.operators.windows import end_range

_DAY = 86_400


def latest_before(events: DataFrame, published: str = "publish_time", value: str = "event_second") -> DataFrame:
    """Each distinct ``published`` time with ``latest``, the greatest ``value`` among rows published strictly before it.

    ``latest`` is null for the first time.  Rows without a publish time are left out.
    """
    second = F.unix_seconds(published)
    times = events.where(F.col(published).isNotNull()).groupBy(published).agg(F.max(value).alias("own"))
    times = times.withColumns({"second": second, "day": F.floor(second / _DAY)})

    def before(*groups: str, order: str) -> Column:
        return F.max("own").over(Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    seconds = times.groupBy("day", "second").agg(F.max("own").alias("own"))
    # One row a day, so the last step is small work for one task.
    days = seconds.groupBy("day").agg(F.max("own").alias("own")).select("day", before(order="day").alias("by_day"))
    seconds = seconds.select("day", "second", before("day", order="second").alias("by_second")).join(days, "day")
    found = times.select(published, "second", before("second", order=published).alias("by_time")).join(seconds, "second")
    return found.select(published, F.greatest("by_time", "by_second", "by_day").alias("latest"))


def dropped_events(events: DataFrame, settings: DataFrame) -> DataFrame:
    """For each valid setting: its events, those late for a window, and those late for all of their windows.

    ``events`` has ``publish_time`` and ``event_second``; it is read twice, so it
    should be stored.  ``settings`` has ``setting_id``, ``window_size``,
    ``window_period`` and ``delay_seconds``, all in seconds; a missing or negative
    delay counts as none, and shapes that are not positive give no row.  Returns
    ``setting_id``, ``nr_events`` (events in at least one window),
    ``late_events`` and ``lost_events``.  Events in gaps between windows still
    move the watermark.
    """
    delay = F.greatest(F.coalesce("delay_seconds", F.lit(0)), F.lit(0)).cast("long")
    valid = settings.where("window_size > 0 and window_period > 0").select("setting_id", "window_size", "window_period", delay.alias("delay"))
    # Parameters, one row for each configured shape: written into the plan, never joined to events.
    rules = [F.struct(*(F.lit(value).cast("long").alias(name) for name, value in row.asDict().items())) for row in valid.toLocalIterator()]
    moments = events.join(latest_before(events), "publish_time", "left").groupBy("event_second", "latest").agg(F.count("*").alias("events"))
    tagged = moments.select("*", F.inline(F.array(*rules))) if rules else moments.limit(0).crossJoin(valid.limit(0))
    first, last = end_range(F.col("event_second"), F.col("window_size"), F.col("window_period"))
    watermark = F.col("latest") - F.col("delay")
    counted = tagged.where(first <= last).groupBy("setting_id").agg(
        F.sum("events").alias("nr_events"),
        F.sum(F.when(first <= watermark, F.col("events"))).alias("late_events"),
        F.sum(F.when(last <= watermark, F.col("events"))).alias("lost_events"),
    )
    return valid.select("setting_id").join(counted, "setting_id", "left").fillna(0, ["nr_events", "late_events", "lost_events"])
