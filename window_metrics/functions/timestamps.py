"""Event-time parsing and window labels, independent of the session time zone.

Event times arrive as text such as ``2026-03-02 00:17:31.5`` or
``2026-3-2 1:2:53.614005``: UTC, zero padding optional, one to six fraction
digits.  Window labels are the window end as ``yyyy-MM-dd HH:mm:ss`` in UTC.
Both are built so that the caller's ``spark.sql.session.timeZone`` and ANSI
setting do not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of the event-time text: year-month-day hour:minute:second.fraction,
# four-digit year, other fields one or two digits, one to six fraction digits.
EVENT_TIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}$"

# Parse pattern for text that matches EVENT_TIME_SHAPE once a literal "Z" (UTC)
# is appended; single letters accept both padded and unpadded fields.
EVENT_TIME_PATTERN = "yyyy-M-d H:m:s.SSSSSSX"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_event_time(text: Column) -> Column:
    """The UTC instant written in ``text``, or null when it is not a valid event time.

    Impossible dates (February 30th), hour 24, minute or second 60 and other
    layouts (a ``T`` separator, no fraction, seven fraction digits) give null.
    """
    return F.when(
        text.rlike(EVENT_TIME_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_PATTERN)),
    )


def is_valid_event_time(text: Column) -> Column:
    """True when ``text`` is a valid event time; false for null or malformed text."""
    return F.coalesce(parse_event_time(text).isNotNull(), F.lit(False))


def epoch_second(ts: Column) -> Column:
    """Whole seconds since the Unix epoch, rounded down (also before 1970)."""
    return F.unix_seconds(ts)


def window_label(end_second: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, in UTC, of an epoch-second count.

    Computed on ``TIMESTAMP_NTZ`` so that no session time zone is applied.
    """
    return F.timestamp_add("SECOND", end_second, _epoch_ntz()).cast("string")
