"""Event payloads: decoding, validation and quarantine.

A payload is one JSON object per message (or per line of a JSON Lines file),
as raw bytes or text.  It is inspected once: UTF-8 check, one parse into a
variant, then typed reads of the eight event fields.  From that single pass
come the decoded rows, the strict scan and the reason a payload would stop a
job.

Reasons, in the order they are checked:

``not_utf8``        the bytes are not UTF-8
``not_json_object`` not exactly one JSON object
``bad_timestamp``   timestamp missing, not a string or not a valid event time
``bad_duration``    duration missing, null or not a JSON integer
``bad_nr_words``    delivered events only: nr_words missing, null or not a JSON integer
``zero_duration``   delivered events only: duration is 0

The archive needs the first three to pass, the moving average the first four;
the per-client metrics need the first two for every payload and all six for
delivered events, and ignore the fields of other events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from window_metrics.functions.json_fields import (
    is_absent_or_null,
    is_json_integer,
    is_json_string,
    is_utf8,
    json_integer,
    json_string,
    parse_object,
    payload_text,
)
from window_metrics.functions.timestamps import parse_event_time
from window_metrics.schema import DELIVERED, EVENT_FIELDS, INTEGER_FIELDS, TEXT_FIELDS

MOVING_AVERAGE = "moving_average"
CLIENT_METRICS = "client_metrics"
ARCHIVE = "archive"

_UTF8 = "_payload_utf8"
_OBJ = "_payload_object"


def _as_text(df: DataFrame, value: str) -> Column:
    if isinstance(df.schema[value].dataType, BinaryType):
        return payload_text(F.col(value))
    return F.col(value)


def inspect_payloads(
    payloads: DataFrame, value: str = "value", *, checks: bool = True, keep_value: bool = True
) -> DataFrame:
    """Add the typed event fields, ``event_time`` and validity flags to each payload row.

    Added columns: the eight event fields (null where missing or mistyped),
    ``is_utf8``, ``is_object`` and, with ``checks``, ``event_time``,
    ``timestamp_ok``, ``duration_ok``, ``nr_words_ok``, ``is_delivered`` and
    ``fields_typed`` (every present text field is a string and nr_words, if
    present, an integer).  ``keep_value=False`` drops the payload itself.
    """
    text = _as_text(payloads, value)
    staged = payloads.select(*payloads.columns, is_utf8(text).alias(_UTF8))
    staged = staged.select(*staged.columns, F.when(F.col(_UTF8), parse_object(text, EVENT_FIELDS)).alias(_OBJ))
    obj = F.col(_OBJ)
    fields = [json_string(obj, name).alias(name) for name in TEXT_FIELDS]
    fields += [json_integer(obj, name).alias(name) for name in INTEGER_FIELDS]
    typed_ok = F.lit(True)
    for name in TEXT_FIELDS:
        typed_ok = typed_ok & (is_absent_or_null(obj, name) | is_json_string(obj, name))
    typed_ok = typed_ok & (is_absent_or_null(obj, "nr_words") | is_json_integer(obj, "nr_words"))
    keep = [c for c in payloads.columns if c not in EVENT_FIELDS and (keep_value or c != value)]
    flags = [typed_ok.alias("fields_typed")] if checks else []
    typed = staged.select(*keep, F.col(_UTF8).alias("is_utf8"), obj.isNotNull().alias("is_object"), *fields, *flags)
    if not checks:
        return computed_once(typed)
    flagged = (
        typed.withColumn("event_time", parse_event_time(F.col("timestamp")))
        .withColumn("timestamp_ok", F.col("event_time").isNotNull())
        .withColumn("duration_ok", F.col("duration").isNotNull())
        .withColumn("nr_words_ok", F.col("nr_words").isNotNull())
        .withColumn("is_delivered", F.coalesce(F.col("event_name") == F.lit(DELIVERED), F.lit(False)))
    )
    return computed_once(flagged)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a one-row generator, so later filters are evaluated on its
    output instead of being pushed below it.

    Predicate pushdown would otherwise copy the JSON parse and field reads
    into a Filter under the projection that computes them, doing the most
    expensive work of the scan twice.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def first_failure(job: str | None = None) -> Column:
    """Reason the payload stops ``job`` (``archive``, ``moving_average`` or ``client_metrics``),
    or for ``None`` the first of all checks; null when it passes.

    Expects the columns added by :func:`inspect_payloads`.
    """
    utf8, obj = F.col("is_utf8"), F.col("is_object")
    ts_ok, dur_ok, words_ok = F.col("timestamp_ok"), F.col("duration_ok"), F.col("nr_words_ok")
    delivered = F.col("is_delivered")
    zero = F.col("duration") == F.lit(0)
    reason = F.when(~utf8, F.lit("not_utf8")).when(~obj, F.lit("not_json_object"))
    if job == ARCHIVE:
        return reason.when(~ts_ok, F.lit("bad_timestamp"))
    if job == MOVING_AVERAGE:
        return reason.when(~ts_ok, F.lit("bad_timestamp")).when(~dur_ok, F.lit("bad_duration"))
    if job == CLIENT_METRICS:
        return (
            reason.when(delivered & ~ts_ok, F.lit("bad_timestamp"))
            .when(delivered & ~dur_ok, F.lit("bad_duration"))
            .when(delivered & ~words_ok, F.lit("bad_nr_words"))
            .when(delivered & zero, F.lit("zero_duration"))
        )
    if job is None:
        return (
            reason.when(~ts_ok, F.lit("bad_timestamp"))
            .when(~dur_ok, F.lit("bad_duration"))
            .when(delivered & ~words_ok, F.lit("bad_nr_words"))
            .when(delivered & zero, F.lit("zero_duration"))
        )
    raise ValueError(f"unknown job {job!r}")


def split_for_job(payloads: DataFrame, job: str, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split payloads into (valid event rows, quarantine) for ``job``.

    The valid side carries the event fields, ``event_time`` and the other
    input columns (such as ``message_id``).  For ``client_metrics`` it holds
    only delivered events, as undelivered ones are dropped unchecked.  The
    quarantine side keeps the input columns plus ``reason``.
    """
    inspected = inspect_payloads(payloads, value).withColumn("reason", first_failure(job))
    passthrough = [c for c in payloads.columns if c not in EVENT_FIELDS and c != value]
    valid = inspected.where(F.col("reason").isNull())
    if job == CLIENT_METRICS:
        valid = valid.where(F.col("is_delivered"))
    valid = valid.select(*passthrough, *EVENT_FIELDS, "event_time")
    quarantine = inspected.where(F.col("reason").isNotNull()).select(
        *[c for c in payloads.columns if c not in EVENT_FIELDS], "reason"
    )
    return valid, quarantine


def decode_events(payloads: DataFrame, value: str = "value") -> DataFrame:
    """Typed event rows from payloads that are UTF-8 JSON objects; other payloads give no row.

    Fields of another JSON type than the schema's become null; text is kept
    as is.  Columns besides ``value`` (broker id, publish time) are copied.
    """
    passthrough = [c for c in payloads.columns if c not in EVENT_FIELDS and c != value]
    inspected = inspect_payloads(payloads, value, checks=False, keep_value=False)
    return inspected.where(F.col("is_object")).select(*passthrough, *EVENT_FIELDS)


def strict_scan(lines: DataFrame, value: str = "value") -> DataFrame:
    """Event rows of lines that satisfy the event schema strictly, plus ``event_time``.

    A line is kept when it is UTF-8, one JSON object, has a valid event time,
    an integer duration, an integer or absent nr_words and string or absent
    text fields.  Other lines give no row.
    """
    inspected = inspect_payloads(lines, value, keep_value=False)
    valid = (
        F.col("is_object") & F.col("timestamp_ok") & F.col("duration_ok") & F.col("fields_typed")
    )
    return inspected.where(valid).select(*EVENT_FIELDS, "event_time")


def payload_problems(payloads: DataFrame, value: str = "value") -> DataFrame:
    """One row per distinct ``message_id`` whose payload stops a job.

    Columns: ``message_id, publish_time, reason, fails_moving_average,
    fails_client_metrics``.  Failing payloads are a small share, so the
    de-duplication shuffle runs after the filter, on failing rows only;
    redelivered copies share id and bytes, so any copy stands for all.
    """
    inspected = inspect_payloads(payloads, value, keep_value=False)
    flagged = inspected.select(
        "message_id",
        "publish_time",
        first_failure(None).alias("reason"),
        first_failure(MOVING_AVERAGE).isNotNull().alias("fails_moving_average"),
        first_failure(CLIENT_METRICS).isNotNull().alias("fails_client_metrics"),
    )
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["message_id"])
