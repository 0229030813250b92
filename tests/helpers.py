"""Small builders and plain-Python computations of the expected results, used by the tests."""

from __future__ import annotations

import datetime
import json
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession

from window_metrics.schema import EVENT_SCHEMA

EVENT_TIME = re.compile(r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}")
DELIVERED = "translation_delivered"


def events_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Event rows given as (timestamp, client_name, event_name, nr_words, duration)."""
    full = [(ts, f"id-{i}", "en", "fr", client, status, words, duration) for i, (ts, client, status, words, duration) in enumerate(rows)]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def parse_time(text):
    """The instant of a valid event-time text, else None."""
    if not isinstance(text, str) or not EVENT_TIME.fullmatch(text):
        return None
    try:
        parsed = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None
    return parsed.replace(tzinfo=datetime.timezone.utc)


def epoch_second(instant: datetime.datetime) -> int:
    return math.floor(instant.timestamp())


def window_ends(second: int, size: int, period: int) -> list[int]:
    """End seconds of all windows [b, b+size), b a multiple of period, holding `second`, by enumeration."""
    ends = []
    start = (second // period) * period
    while start > second - size:
        if start <= second < start + size:
            ends.append(start + size)
        start -= period
    return sorted(ends)


def label(second: int) -> str:
    return datetime.datetime.fromtimestamp(second, datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def client_metrics_rows(events, size=600, period=60, *, keep_window=lambda end, row: True):
    """Per-client metrics of delivered event dicts, computed row by row in Python."""
    groups = defaultdict(list)
    for row in events:
        if row["event_name"] != DELIVERED:
            continue
        second = epoch_second(parse_time(row["timestamp"]))
        for end in window_ends(second, size, period):
            if keep_window(end, row):
                groups[(row["client_name"], end)].append(row)
    out = Counter()
    for (client, end), rows in groups.items():
        durations = [r["duration"] for r in rows]
        words = [r["nr_words"] for r in rows]
        out[
            (
                client,
                len(rows),
                sum(words),
                round(min(w / d for w, d in zip(words, durations)), 2),
                round(sum(durations) / len(rows), 2),
                label(end),
            )
        ] += 1
    return out


def moving_average_rows(events, size=600, period=60, *, keep_window=lambda end, row: True):
    """Moving average of event dicts (any status), computed row by row in Python."""
    groups = defaultdict(list)
    for row in events:
        second = epoch_second(parse_time(row["timestamp"]))
        for end in window_ends(second, size, period):
            if keep_window(end, row):
                groups[end].append(row["duration"])
    return Counter({(label(end), sum(d) / len(d)): 1 for end, d in groups.items()})


def is_int(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def payload_reason(value: bytes, job: str | None):
    """Reason a payload stops `job` ('moving_average', 'client_metrics' or None for all checks)."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json_object"
    if not isinstance(obj, dict):
        return "not_json_object"
    delivered = obj.get("event_name") == DELIVERED
    checks = [
        ("bad_timestamp", parse_time(obj.get("timestamp")) is None, job != "client_metrics" or delivered),
        ("bad_duration", not is_int(obj.get("duration")), job != "client_metrics" or delivered),
        ("bad_nr_words", not is_int(obj.get("nr_words")), job != "moving_average" and delivered),
        ("zero_duration", obj.get("duration") == 0, job != "moving_average" and delivered),
    ]
    for reason, failed, applies in checks:
        if applies and failed:
            return reason
    return None


def payload_event(value: bytes):
    """The event dict of a payload that is a UTF-8 JSON object, with mistyped fields as None."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in ("timestamp", "translation_id", "source_language", "target_language", "client_name", "event_name"):
        out[name] = obj.get(name) if isinstance(obj.get(name), str) else None
    for name in ("nr_words", "duration"):
        out[name] = obj.get(name) if is_int(obj.get(name)) else None
    return out
