"""Event-time parsing, window labels and metric rounding."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from window_metrics.functions.numbers import round_hundredths
from window_metrics.functions.timestamps import epoch_second, parse_event_time, window_label

from helpers import parse_time

TIME_CASES = [
    ("2024-05-03 07:21:46.318207", True),
    ("2024-05-03 07:21:46.5", True),
    ("2018-1-5 3:4:5.1", True),
    ("2026-3-2 1:2:53.614005", True),
    ("2024-03-10 02:30:00.5", True),
    ("1969-12-31 23:59:30.0", True),
    ("2024-05-03 07:21:46", False),
    ("2024-05-03 07:21:46.1234567", False),
    ("2024-05-03T07:21:46.5", False),
    ("2018-02-30 00:00:00.0", False),
    ("2026-03-02 24:00:00.0", False),
    ("2026-03-02 10:60:00.0", False),
    ("2026-03-02 10:00:60.0", False),
    ("2026-03-02 10:00:00,5", False),
    ("2026-003-02 10:00:00.5", False),
    ("12026-03-02 10:00:00.0", False),
    (" 2026-03-02 10:00:00.5", False),
    ("2026-03-02 10:00:00.5 ", False),
    ("", False),
    (None, False),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_event_time_matches_strptime_in_any_session_zone(spark, session_time_zone, zone):
    session_time_zone(zone)
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "ts string")
    got = {r.ts: r.us for r in df.select("ts", F.unix_micros(parse_event_time(F.col("ts"))).alias("us")).collect()}
    for text, valid in TIME_CASES:
        expected = parse_time(text)
        assert (expected is not None) == valid
        if valid:
            delta = expected - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
            assert got[text] == delta // datetime.timedelta(microseconds=1), text
        else:
            assert got[text] is None, text


def test_fraction_digits_are_a_decimal_fraction(spark):
    df = spark.createDataFrame([("2026-03-02 00:17:31.5",), ("2026-03-02 00:17:31.000005",)], "ts string")
    micros = [r[0] % 1_000_000 for r in df.select(F.unix_micros(parse_event_time(F.col("ts")))).collect()]
    assert micros == [500_000, 5]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_window_label_is_utc_text(spark, session_time_zone, zone):
    session_time_zone(zone)
    seconds = [0, -60, 1710037860, 1730613600, 1545847980]
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    got = [r[0] for r in df.select(window_label(F.col("s"))).collect()]
    expected = [
        datetime.datetime.fromtimestamp(s, datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") for s in seconds
    ]
    assert got == expected


def test_epoch_second_rounds_down_before_1970(spark):
    df = spark.createDataFrame([("1969-12-31 23:59:59.5",), ("1970-01-01 00:00:00.5",)], "ts string")
    got = [r[0] for r in df.select(epoch_second(parse_event_time(F.col("ts")))).collect()]
    assert got == [-1, 0]


def test_rounding_matches_python_round_on_word_and_duration_ratios(spark):
    # Every ratio a/b with small a and b, plus random larger ones: Python's
    # round(x, 2) works on the exact binary value with ties to even.
    pairs = [(a, b) for a in range(0, 401) for b in range(1, 81)]
    rng = random.Random(7)
    pairs += [(rng.randint(1, 20000), rng.randint(1, 7200)) for _ in range(20000)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", round_hundredths(F.col("a") / F.col("b")).alias("r")).collect()
    bad = [(r.a, r.b, r.r) for r in got if r.r != round(r.a / r.b, 2)]
    assert bad == []


def test_rounding_ties_go_to_even_on_exact_values(spark):
    df = spark.createDataFrame([(1.0 / 8,), (1.0 / 40,), (3.0 / 40,), (107.0 / 40,), (2.675,), (0.005,)], "x double")
    got = [r[0] for r in df.select(round_hundredths(F.col("x"))).collect()]
    assert got == [0.12, 0.03, 0.07, 2.67, 2.67, 0.01]
