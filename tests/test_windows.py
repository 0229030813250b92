"""Window membership, golden metrics, failure rules and plan properties."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from window_metrics.functions.timestamps import parse_event_time, window_label
from window_metrics.operators import metrics as m
from window_metrics.operators.windows import WindowShape, window_ends

from helpers import client_metrics_rows, events_frame, moving_average_rows

# Three delivered translations of two clients, a few minutes apart (made up for the test).
SAMPLE = [
    ("2024-05-03 09:00:30.250000", "atlas", "translation_delivered", 40, 16),
    ("2024-05-03 09:03:10.750000", "atlas", "translation_delivered", 90, 60),
    ("2024-05-03 09:12:05.500000", "lumen", "translation_delivered", 75, 20),
]


def _minutes(first: str, last: str) -> list[str]:
    h1, m1 = map(int, first.split(":"))
    h2, m2 = map(int, last.split(":"))
    return [f"2024-05-03 {t // 60:02d}:{t % 60:02d}:00" for t in range(h1 * 60 + m1, h2 * 60 + m2 + 1)]


def test_golden_moving_average(spark):
    got = {r.date: r.average_delivery_time for r in m.moving_average(events_frame(spark, SAMPLE)).collect()}
    expected = {}
    for first, last, value in [
        ("09:01", "09:03", 16.0),
        ("09:04", "09:10", 38.0),
        ("09:11", "09:12", 60.0),
        ("09:13", "09:13", 40.0),
        ("09:14", "09:22", 20.0),
    ]:
        expected.update({d: value for d in _minutes(first, last)})
    assert len(got) == 22
    assert got == expected


def test_golden_client_metrics(spark):
    got = Counter(tuple(r) for r in m.client_metrics(events_frame(spark, SAMPLE)).collect())
    expected = Counter()
    for client, first, last, n, words, slowest, avg in [
        ("atlas", "09:01", "09:03", 1, 40, 2.5, 16.0),
        ("atlas", "09:04", "09:10", 2, 130, 1.5, 38.0),
        ("atlas", "09:11", "09:13", 1, 90, 1.5, 60.0),
        ("lumen", "09:13", "09:22", 1, 75, 3.75, 20.0),
    ]:
        for d in _minutes(first, last):
            expected[(client, n, words, slowest, avg, d)] += 1
    assert sum(got.values()) == 23
    assert got == expected


@pytest.mark.parametrize(
    "text,size,period,labels",
    [
        ("2026-03-02 18:10:00.0", 600, 60, [f"2026-03-02 18:{m:02d}:00" for m in range(11, 21)]),
        ("2026-03-02 18:09:59.999999", 600, 60, [f"2026-03-02 18:{m:02d}:00" for m in range(10, 20)]),
        ("2026-03-02 18:10:10.0", 90, 60, ["2026-03-02 18:10:30", "2026-03-02 18:11:30"]),
        ("2026-03-02 18:10:40.0", 90, 60, ["2026-03-02 18:11:30"]),
        ("2026-03-02 18:10:10.0", 30, 60, ["2026-03-02 18:10:30"]),
        ("2026-03-02 18:10:30.0", 30, 60, []),
        ("2026-03-02 18:10:00.0", 600, 600, ["2026-03-02 18:20:00"]),
        ("1969-12-31 23:59:30.0", 120, 60, ["1970-01-01 00:00:00", "1970-01-01 00:01:00"]),
    ],
)
def test_window_membership(spark, text, size, period, labels):
    df = spark.createDataFrame([(text,)], "ts string")
    ends = df.select(
        F.transform(window_ends(F.unix_seconds(parse_event_time(F.col("ts"))), size, period), window_label).alias("l")
    ).first()[0]
    assert (ends or []) == labels


@pytest.mark.parametrize("size,period", [(600, 60), (600, 600), (90, 60), (30, 60), (3600, 600), (21600, 60), (7, 3)])
def test_client_metrics_match_row_by_row_python(spark, size, period):
    rows = _mixed_rows()
    df = events_frame(spark, rows)
    got = Counter(tuple(r) for r in m.client_metrics(df, size, period).collect())
    dicts = [dict(zip(["timestamp", "client_name", "event_name", "nr_words", "duration"], r)) for r in rows]
    assert got == client_metrics_rows(dicts, size, period)
    got_avg = Counter((r.date, r.average_delivery_time) for r in m.moving_average(df, size, period).collect())
    assert got_avg == moving_average_rows(dicts, size, period)


def _mixed_rows():
    # Made-up events: repeats, a null client, names differing only in case or
    # blanks, other statuses (with zero duration), unpadded timestamps.
    base = [
        ("2026-03-02 00:00:00.0", "acme", "translation_delivered", 10, 5),
        ("2026-03-02 00:00:00.0", "acme", "translation_delivered", 10, 5),
        ("2026-3-2 0:4:59.999999", "acme", "translation_delivered", 7, 3),
        ("2026-03-02 00:05:00.000001", "Acme", "translation_delivered", 1, 8),
        ("2026-03-02 00:06:30.5", " acme", "translation_delivered", 200, 60),
        ("2026-03-02 00:07:00.0", None, "translation_delivered", 3, 40),
        ("2026-03-02 00:07:01.0", None, "translation_delivered", 12, 7),
        ("2026-03-02 00:08:00.0", "acme", "translation_failed", None, 0),
        ("2026-03-02 00:09:00.0", "acme", "Translation_Delivered", 9, 9),
        ("2026-03-02 00:09:30.0", "acme", "delivered", 9, 9),
        ("2026-03-02 01:00:00.0", "zeta", "translation_delivered", 20000, 7200),
        ("2026-03-02 00:30:00.25", "zeta", "translation_canceled", 4, 0),
        ("2026-03-01 23:59:59.999999", "zeta", "translation_delivered", 1, 3),
    ]
    return base


def test_direct_and_pane_plans_agree(spark):
    df = events_frame(spark, _mixed_rows())
    for size, period in [(600, 60), (90, 60), (30, 60), (600, 600), (21600, 60), (7200, 60), (4020, 60)]:
        panes = Counter(tuple(r) for r in m.window_totals(df, size, period, plan="panes").collect())
        direct = Counter(tuple(r) for r in m.window_totals(df, size, period, plan="direct").collect())
        assert panes == direct


def test_counts_sum_to_events_times_windows(spark):
    df = events_frame(spark, _mixed_rows())
    total = m.moving_totals(df, 600, 60).agg(F.sum("nr_events")).first()[0]
    assert total == len(_mixed_rows()) * 10


def test_result_does_not_depend_on_order_or_partitioning(spark):
    df = events_frame(spark, _mixed_rows())
    a = Counter(tuple(r) for r in m.client_metrics(df).collect())
    b = Counter(tuple(r) for r in m.client_metrics(df.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


@pytest.mark.parametrize(
    "row",
    [
        ("2026-03-02 10:00:00", "a", "translation_delivered", 1, 1),
        ("2026-03-02 10:00:00.0", "a", "translation_delivered", None, 1),
        ("2026-03-02 10:00:00.0", "a", "translation_delivered", 1, 0),
        ("2026-03-02 10:00:00.0", "a", "translation_delivered", 1, None),
        ("2026-03-02 10:00:45.0", "a", "translation_delivered", None, 1),
    ],
)
def test_invalid_delivered_row_fails_client_metrics(spark, row):
    df = events_frame(spark, [("2026-03-02 10:00:00.0", "a", "translation_delivered", 5, 5), row])
    with pytest.raises(PySparkException):
        m.client_metrics(df, 30, 60).collect()


def test_undelivered_rows_are_not_checked_by_client_metrics(spark):
    # A failed event with a malformed timestamp and no duration is ignored.
    df = events_frame(
        spark,
        [
            ("2026-03-02 10:00:00.0", "a", "translation_delivered", 5, 5),
            ("not a time", "a", "translation_failed", None, None),
            ("2026-03-02 10:00:01.0", "a", "translation_canceled", None, 0),
        ],
    )
    assert m.client_metrics(df).count() == 10


def test_moving_average_counts_every_status_and_zero_durations(spark):
    df = events_frame(
        spark,
        [
            ("2026-03-02 10:00:00.0", "a", "translation_delivered", 5, 6),
            ("2026-03-02 10:00:01.0", "b", "translation_failed", None, 0),
        ],
    )
    assert {r.average_delivery_time for r in m.moving_average(df).collect()} == {3.0}


def test_moving_average_fails_on_invalid_time(spark):
    df = events_frame(spark, [("2026-02-30 10:00:00.0", "a", "translation_failed", None, 1)])
    with pytest.raises(PySparkException):
        m.moving_average(df).collect()


def test_window_shape_rejects_non_positive_values():
    for size, period in [(0, 60), (600, 0), (300, -60), (-1, -1)]:
        with pytest.raises(ValueError):
            WindowShape(size, period)


def test_chronological_orders_by_date_then_client_nulls_last(spark):
    df = spark.createDataFrame(
        [("b", "2026-03-02 00:01:00"), (None, "2026-03-02 00:01:00"), ("a", "2026-03-02 00:01:00"), ("Z", "2026-03-02 00:00:00")],
        "client_name string, date string",
    )
    got = [tuple(r) for r in m.chronological(df, ("client_name",)).collect()]
    assert got == [
        ("Z", "2026-03-02 00:00:00"),
        ("a", "2026-03-02 00:01:00"),
        ("b", "2026-03-02 00:01:00"),
        (None, "2026-03-02 00:01:00"),
    ]


def test_checks_hold_when_only_rows_are_counted(spark, data_dir):
    from window_metrics.plans import batch

    df = events_frame(
        spark,
        [("2026-03-02 10:00:00.0", "a", "translation_delivered", 5, 5), ("2026-03-02 10:00:00.0", "a", "translation_delivered", None, 5)],
    )
    for query in (lambda: m.client_metrics(df), lambda: m.window_totals(df, 30, 60), lambda: m.client_metrics(df, 21600, 60)):
        with pytest.raises(PySparkException):
            query().count()
    bad_time = events_frame(spark, [("2026-03-02 10:00:00", "a", "translation_failed", None, 0)])
    with pytest.raises(PySparkException):
        m.moving_average(bad_time).count()
    with pytest.raises(PySparkException):
        batch.translation_speed(spark, f"{data_dir}/odd").count()


def test_chronological_splits_large_groups_of_equal_rows(spark):
    # One made-up row repeated many times next to a few others.
    rows = [("a", "2026-03-02 00:01:00")] * 3000 + [("b", "2026-03-02 00:00:00"), (None, "2026-03-02 00:02:00")]
    df = spark.createDataFrame(rows, "client_name string, date string").repartition(4)
    ordered = m.chronological(df, ("client_name",), split_ties=True)
    assert ordered.columns == ["client_name", "date"]
    got = [tuple(r) for r in ordered.collect()]
    assert got == [("b", "2026-03-02 00:00:00")] + [("a", "2026-03-02 00:01:00")] * 3000 + [(None, "2026-03-02 00:02:00")]
    # Small outputs are merged into one partition by adaptive execution; turn
    # that off to see how the range partitioning splits the equal rows.
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = m.chronological(df, ("client_name",), split_ties=True).rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert max(sizes) < 3000


def test_results_and_failures_do_not_depend_on_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    df = events_frame(spark, _mixed_rows())
    expected = Counter(tuple(r) for r in m.client_metrics(df).collect())
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert Counter(tuple(r) for r in m.client_metrics(events_frame(spark, _mixed_rows())).collect()) == expected
        bad = events_frame(spark, [("2026-02-30 10:00:00.0", "a", "translation_delivered", 1, 1)])
        with pytest.raises(PySparkException):
            m.client_metrics(bad).collect()
        zero = events_frame(spark, [("2026-03-02 10:00:00.0", "a", "translation_delivered", 1, 0)])
        with pytest.raises(PySparkException):
            m.client_metrics(zero).count()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
