"""Late events for each window shape and delay, against an event-by-event computation."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from window_metrics.operators.lateness import dropped_events, latest_before
from window_metrics.plans.lateness import watermark_delay_report

from helpers import DELIVERED, epoch_second, parse_time, payload_event, payload_reason, window_ends

SETTINGS = "setting_id long, window_size long, window_period long, delay_seconds long"


def expected(events: list[tuple], settings: list[tuple]) -> list[tuple]:
    """``events``: (publish time, event second); the watermark is carried from one publish time to the next."""
    published = defaultdict(list)
    for time, second in events:
        published[time].append(second)
    rows = []
    for setting, size, period, delay in settings:
        if size <= 0 or period <= 0:
            continue
        counts, latest = [0, 0, 0], None
        for time in sorted(published):
            for second in published[time]:
                ends = window_ends(second, size, period)
                missed = [end for end in ends if latest is not None and end <= latest - max(delay or 0, 0)]
                counts = [count + more for count, more in zip(counts, (bool(ends), bool(missed), bool(ends) and missed == ends), strict=True)]
            latest = max([*published[time], *([] if latest is None else [latest])])
        rows.append((setting, *counts))
    return sorted(rows)


def at(second: float) -> datetime.datetime:
    return datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=second)


def made_up_events(seed: int, rows: int) -> list[tuple]:
    """Events of three days, many published at the same time, some of them late or in one burst."""
    rng = random.Random(seed)
    start = epoch_second(at(0))
    events = []
    for _ in range(rows):
        published = rng.choice([rng.randrange(3 * 86_400), 86_400 + rng.randrange(3) / 4, 5_000])
        events.append((at(published), start + int(published) - rng.choice([0, 1, 30, 700, 90_000]) + rng.randrange(3)))
    return events


def test_counts_equal_an_event_by_event_run(spark):
    events = made_up_events(1, 600)
    shapes = [(600, 60), (90, 60), (30, 60), (60, 60), (21_600, 60), (0, 60), (60, -1)]
    settings = [(10 * i + j, *shape, delay) for i, shape in enumerate(shapes) for j, delay in enumerate([None, -5, 0, 20, 3_600])]
    got = dropped_events(spark.createDataFrame(events, "publish_time timestamp, event_second long"), spark.createDataFrame(settings, SETTINGS))
    assert sorted(map(tuple, got.collect())) == expected(events, settings)


def test_latest_before_leaves_out_equal_times(spark):
    rows = [(at(1), 5), (at(1), 9), (at(1.5), 7), (at(100_000), 1), (at(100_000.000001), 2), (None, 99)]
    got = latest_before(spark.createDataFrame(rows, "publish_time timestamp, event_second long"))
    assert sorted((row["publish_time"].timestamp(), row["latest"]) for row in got.collect()) == [
        (at(1).timestamp(), None), (at(1.5).timestamp(), 9), (at(100_000).timestamp(), 9), (at(100_000.000001).timestamp(), 9)
    ]


@pytest.mark.parametrize("events,settings", [([], [(1, 60, 60, 0)]), ([(at(0), 0)], [])])
def test_nothing_to_count(spark, events, settings):
    got = dropped_events(spark.createDataFrame(events, "publish_time timestamp, event_second long"), spark.createDataFrame(settings, SETTINGS))
    assert [tuple(row) for row in got.collect()] == [(setting[0], 0, 0, 0) for setting in settings]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_over_event_messages(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    events = []
    for row in pq.read_table(f"{folder}/event_payloads.parquet").to_pylist():
        if payload_reason(row["value"], "client_metrics") is None and (event := payload_event(row["value"]))["event_name"] == DELIVERED:
            events.append((row["publish_time"], epoch_second(parse_time(event["timestamp"]))))
    settings = [(row["setting_id"], row["window_size"], row["window_period"], row["delay_seconds"]) for row in pq.read_table(f"{folder}/window_settings.parquet").to_pylist()]
    rows = expected(events, settings)
    assert sum(late for _, _, late, _ in rows)
    assert sorted(map(tuple, watermark_delay_report(spark, folder).collect())) == rows


def test_running_maximum_takes_no_task_with_all_events(spark):
    events = spark.createDataFrame(made_up_events(2, 50), "publish_time timestamp, event_second long")
    plan = latest_before(events)._jdf.queryExecution().optimizedPlan().toString()
    unpartitioned = [line for line in plan.splitlines() if "Window [" in line and "windowspecdefinition(day" in line]
    assert len(unpartitioned) == 2  # over the days, and over the seconds of a day by their day
