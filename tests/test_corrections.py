"""Corrections of published windows against a row-by-row computation."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from window_metrics.plans.corrections import client_metrics_corrections, corrected_windows

from helpers import DELIVERED, client_metrics_rows, epoch_second, label, parse_time, payload_event, payload_reason, window_ends


def test_corrections_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    runs = defaultdict(list)
    for row in pq.read_table(f"{folder}/event_payloads.parquet").to_pylist():
        if payload_reason(row["value"], "client_metrics") is None:
            event = payload_event(row["value"])
            if event["event_name"] == DELIVERED:
                runs[row["publish_time"].replace(tzinfo=datetime.timezone.utc).date()].append(event)
    late: Counter = Counter()
    closed = None
    for _, events in sorted(runs.items()):
        seconds = [epoch_second(parse_time(event["timestamp"])) for event in events]
        for event, second in zip(events, seconds):
            late.update((event["client_name"], label(end)) for end in window_ends(second, 600, 60) if closed is not None and end <= closed)
        closed = max([*seconds, *([] if closed is None else [closed])])
    full = client_metrics_rows([event for events in runs.values() for event in events])
    expected = Counter((*row, late[row[0], row[5]]) for row in full if late[row[0], row[5]])
    assert expected
    assert Counter(tuple(row) for row in client_metrics_corrections(spark, folder).collect()) == expected


@pytest.mark.parametrize("size,period", [(90, 60), (30, 60), (600, 600)])
def test_other_shapes_and_null_clients(spark, size, period):
    # Made-up messages of three days; every fifth event is up to two days late.
    start = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    rng, runs, rows = random.Random(size), defaultdict(list), []
    for number in range(400):
        published = start + datetime.timedelta(seconds=rng.randrange(3 * 86_400))
        time = published - datetime.timedelta(seconds=rng.randrange(2 * 86_400) if number % 5 == 0 else 1)
        event = {"timestamp": time.strftime("%Y-%m-%d %H:%M:%S.0"), "client_name": rng.choice(["a", None]), "event_name": DELIVERED, "nr_words": 9, "duration": 1 + number % 7}
        runs[published.date()].append(event)
        rows.append((published, json.dumps(event).encode()))
    late, closed = Counter(), None
    for _, events in sorted(runs.items()):
        for event in events:
            ends = window_ends(epoch_second(parse_time(event["timestamp"])), size, period)
            late.update((event["client_name"], label(end)) for end in ends if closed is not None and end <= closed)
        closed = max([epoch_second(parse_time(event["timestamp"])) for event in events] + ([] if closed is None else [closed]))
    full = client_metrics_rows([event for events in runs.values() for event in events], size, period)
    expected = Counter((*row, late[row[0], row[5]]) for row in full if late[row[0], row[5]])
    got = corrected_windows(spark.createDataFrame(rows, "publish_time timestamp, value binary"), size, period)
    assert expected
    assert Counter(map(tuple, got.collect())) == expected


def test_only_events_of_late_windows_are_aggregated(spark, data_dir):
    plan = corrected_windows(spark.read.parquet(f"{data_dir}/sf0.001/event_payloads.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan
