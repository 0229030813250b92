"""Published metrics: audit against the events, and the table of current figures."""

from __future__ import annotations

import datetime
import json
import random

import pyarrow.parquet as pq
import pytest

from window_metrics.operators.published import FIGURES, metrics_findings
from window_metrics.plans.published import client_metrics_audit, client_metrics_current, follow_metrics, read_current_metrics
from window_metrics.plans.workspace import fresh_folder
from window_metrics.schema import CLIENT_METRICS_COLUMNS, CLIENT_METRICS_SCHEMA, MESSAGE_SCHEMA
from window_metrics.sources.messages import read_message_stream

from helpers import DELIVERED, client_metrics_rows, payload_event, payload_reason

NOON = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)


def newest(messages) -> dict:
    """The metrics that count for each client and date, of (id, time, value) messages."""
    found = {}
    for number, time, value in sorted(messages, key=lambda row: (row[1], row[0])):
        row = json.loads(value)
        found[row.get("client_name"), row.get("date")] = (*(row.get(name) for name in FIGURES), number)
    return found


def table(folder: str, name: str) -> list[tuple]:
    return [(row["message_id"], row["publish_time"], row["value"]) for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]


def current(rows) -> dict:
    found = {(row["client_name"], row["date"]): (*(row[name] for name in FIGURES), row["message_id"]) for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_of_the_tables(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    events = [payload_event(value) for _, _, value in table(folder, "event_payloads") if payload_reason(value, "client_metrics") is None]
    wanted = {(row[0], row[5]): row[1:5] for row in client_metrics_rows([event for event in events if event["event_name"] == DELIVERED])}
    found = {key: row[:-1] for key, row in newest(table(folder, "metric_payloads")).items()}
    expected = set()
    for key in wanted.keys() | found.keys():
        if wanted.get(key) != found.get(key):
            finding = "missing" if key not in found else "unexpected" if key not in wanted else "different"
            pairs = zip(wanted.get(key, [None] * 4), found.get(key, [None] * 4))
            expected.add((*key, finding, *(value for pair in pairs for value in pair)))
    rows = client_metrics_audit(spark, folder).collect()
    assert len(rows) == len(expected)
    assert set(map(tuple, rows)) == expected


def test_findings_with_null_keys_and_figures(spark):
    expected = [(None, 1, 2, 3.0, 4.0, "d"), ("a", 1, 2, 0.0, 4.0, "d"), ("a", 1, 2, 3.0, 4.0, "e"), ("b", 1, 2, 3.0, 4.0, "d")]
    published = [(None, 1, 2, 3.0, None, "d"), ("a", 1, 2, -0.0, 4.0, "d"), ("a ", 1, 2, 3.0, 4.0, "e"), ("b", 1, 2, 3.0, 4.0, None)]
    frames = [spark.createDataFrame(rows, CLIENT_METRICS_SCHEMA) for rows in (expected, published)]
    found = {tuple(row)[:3] for row in metrics_findings(*frames).collect()}
    assert found == {(None, "d", "different"), ("a", "e", "missing"), ("a ", "e", "unexpected"), ("b", "d", "missing"), ("b", None, "unexpected")}
    assert metrics_findings(frames[0], frames[0]).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_current_figures_of_the_metrics_topic(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert current(client_metrics_current(spark, folder).collect()) == newest(table(folder, "metric_payloads"))


def test_order_restarts_and_copies_do_not_matter(spark):
    rng = random.Random(3)
    messages = []
    for number in range(60):  # made-up figures, many of them for the same windows
        row = (rng.choice(["a", "b", None]), rng.choice([None, number]), 5, 1.5, 2.5, rng.choice(["2026-03-01 10:00:00", "2026-03-02 00:00:00", "no date", None]))
        messages.append((number, NOON + datetime.timedelta(minutes=rng.randrange(9)), json.dumps(dict(zip(CLIENT_METRICS_COLUMNS, row))).encode()))
    rng.shuffle(messages)
    folder = fresh_folder(spark, "current-restart")
    for place in range(0, 60, 20):
        batch = messages[place : place + 20] + messages[:5]
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/{place}")
        follow_metrics(read_message_stream(spark, f"{folder}/landing/*"), folder)
        assert current(read_current_metrics(spark, folder).collect()) == newest(messages[: place + 20])
    one_day = read_current_metrics(spark, folder, "day = '2026-03-02'")
    assert {row["date"] for row in one_day.collect()} == {"2026-03-02 00:00:00"}
    assert "PartitionFilters: []" not in one_day._jdf.queryExecution().executedPlan().toString()
