"""The event archive and the metrics topic: contents, late copies, restarts and repeated batches."""

from __future__ import annotations

import datetime
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from window_metrics.plans.archive import event_archive_stream
from window_metrics.plans.jobs import run_client_metrics_job
from window_metrics.plans.topics import client_metrics_topic, land_client_metrics, publish_client_metrics
from window_metrics.plans.workspace import fresh_folder
from window_metrics.schema import MESSAGE_SCHEMA
from window_metrics.sources.files import read_client_metrics
from window_metrics.sources.messages import read_message_stream
from window_metrics.sources.topics import folder_topic, kafka_topic
from window_metrics.streaming.archive import read_archive, run_archive

from helpers import client_metrics_rows, parse_time, payload_event, payload_reason

NOON = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)


def archived(rows) -> Counter:
    """Event day and line of (id, time, value) rows, each id once."""
    found = {}
    for number, _, value in rows:
        event = payload_event(value)
        if event and parse_time(event["timestamp"]):
            found[number] = (parse_time(event["timestamp"]).date(), value.decode().replace("\r", " ").replace("\n", " "))
    return Counter(found.values())


def message(number: int, time: str, client: str = "a", duration: int = 10) -> tuple:
    """A made-up event message with spacing and line breaks that must survive."""
    event = {"timestamp": time, "client_name": client, "event_name": "translation_delivered", "nr_words": 20, "duration": duration}
    return number, NOON, ("\r\n " + json.dumps(event, indent=1) + " ").encode()


def land(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/{name}")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archive_of_the_event_messages(spark, data_dir, session_time_zone, tables):
    session_time_zone("America/New_York")
    rows = [(row["message_id"], None, row["value"]) for row in pq.read_table(f"{data_dir}/{tables}/event_payloads.parquet").to_pylist()]
    assert Counter(map(tuple, event_archive_stream(spark, f"{data_dir}/{tables}").collect())) == archived(rows)


def test_late_copies_restarts_and_repeated_batches(spark):
    folder = fresh_folder(spark, "archive-script")
    steps = [
        [message(1, "2026-03-02 23:59:59.9"), message(2, "2026-03-03 0:0:0.0"), (3, NOON, b"[1]")],
        [message(1, "2026-03-02 23:59:59.9"), message(4, "2026-03-02 10:00:00.0"), message(5, "2026-03-02 10:00:00.0")],
        [message(2, "2026-03-03 0:0:0.0"), message(6, "2026-03-04 10:00:00.0"), (7, NOON, b'{"timestamp":"now"}')],
    ]
    seen = []
    for place, rows in enumerate(steps):
        land(spark, folder, f"step-{place}", rows)
        seen += rows
        run_archive(read_message_stream(spark, f"{folder}/landing/*"), folder)
        assert Counter(map(tuple, read_archive(spark, folder).collect())) == archived(seen)
    # As after a stop between writing the last batch and noting that it is done.
    commits = f"{folder}/checkpoint/lines/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    run_archive(read_message_stream(spark, f"{folder}/landing/*"), folder)
    assert Counter(map(tuple, read_archive(spark, folder).collect())) == archived(seen)
    quarantined = spark.read.parquet(f"{folder}/quarantine").collect()
    assert {(row["message_id"], row["reason"]) for row in quarantined} == {(3, "not_json_object"), (7, "bad_timestamp")}


def test_a_day_of_the_archive_feeds_the_batch_job(spark):
    folder = fresh_folder(spark, "archive-day")
    rows = [message(1, "2026-03-02 10:00:00.0"), message(2, "2026-03-02 10:03:00.0", duration=4), message(3, "2026-03-03 10:00:00.0")]
    land(spark, folder, "all", rows)
    run_archive(read_message_stream(spark, f"{folder}/landing/*"), folder)
    day = read_archive(spark, folder).where("event_date = date'2026-03-02'")
    assert "PartitionFilters: []" not in day._jdf.queryExecution().executedPlan().toString()
    run_client_metrics_job(day, f"{folder}/metrics", f"{folder}/bad", value="line")
    got = Counter(map(tuple, read_client_metrics(spark, f"{folder}/metrics").collect()))
    assert got == client_metrics_rows([payload_event(value) for _, _, value in rows[:2]])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_publisher_and_subscriber_restart_on_their_own(spark, file_format):
    folder = fresh_folder(spark, "topic-restart")
    topic = folder_topic(f"{folder}/topic", file_format)
    steps = [
        [message(1, "2026-03-02 10:00:10.0"), message(2, "2026-03-02 10:02:00.0")],
        [message(3, "2026-03-02 10:00:20.0"), message(4, "2026-03-02 10:04:00.0")],
        [message(5, "2026-03-02 10:30:00.0", client="b")],
    ]
    landed = []
    for place, rows in enumerate(steps):
        land(spark, folder, f"step-{place}", rows)
        publish_client_metrics(read_message_stream(spark, f"{folder}/landing/*"), topic, f"{folder}/publisher", size=60, period=60)
        if place != 1:  # the subscriber misses one run and catches up in the next
            for _ in range(2):
                landed = land_client_metrics(spark, topic, f"{folder}/subscriber").collect()
    events = [payload_event(value) for rows in steps for _, _, value in rows]
    # Between runs the publisher keeps one row per client and minute that an open window holds.
    assert spark.read.parquet(f"{folder}/publisher/checkpoint/panes/2").count() == 1
    # The third event came after its window had closed, and the last one's is still open.
    assert Counter(tuple(row)[1:] for row in landed) == client_metrics_rows([events[0], events[1], events[3]], 60, 60)


def test_a_kafka_topic_is_described_once():
    topic = kafka_topic("broker:9092", "metrics")
    assert topic.sink == {"kafka.bootstrap.servers": "broker:9092", "topic": "metrics"}
    assert topic.source["subscribe"] == "metrics"
    assert topic.source["kafka.bootstrap.servers"] == topic.sink["kafka.bootstrap.servers"]
