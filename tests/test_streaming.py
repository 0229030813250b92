"""Streaming jobs: windows emitted once when closed, late rows, restarts on a checkpoint."""

from __future__ import annotations

import itertools
import json
import os
import uuid
from collections import Counter

import pytest
from window_metrics.operators.payloads import CLIENT_METRICS
from window_metrics.schema import MESSAGE_SCHEMA
from window_metrics.sources.messages import message_sink, read_message_stream
from window_metrics.streaming import jobs
from window_metrics.streaming.jobs import run_message_job

_ids = itertools.count()


def _message(client, time, duration, status="translation_delivered", words=10):
    event = {
        "timestamp": f"2026-03-02 {time}.0",
        "translation_id": str(uuid.uuid4()),
        "source_language": "en",
        "target_language": "fr",
        "client_name": client,
        "event_name": status,
        "nr_words": words,
        "duration": duration,
    }
    return (next(_ids), None, json.dumps(event).encode())


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def _new_rows(before: Counter, after_df) -> Counter:
    after = Counter(tuple(r) for r in after_df.collect())
    return after - before, after


def test_metrics_go_to_the_named_sink(spark, data_dir, tmp_path, monkeypatch):
    source = f"{data_dir}/sf0.001/event_payloads.parque[t]"
    messages = read_message_stream(spark, source, schema=MESSAGE_SCHEMA)
    run_message_job(messages, CLIENT_METRICS, f"{tmp_path}/job", sink_format="json", sink_options={"path": f"{tmp_path}/topic"})
    assert spark.read.json(f"{tmp_path}/topic").columns == ["value"]

    broker = {"kafka.bootstrap.servers": "broker:9092", "topic": "metrics"}
    asked = []

    def sink(rows, checkpoint, **options):
        asked.append(options)
        if options["sink_format"] == "kafka":  # no broker here
            options = {"path": f"{tmp_path}/published"}
        return message_sink(rows, checkpoint, **options)

    monkeypatch.setattr(jobs, "message_sink", sink)
    run_message_job(messages, CLIENT_METRICS, f"{tmp_path}/kafka-job", sink_format="kafka", sink_options=broker)
    assert {"path": None, "sink_format": "kafka", **broker} in asked
