"""Settings sweeps and the file-based batch jobs."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter

from window_metrics.plans import jobs
from window_metrics.plans.workspace import fresh_folder

from helpers import client_metrics_rows, moving_average_rows, payload_reason

# Made-up events of two clients over a few minutes.
EVENTS = [
    ("2026-03-02 10:00:05.0", "a", "translation_delivered", 10, 5),
    ("2026-03-02 10:00:35.5", "a", "translation_delivered", 20, 4),
    ("2026-03-02 10:01:10.0", "b", "translation_failed", None, 0),
    ("2026-03-02 10:02:59.999999", "b", "translation_delivered", 7, 2),
    ("2026-03-02 10:02:59.999999", "b", "translation_delivered", 7, 2),
    ("2026-03-02 10:09:00.0", None, "translation_delivered", 3, 9),
]
SETTINGS = [
    (1, 600, 60, 0, "default"),
    (2, 600, 600, 0, "tumbling"),
    (3, 90, 60, None, None),
    (4, 30, 60, 0, "gapped"),
    (5, 0, 60, 0, "empty"),
    (6, 300, -60, 0, "negative"),
    (7, 600, 60, 3600, "same shape as 1"),
]


def _dicts():
    return [dict(zip(["timestamp", "client_name", "event_name", "nr_words", "duration"], r)) for r in EVENTS]


def _write_lines(folder: str, lines: list[bytes]) -> None:
    os.makedirs(folder, exist_ok=True)
    half = len(lines) // 2
    with open(os.path.join(folder, "part-1.jsonl"), "wb") as out:
        out.write(b"\n".join(lines[:half]) + b"\n")
    with gzip.open(os.path.join(folder, "part-2.jsonl.gz"), "wb") as out:
        out.write(b"\n".join(lines[half:]) + b"\n")


def test_file_jobs_quarantine_bad_lines_and_write_json_lines(spark):
    good = [
        json.dumps({"timestamp": ts, "client_name": c, "event_name": s, "nr_words": w, "duration": d}).encode()
        for ts, c, s, w, d in EVENTS
    ]
    # Made-up broken lines, one per quarantine reason.
    bad = [
        b"\xff\xfe not text",
        b"[1, 2, 3]",
        json.dumps({"timestamp": "2026-03-02 10:00:00", "duration": 1, "event_name": "translation_delivered", "nr_words": 1}).encode(),
        json.dumps({"timestamp": "2026-03-02 10:00:00.1", "duration": "1", "event_name": "translation_delivered", "nr_words": 1}).encode(),
        json.dumps({"timestamp": "2026-03-02 10:00:00.1", "duration": 1, "event_name": "translation_delivered"}).encode(),
        json.dumps({"timestamp": "2026-03-02 10:00:00.1", "duration": 0, "event_name": "translation_delivered", "nr_words": 1}).encode(),
    ]
    run = fresh_folder(spark, "file-jobs")
    source = run.removeprefix("file:")
    _write_lines(f"{source}/in", good + bad)

    jobs.client_metrics_job_files(spark, f"{run}/in", f"{run}/cm/out", f"{run}/cm/bad")
    quarantined = Counter(r.reason for r in spark.read.parquet(f"{run}/cm/bad").collect())
    assert quarantined == Counter(payload_reason(b, "client_metrics") for b in bad)
    written = spark.read.schema("client_name string, nr_events long, total_nr_words long, slowest_translation double, average_delivery_time double, date string").json(f"{run}/cm/out")
    assert Counter(tuple(r) for r in written.collect()) == client_metrics_rows(_dicts())
    raw = spark.read.text(f"{run}/cm/out").collect()
    assert all(set(json.loads(r.value)) == {"client_name", "nr_events", "total_nr_words", "slowest_translation", "average_delivery_time", "date"} for r in raw)

    jobs.moving_average_job_files(spark, f"{run}/in", f"{run}/ma/out", f"{run}/ma/bad")
    quarantined = Counter(r.reason for r in spark.read.parquet(f"{run}/ma/bad").collect())
    assert quarantined == Counter(r for r in (payload_reason(b, "moving_average") for b in bad) if r)
    kept = [dict(zip(["timestamp", "client_name", "event_name", "nr_words", "duration"], r)) for r in EVENTS]
    kept += [json.loads(b) for b in bad if payload_reason(b, "moving_average") is None]
    written = spark.read.schema("date string, average_delivery_time double").json(f"{run}/ma/out")
    assert Counter(tuple(r) for r in written.collect()) == moving_average_rows(kept)


def test_ordered_report_from_files_sorts_by_date_then_client(spark):
    run = fresh_folder(spark, "report-files")
    # Made-up published metrics, out of order, one with a null client.
    rows = [
        {"client_name": "b", "nr_events": 1, "total_nr_words": 3, "slowest_translation": 0.5, "average_delivery_time": 6.0, "date": "2026-03-02 10:01:00"},
        {"client_name": None, "nr_events": 2, "total_nr_words": 4, "slowest_translation": 1.0, "average_delivery_time": 2.0, "date": "2026-03-02 10:00:00"},
        {"client_name": "a", "nr_events": 1, "total_nr_words": 3, "slowest_translation": 0.5, "average_delivery_time": 6.0, "date": "2026-03-02 10:01:00"},
        {"client_name": "Z", "nr_events": 1, "total_nr_words": 3, "slowest_translation": 0.5, "average_delivery_time": 6.0, "date": "2026-03-02 10:00:00"},
    ]
    folder = run.removeprefix("file:")
    os.makedirs(folder)
    with open(os.path.join(folder, "metrics.jsonl"), "w") as out:
        out.write("\n".join(json.dumps(r) for r in rows) + "\n")
    got = [(r.date, r.client_name) for r in jobs.ordered_report_files(spark, run).collect()]
    assert got == [
        ("2026-03-02 10:00:00", "Z"),
        ("2026-03-02 10:00:00", None),
        ("2026-03-02 10:01:00", "a"),
        ("2026-03-02 10:01:00", "b"),
    ]
