"""Batch queries against their DuckDB statement on the test tables."""

from __future__ import annotations

import duckdb
import pytest

from window_metrics.plans import batch


def _duckdb(folder: str):
    con = duckdb.connect()
    for name in ("translation_events", "window_settings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_reports_are_sorted(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    dates = [r.date for r in batch.moving_average_report(spark, folder).collect()]
    assert dates == sorted(dates) and len(dates) == len(set(dates))
    rows = [(r.date, r.client_name) for r in batch.client_metrics_report(spark, folder).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or ""))
