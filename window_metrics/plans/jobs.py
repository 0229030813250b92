"""Batch jobs: JSON lines in, quarantine and JSON lines out.

Each job reads event lines, sets aside the lines it cannot use together with
the reason, computes its metrics from the rest and writes one JSON object per
result row.  The two outputs are two passes over the input, each with only the
fields it needs, so nothing the size of the input is kept on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from window_metrics.operators import metrics as m
from window_metrics.operators.payloads import CLIENT_METRICS, MOVING_AVERAGE, split_for_job
from window_metrics.plans.workspace import fresh_folder
from window_metrics.schema import CLIENT_METRICS_COLUMNS
from window_metrics.sources.files import read_client_metrics, read_lines, read_moving_average, write_jsonl
from window_metrics.sources.messages import decode_metric_messages
from window_metrics.sources.tables import EVENT_PAYLOADS, read_table


def _run(lines: DataFrame, job: str, output: str, quarantine: str, compute, mode: str, value: str) -> None:
    good, bad = split_for_job(lines.select(value), job, value)
    bad.select(F.col(value).alias("value"), "reason").write.mode(mode).parquet(quarantine)
    write_jsonl(compute(good), output, mode)


def run_moving_average_job(
    lines: DataFrame,
    output: str,
    quarantine: str,
    size: int = 600,
    period: int = 60,
    *,
    mode: str = "errorifexists",
    value: str = "value",
) -> None:
    """Moving average of all valid lines (any status) per window, written as JSON lines.

    Lines that are not UTF-8 JSON objects with a valid event time and an
    integer duration go to ``quarantine`` (Parquet: ``value``, ``reason``).
    """
    _run(lines, MOVING_AVERAGE, output, quarantine, lambda ev: m.moving_average(ev, size, period), mode, value)


def run_client_metrics_job(
    lines: DataFrame,
    output: str,
    quarantine: str,
    size: int = 600,
    period: int = 60,
    *,
    mode: str = "errorifexists",
    value: str = "value",
) -> None:
    """Per-client metrics of delivered lines per window, written as JSON lines.

    Lines that are not UTF-8 JSON objects, and delivered lines without a valid
    event time, integer word count and nonzero integer duration, go to
    ``quarantine``; lines of other statuses are dropped unchecked.
    """

    _run(lines, CLIENT_METRICS, output, quarantine, lambda ev: m.client_metrics(ev, size, period), mode, value)


def moving_average_job_files(spark: SparkSession, source: str, output: str, quarantine: str, **kwargs) -> None:
    """The moving-average job over JSON Lines files at ``source`` (file, folder or glob)."""
    run_moving_average_job(read_lines(spark, source), output, quarantine, **kwargs)


def client_metrics_job_files(spark: SparkSession, source: str, output: str, quarantine: str, **kwargs) -> None:
    """The per-client metrics job over JSON Lines files at ``source``."""
    run_client_metrics_job(read_lines(spark, source), output, quarantine, **kwargs)


def ordered_report_files(spark: SparkSession, source: str) -> DataFrame:
    """Published per-client metrics read from JSON Lines at ``source``, in time order of
    window end, then client name (nulls last); a distributed sort, never a collect.

    A line that is not one JSON object, or has a value of another type, fails the query.
    """
    rows = decode_metric_messages(read_lines(spark, source)).select(*CLIENT_METRICS_COLUMNS)
    return m.chronological(rows, ("client_name",), split_ties=True)


def moving_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the moving-average job on the event message table and read its output back."""
    run_folder = fresh_folder(spark, "moving-average-job")
    lines = read_table(spark, folder, EVENT_PAYLOADS).select("value")
    run_moving_average_job(lines, f"{run_folder}/output", f"{run_folder}/quarantine")
    return read_moving_average(spark, f"{run_folder}/output")


def client_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-client metrics job on the event message table and read its output back."""
    run_folder = fresh_folder(spark, "client-metrics-job")
    lines = read_table(spark, folder, EVENT_PAYLOADS).select("value")
    run_client_metrics_job(lines, f"{run_folder}/output", f"{run_folder}/quarantine")
    return read_client_metrics(spark, f"{run_folder}/output")
