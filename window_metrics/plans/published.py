"""Published per-client metrics checked against the events, and kept as a table of current figures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from window_metrics.operators.metrics import client_metrics
from window_metrics.operators.payloads import CLIENT_METRICS, split_for_job
from window_metrics.operators.published import current_metrics, metrics_findings
from window_metrics.plans.streams import METRICS_TABLE_SCHEMA
from window_metrics.plans.workspace import fresh_folder
from window_metrics.schema import MESSAGE_SCHEMA
from window_metrics.sources.messages import decode_metric_messages, read_message_stream
from window_metrics.sources.tables import EVENT_PAYLOADS, METRIC_PAYLOADS, read_table, stream_path
from window_metrics.streaming.jobs import DRAIN, await_all, start_rows_job


def client_metrics_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every client's window whose published metrics are missing, unexpected or different from what its events give."""
    valid, _ = split_for_job(read_table(spark, folder, EVENT_PAYLOADS).select("value"), CLIENT_METRICS)
    published = decode_metric_messages(read_table(spark, folder, METRIC_PAYLOADS))
    return metrics_findings(client_metrics(valid), current_metrics(published))


def follow_metrics(messages: DataFrame, folder: str, *, trigger: Mapping[str, object] = DRAIN) -> StreamingQuery:
    """Bring the table of current figures under ``folder`` up to date with a stream of metrics messages.

    A row is stored under the day its window ends on, each message once; which
    row of a window counts is settled when the table is read.  Few windows are
    ever published again, so the table stays close to its current rows, no
    stored row is written again, and messages may come in any order.
    """
    rows = decode_metric_messages(messages).withColumn("day", F.expr("try_cast(left(date, 10) as date)"))
    query = start_rows_job(rows, f"{folder}/table", f"{folder}/checkpoint", trigger=trigger, partition_by=("day",))
    if dict(trigger) == DRAIN:
        await_all([query])
    return query


def read_current_metrics(spark: SparkSession, folder: str, days: str | None = None) -> DataFrame:
    """The table that ``follow_metrics`` keeps: one row per client and window.

    ``days`` is a condition on ``day``, the date on which windows end, such as
    ``"day >= '2026-03-01'"``; only the folders of those days are read.
    """
    stored = spark.read.schema(f"{METRICS_TABLE_SCHEMA}, day DATE").parquet(f"{folder}/table")
    return current_metrics(stored.where(days) if days else stored)


def client_metrics_current(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the published metrics topic to its end and return the table of current figures."""
    run = fresh_folder(spark, "client-metrics-current")
    follow_metrics(read_message_stream(spark, stream_path(folder, METRIC_PAYLOADS), schema=MESSAGE_SCHEMA), run)
    return read_current_metrics(spark, run)
