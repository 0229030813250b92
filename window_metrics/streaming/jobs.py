"""Streaming jobs: event messages in, window metrics out as windows close.

A message job is four append-mode queries, each with its own checkpoint
under one job checkpoint folder:

* ``decode``: messages -> one JSON parse -> typed rows with the reason each
  message fails the job (null when it passes) -> a staging table.  Every
  message is parsed exactly once; the staging table is a file sink, so each
  micro-batch lands exactly once.
* ``windows``: valid staged rows -> panes -> totals of the windows that close.
  Open panes and source progress live in the checkpoint, so a restart
  resumes where the last run committed, and windows closed before the stop
  ignore rows that arrive after it.
* ``publish``: totals of closed windows -> metrics -> sink.
* ``quarantine``: staged rows that fail, with the reason, for inspection.

Triggers are the caller's choice: ``{"availableNow": True}`` drains what is
there and stops (the stages then run one after the other),
``{"processingTime": "1 minute"}`` runs continuously.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from window_metrics.functions.timestamps import window_label
from window_metrics.functions.numbers import translation_speed
from window_metrics.operators.events import checked_deliveries
from window_metrics.operators.metrics import client_measures, client_metrics_from_totals
from window_metrics.operators.payloads import CLIENT_METRICS, MOVING_AVERAGE, first_failure, inspect_payloads
from window_metrics.schema import EVENT_FIELDS
from window_metrics.operators.windows import WINDOW_END, Measure, WindowShape, count_rows, total
from window_metrics.schema import CLIENT_METRICS_COLUMNS
from window_metrics.sources.messages import encode_messages, message_sink
from window_metrics.streaming.panes import closed_windows, fold_panes
from window_metrics.streaming.windows import stream_window_aggregate

DRAIN = {"availableNow": True}

# State store keeping window state in RocksDB (off-heap, spilled to local disk,
# checkpointed incrementally) instead of on the JVM heap.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_STATE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _starting_with(spark, settings: dict[str, str | None]):
    """Start queries inside this block with ``settings`` applied to the session.

    A streaming query fixes its state store and number of state partitions
    when it first starts (later runs on the same checkpoint keep them), so
    the session settings are only changed while starting and then put back.
    """
    settings = {k: v for k, v in settings.items() if v is not None}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _client_rows(kept: DataFrame) -> DataFrame:
    """Delivered rows with event time, words, duration and speed."""
    return kept.select(
        "client_name",
        "event_time",
        "nr_words",
        "duration",
        translation_speed(F.col("nr_words"), F.col("duration")).alias("speed"),
    )


def _client_metrics(totals: DataFrame) -> DataFrame:
    """The published columns from the totals of closed windows."""
    labelled = totals.withColumn("date", window_label(F.col(WINDOW_END)))
    return client_metrics_from_totals(labelled).select(*CLIENT_METRICS_COLUMNS)


def _moving_average(totals: DataFrame) -> DataFrame:
    return totals.select(
        window_label(F.col(WINDOW_END)).alias("date"),
        (F.col("total_duration").cast("double") / F.col("nr_events").cast("double")).alias("average_delivery_time"),
    )


def start_windows_job(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    folder: str,
    *,
    size: int,
    period: int,
    delay_seconds: int = 0,
    trigger: Mapping[str, object] = DRAIN,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, DataFrame]:
    """Total ``measures`` per key and window of a stream with an ``event_time``.

    Returns the query and the stream of closed windows that it feeds: ``keys``,
    ``window_end`` and the measures, each window once.  With a drain trigger
    the query has finished on return.  ``delay_seconds`` is how late, in event
    time, a row may arrive and still count.  Open panes are kept in ``folder``'s checkpoint.
    """
    if delay_seconds is None or int(delay_seconds) < 0:
        raise ValueError("delay_seconds must be zero or positive")
    shape = WindowShape(int(size), int(period))
    fold = fold_panes(rows, keys, measures, shape, int(delay_seconds), folder)
    with _starting_with(rows.sparkSession, {_STATE_PARTITIONS: str(int(state_partitions)) if state_partitions else None}):
        writer = rows.writeStream.foreachBatch(fold).option("checkpointLocation", f"{folder}/checkpoint/windows")
        query = writer.trigger(**trigger).start()
    if dict(trigger) == DRAIN:
        await_all([query])
    return query, closed_windows(rows, keys, measures, shape, folder)


def staged_messages(messages: DataFrame, job: str, value: str = "value") -> DataFrame:
    """Every message once, typed, with ``event_time`` and the ``reason`` it fails ``job``.

    The payload bytes are kept only for failing messages, which go to
    quarantine; passing ones are carried as typed columns.
    """
    passthrough = [c for c in messages.columns if c not in EVENT_FIELDS and c != value]
    inspected = inspect_payloads(messages, value).withColumn("reason", first_failure(job))
    bad = F.col("reason").isNotNull()
    return inspected.select(
        *passthrough,
        F.when(bad, F.col(value)).alias(value),
        "reason",
        "is_delivered",
        *EVENT_FIELDS,
        "event_time",
    )


def run_message_job(
    messages: DataFrame,
    job: str,
    folder: str,
    *,
    size: int = 600,
    period: int = 60,
    delay_seconds: int = 0,
    trigger: Mapping[str, object] = DRAIN,
    value: str = "value",
    state_partitions: int | None = None,
    sink_format: str = "parquet",
    sink_options: Mapping[str, str] | None = None,
) -> list[StreamingQuery]:
    """Run the ``client_metrics`` or ``moving_average`` job on a message stream.

    Writes under ``folder``: ``staging`` (typed messages), ``output``
    (client metrics as JSON messages in a ``value`` column, or moving-average
    rows), ``quarantine`` (failing messages and reason) and ``checkpoint``.
    With a drain trigger the stages run in turn and have finished on
    return; otherwise the running queries are returned.  ``state_partitions``
    sets how many partitions windows are computed in (default: the session's
    shuffle partitions).  To publish the metrics elsewhere, name the sink's
    format and options, such as ``kafka`` with ``kafka.bootstrap.servers`` and
    ``topic``; with options given, nothing is written to ``output``.
    """
    if job not in (CLIENT_METRICS, MOVING_AVERAGE):
        raise ValueError(f"unknown job {job!r}")
    spark = messages.sparkSession
    staged = staged_messages(messages, job, value)
    staging = f"{folder}/staging"
    draining = dict(trigger) == DRAIN
    decode = start_rows_job(staged, staging, f"{folder}/checkpoint/decode", trigger=trigger)
    if draining:
        await_all([decode])
    rows = spark.readStream.schema(staged.schema).parquet(staging)
    passthrough = [c for c in messages.columns if c not in EVENT_FIELDS and c != value]
    quarantine = rows.where(F.col("reason").isNotNull()).select(*passthrough, value, "reason")
    valid = rows.where(F.col("reason").isNull())
    settings = {"size": size, "period": period, "delay_seconds": delay_seconds, "trigger": trigger, "state_partitions": state_partitions}
    if job == CLIENT_METRICS:
        windows, totals = start_windows_job(_client_rows(valid.where(F.col("is_delivered"))), ["client_name"], client_measures(), folder, **settings)
        results = encode_messages(_client_metrics(totals))
    else:
        measures = [count_rows("nr_events"), total("total_duration", "duration")]
        windows, totals = start_windows_job(valid.select("event_time", "duration"), [], measures, folder, **settings)
        results = _moving_average(totals)
    downstream = [
        start_rows_job(
            results,
            None if sink_options else f"{folder}/output",
            f"{folder}/checkpoint/publish",
            trigger=trigger,
            sink_format=sink_format,
            sink_options=sink_options,
        ),
        start_rows_job(quarantine, f"{folder}/quarantine", f"{folder}/checkpoint/quarantine", trigger=trigger),
    ]
    if draining:
        await_all(downstream)
    return [decode, windows, *downstream]


def run_events_job(
    events: DataFrame, folder: str, *, size: int = 600, period: int = 60, delay_seconds: int = 0, state_partitions: int | None = None
) -> None:
    """Drain a stream of typed event rows into per-client metrics under ``folder``'s ``output``.

    As in the batch metrics, an invalid delivered row fails the query.
    """
    settings = {"size": size, "period": period, "delay_seconds": delay_seconds, "state_partitions": state_partitions}
    _, totals = start_windows_job(_client_rows(checked_deliveries(events)), ["client_name"], client_measures(), folder, **settings)
    await_all([start_rows_job(_client_metrics(totals), f"{folder}/output", f"{folder}/checkpoint/publish")])


def client_metrics_from_events(
    events: DataFrame, size: int = 600, period: int = 60, delay_seconds: int = 0
) -> DataFrame:
    """Per-client metrics over a stream of typed event rows (``timestamp`` text and the event fields).

    A streaming DataFrame for callers with a query of their own.  Its state
    holds a row for every open window; ``run_events_job`` keeps panes instead,
    which suits busy streams and wide windows better.
    As in the batch metrics, an invalid delivered row fails the query.
    """
    rows = _client_rows(checked_deliveries(events))
    return _client_metrics(stream_window_aggregate(rows, ["client_name"], client_measures(), size, period, delay_seconds))


def start_rows_job(
    rows: DataFrame,
    sink: str | None,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = DRAIN,
    sink_format: str = "parquet",
    sink_options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    state_store: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a result stream to a table folder, checkpointed for exactly-once restarts,
    or to what ``sink_format`` and ``sink_options`` name.

    ``partition_by`` names columns that a file sink makes folders of.
    ``state_store`` names a state store provider class for this query, such
    as :data:`ROCKSDB_STATE` for jobs whose open windows outgrow the heap;
    ``state_partitions`` sets how many partitions hold its window state.
    Both default to the session's settings.
    """
    settings = {
        _STATE_PROVIDER: state_store,
        _STATE_PARTITIONS: str(int(state_partitions)) if state_partitions else None,
    }
    with _starting_with(rows.sparkSession, settings):
        options = {"path": sink, **(sink_options or {})}
        writer = message_sink(rows, checkpoint, sink_format=sink_format, **options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return writer.trigger(**trigger).start()


def await_all(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for drained queries to finish; a failed query raises its error."""
    for query in queries:
        if timeout_seconds is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_seconds):
            query.stop()
            raise TimeoutError(f"streaming query {query.name or query.id} did not finish in time")

