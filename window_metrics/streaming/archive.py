"""Archive of an event topic: JSON Lines by event day, each message once.

A message's id is looked up in keyed state before it is written, however long
ago its first copy came, so redelivered copies never reach the archive.  The
ids are spread over the state's partitions by hash and kept in RocksDB: on
local disk, with every change saved to the checkpoint.  The file sink lists a
micro-batch's files only once it is complete, so a batch that runs again after
a failure leaves no trace of its first attempt.

Read the archive from its root folder with :func:`read_archive`: the day of a
filter picks the folders that are read, and only listed files count.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from window_metrics.functions.json_fields import payload_text
from window_metrics.functions.timestamps import epoch_second
from window_metrics.operators.payloads import ARCHIVE, first_failure, inspect_payloads
from window_metrics.streaming.jobs import DRAIN, ROCKSDB_STATE, await_all, start_rows_job

_DAY = 86_400


def archived_lines(messages: DataFrame) -> DataFrame:
    """``message_id``, ``event_date`` (UTC) and ``line`` of every valid message; line breaks inside it become blanks."""
    checked = inspect_payloads(messages.select("message_id", "value")).where(first_failure(ARCHIVE).isNull())
    day = F.date_add(F.lit(date(1970, 1, 1)), F.floor(epoch_second(F.col("event_time")) / _DAY).cast("int"))
    return checked.select("message_id", day.alias("event_date"), F.translate(payload_text(F.col("value")), "\r\n", "  ").alias("line"))


def run_archive(
    messages: DataFrame, folder: str, *, trigger: Mapping[str, object] = DRAIN, state_partitions: int | None = None
) -> list[StreamingQuery]:
    """Archive a message stream under ``folder``: ``lines`` by event day, ``quarantine`` with reasons, ``checkpoint``.

    ``messages`` has ``message_id``, ``publish_time`` and ``value``.  Calling it
    again with the same folder goes on where the last run stopped.  With a drain
    trigger all present messages are archived on return; otherwise the returned
    queries are still running.
    """
    lines = archived_lines(messages).dropDuplicates(["message_id"]).select("event_date", "line")
    failed = inspect_payloads(messages).withColumn("reason", first_failure(ARCHIVE)).where("reason is not null")
    queries = [
        start_rows_job(
            lines,
            f"{folder}/lines",
            f"{folder}/checkpoint/lines",
            trigger=trigger,
            sink_format="text",
            partition_by=("event_date",),
            state_store=ROCKSDB_STATE,
            state_partitions=state_partitions,
        ),
        start_rows_job(failed.select("message_id", "publish_time", "value", "reason"), f"{folder}/quarantine", f"{folder}/checkpoint/quarantine", trigger=trigger),
    ]
    if dict(trigger) == DRAIN:
        await_all(queries)
    return queries


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``event_date`` and ``line`` of all archived messages; a filter on the day prunes the folders that are read.

    The lines can go to the batch jobs, with ``value="line"``.
    """
    rows = spark.read.schema("value string, event_date string").text(f"{folder}/lines", lineSep="\n")
    return rows.select(F.col("event_date").cast("date").alias("event_date"), F.col("value").alias("line"))
