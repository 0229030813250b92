"""A message topic described once: what a publisher writes to, a subscriber reads from."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from window_metrics.sources.messages import read_message_stream


@dataclass(frozen=True)
class Topic:
    """Format of a topic, and the options of its sink and of its source.

    Any pair of Structured Streaming sink and source fits that carries a binary
    ``value`` column.
    """

    format: str
    sink: Mapping[str, str] = field(default_factory=dict)
    source: Mapping[str, str] = field(default_factory=dict)

    def messages(self, spark: SparkSession) -> DataFrame:
        """The topic's messages from its beginning, as a stream with a ``value`` column."""
        options = dict(self.source)
        rows = read_message_stream(spark, options.pop("path", None), source_format=self.format, schema="value binary", **options)
        return rows.select("value")


def folder_topic(path: str, file_format: str = "parquet") -> Topic:
    """A topic kept as files in a shared folder; each message is published and read exactly once."""
    return Topic(file_format, {"path": path}, {"path": path})


def kafka_topic(servers: str, name: str) -> Topic:
    """A Kafka topic; after a failure its last messages may be published again."""
    common = {"kafka.bootstrap.servers": servers}
    return Topic("kafka", {**common, "topic": name}, {**common, "subscribe": name, "startingOffsets": "earliest"})
