"""JSON Lines files: reading event lines, writing results, reading results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from window_metrics.schema import CLIENT_METRICS_SCHEMA, MOVING_AVERAGE_SCHEMA


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files (a file, folder or glob; compressed files are recognised by
    extension) in a ``value`` column, byte for byte, so bad UTF-8 can be detected.  Lines
    end with LF; a CR before it stays and is white space to JSON."""
    return spark.read.text(path, lineSep="\n")


def write_jsonl(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row into folder ``path``; null fields are written as null."""
    rows.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_client_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read per-client metrics JSON lines strictly with the published schema."""
    return spark.read.schema(CLIENT_METRICS_SCHEMA).option("mode", "FAILFAST").json(path)


def read_moving_average(spark: SparkSession, path: str) -> DataFrame:
    """Read moving-average JSON lines strictly with the published schema."""
    return spark.read.schema(MOVING_AVERAGE_SCHEMA).option("mode", "FAILFAST").json(path)
