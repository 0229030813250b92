"""Simulated event traffic, to test the metrics jobs under load."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from window_metrics.functions.timestamps import window_label
from window_metrics.operators.payloads import strict_scan
from window_metrics.plans.workspace import fresh_folder
from window_metrics.schema import DELIVERED, EVENT_FIELDS
from window_metrics.sources.messages import encode_messages
from window_metrics.sources.tables import TRANSLATION_EVENTS, read_table

DAY_SECONDS = 86_400
LANGUAGES = ("en", "pt", "es", "fr", "it")
MOST_WORDS = 200
MOST_DURATION = 60


def _from_one(most: int) -> Column:
    """A random whole number from 1 to ``most``."""
    return F.floor(F.rand() * most) + 1


def _language() -> Column:
    return F.element_at(F.array(*map(F.lit, LANGUAGES)), _from_one(len(LANGUAGES)).cast("int"))


def simulated_events(clients: DataFrame, day: date, longest_wait: int = 180) -> DataFrame:
    """Random events of one UTC day: each client waits 1 to ``longest_wait`` seconds before every event.

    ``clients`` has one ``client_name`` per publisher.  Nine in ten events are
    deliveries; the others failed or were cancelled.  Every evaluation draws
    other events, so store them before reading them twice.
    """

    @F.pandas_udf("array<int>")
    def seconds(names: pd.Series) -> pd.Series:
        random = np.random.default_rng()
        times = (random.integers(1, longest_wait, DAY_SECONDS, endpoint=True).cumsum() for _ in names)
        return pd.Series([own[own < DAY_SECONDS].astype("int32") for own in times], dtype=object)

    midnight = (day - date(1970, 1, 1)).days * DAY_SECONDS
    times = clients.select("client_name", F.explode(seconds.asNondeterministic()("client_name")).alias("second"))
    drawn = times.withColumn("status", F.rand())
    status = F.when(F.col("status") < 0.9, DELIVERED).when(F.col("status") < 0.95, "translation_failed")
    fields = {
        "timestamp": F.concat(window_label(F.col("second") + F.lit(midnight).cast("long")), F.lit(".000000")),
        "translation_id": F.expr("uuid()"),
        "source_language": _language(),
        "target_language": _language(),
        "client_name": F.col("client_name"),
        "event_name": status.otherwise("translation_canceled"),
        "nr_words": _from_one(MOST_WORDS),
        "duration": _from_one(MOST_DURATION),
    }
    return drawn.select(*(fields[name].alias(name) for name in EVENT_FIELDS))


def event_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a simulated day of every client in the event table, one JSON message per event, and read it back."""
    topic = fresh_folder(spark, "simulated-events")
    clients = read_table(spark, folder, TRANSLATION_EVENTS).select("client_name").where("client_name is not null").distinct()
    encode_messages(simulated_events(clients, date(2026, 3, 30)), EVENT_FIELDS).write.parquet(topic)
    return strict_scan(spark.read.schema("value binary").parquet(topic)).select(*EVENT_FIELDS)
