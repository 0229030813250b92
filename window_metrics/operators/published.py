"""Published per-client metrics: the figures that count now, and how they differ from others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.schema import CLIENT_METRICS_COLUMNS

FIGURES = tuple(name for name in CLIENT_METRICS_COLUMNS if name not in ("client_name", "date"))


def current_metrics(rows: DataFrame) -> DataFrame:
    """One row per client and window: that of the message with the latest ``publish_time``, then greatest ``message_id``.

    All figures come from that one message, so its nulls replace earlier
    numbers.  A null client or date is a value of its own.
    """
    newest = F.max(F.struct("publish_time", "message_id", *FIGURES)).alias("_newest")
    found = rows.groupBy("client_name", "date").agg(newest).select("client_name", "date", "_newest.*")
    return found.select(*CLIENT_METRICS_COLUMNS, "message_id", "publish_time")


def metrics_findings(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Clients' windows whose published figures are ``missing``, ``unexpected`` or ``different``.

    Both inputs have per-client metrics, one row per client and window.
    Figures are equal by value; null equals null only.
    """
    sides = {
        name: rows.select("client_name", "date", F.struct(*FIGURES).alias("figures")).alias(name)
        for name, rows in (("expected", expected), ("published", published))
    }
    same = F.expr("expected.client_name <=> published.client_name and expected.date <=> published.date")
    wanted, found = F.col("expected.figures"), F.col("published.figures")
    finding = F.when(found.isNull(), "missing").when(wanted.isNull(), "unexpected").when(~wanted.eqNullSafe(found), "different")
    rows = sides["expected"].join(sides["published"], same, "full").withColumn("finding", finding).where("finding is not null")
    # Either side may lack the row, so a null key on one side says nothing about the other.
    key = [F.when(wanted.isNull(), F.col(f"published.{name}")).otherwise(F.col(f"expected.{name}")).alias(name) for name in ("client_name", "date")]
    figures = [F.col(f"{side}.figures.{name}").alias(f"{side}_{name}") for name in FIGURES for side in ("expected", "published")]
    return rows.select(*key, "finding", *figures)
