"""Connected components of a graph that no single machine holds.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to its smallest one, then its smaller neighbours are.  Each step keeps
the components and brings nodes closer to the smallest of theirs; the number
of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; order and
    repetition do not matter, and a node linked only to itself is left out.
    Roots themselves are left out, too.
    """
    links = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        # Larger neighbours of b: to the smallest neighbour of b, or b itself.
        smallest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        links = links.join(smallest, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()
        # Smaller neighbours of a, and a itself: to the smallest of them.
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(smallest, "a")
        links = links.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = written(links.select("link.*").filter("a <> b").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
