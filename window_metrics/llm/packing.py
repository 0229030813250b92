"""Best-fit packing of token pieces by a configuration linear program.

A configuration is a multiset of piece lengths that fits one sequence.  The
linear program asks how often to use each so that all pieces have a place in
as few sequences as possible.  It only sees the histogram of lengths, so its
size depends on the capacity and not on the corpus.  ``solve`` prices
configurations by a knapsack over the capacity, raises the prices of lengths
that are still badly covered, rounds the result and solves the program again for what
is left, until little is.  The pieces then find their places by their rank
among those of equal length.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import ranked, unit_hash, utf8, written
from window_metrics.llm.tokens import id_bytes, word_cache

#: Pricing rounds per linear program, and how sharply a round changes prices.
ROUNDS = 12
STEP = 0.5
#: Configurations as good as the best one, to within this share, take part in a round.
SLACK = 0.02
#: No further program is solved when this share of all pieces is left, or when the last one placed less than it of its own.
LITTLE = 0.05

Configuration = dict[int, int]


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to the capacity: the best total price, and the place in ``lengths`` of a piece to take (-1: none)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        totals = best[room - lengths[:fitting]] + prices[:fitting]
        place = int(totals.argmax())
        if totals[place] > best[room - 1]:
            best[room], choice[room] = totals[place], place
        else:
            best[room] = best[room - 1]
    return best, choice


def _filled(place: int, capacity: int, lengths: np.ndarray, choice: np.ndarray, left: np.ndarray) -> dict[int, int]:
    """A configuration with the piece at ``place``: what the prices choose for the room, else the longest that fits."""
    used = {place: 1}
    room = capacity - int(lengths[place])
    while room >= lengths[0]:
        chosen = int(choice[room])
        if chosen < 0 or used.get(chosen, 0) >= left[chosen]:
            chosen = int(np.searchsorted(lengths, room, side="right")) - 1
            while chosen >= 0 and used.get(chosen, 0) >= left[chosen]:
                chosen -= 1
            if chosen < 0:
                break
        used[chosen] = used.get(chosen, 0) + 1
        room -= int(lengths[chosen])
    return used


def _relaxed(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[dict[tuple[tuple[int, int], ...], float], np.ndarray]:
    """The linear program by multiplicative weights: uses of configurations, and the last knapsack's choices."""
    covered = np.zeros(len(lengths))
    uses: dict[tuple[tuple[int, int], ...], float] = {}
    for _ in range(ROUNDS):
        prices = lengths * np.exp(-STEP * (covered - covered.min()))
        best, choice = _knapsack(lengths, prices, capacity)
        values = prices + best[capacity - lengths]
        for place in np.flatnonzero(values >= (1 - SLACK) * values.max()):
            used = _filled(int(place), capacity, lengths, choice, demand)
            times = min(demand[p] / n for p, n in used.items()) / ROUNDS
            configuration = tuple(sorted(used.items()))
            uses[configuration] = uses.get(configuration, 0.0) + times
            for p, n in configuration:
                covered[p] += n * times / demand[p]
    return uses, choice


def solve(histogram: Mapping[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations and how often to use each; together they hold every piece exactly once."""
    full = histogram.get(capacity, 0)
    plan: list[tuple[Configuration, int]] = [({capacity: 1}, full)] if full else []
    lengths = np.array(sorted(length for length, count in histogram.items() if count and length < capacity), np.int64)
    left = np.array([histogram[int(length)] for length in lengths], np.int64)
    if not len(lengths):
        return plan

    def use(configuration: Mapping[int, int], most: int) -> None:
        times = min(most, *(int(left[p]) // n for p, n in configuration.items()))
        if times:
            plan.append(({int(lengths[p]): n for p, n in configuration.items()}, times))
            for p, n in configuration.items():
                left[p] -= n * times

    total = left.sum()
    while True:
        uses, choice = _relaxed(lengths, left.copy(), capacity)
        before, due = left.sum(), 0.0
        for configuration, times in sorted(uses.items(), key=lambda item: -item[1]):
            # Fractions add up, so that configurations used less than once get their share, too.
            use(dict(configuration), int(due + times) - int(due))
            due += times
        if left.sum() <= LITTLE * total or before - left.sum() < LITTLE * before:
            break
        lengths, left = lengths[left > 0], left[left > 0]
    for place in range(len(lengths) - 1, -1, -1):  # what rounding left, longest first
        while left[place]:
            use(_filled(place, capacity, lengths, choice, left), int(left[place]))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, *, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut what is longer than ``capacity``.

    Returns the id, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  Null
    and empty texts have the end token alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    size = 4 * capacity

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        cache = word_cache(tokenizer, id_bytes)
        encoded = [b"".join(cache.look_up(text.split())) + end for text in texts]
        return pd.Series([[ids[at : at + size] for at in range(0, len(ids), size)] for ids in encoded])

    return docs.select(F.col(id_column), F.posexplode(cut(utf8(text_column))).alias("piece", "ids")).select(
        id_column,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def packed(pieces: DataFrame, capacity: int, *, id_column: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has the id, ``piece`` and ``length``; other columns are kept.
    Places in a sequence are gapless from 0.  Repeated rows each get a place.
    """
    pieces = written(pieces, "token-pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    # One entry per configuration and length: whose ranks it takes, and where they go.
    taken: dict[int, int] = {}
    sequences = 0
    entries = []
    for configuration, times in solve(histogram, capacity):
        offset = 0
        for length, each in configuration.items():
            entries.append((length, taken.get(length, 0), each, sequences, offset))
            taken[length] = taken.get(length, 0) + each * times
            offset += each * length
        sequences += times
    plan = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    edges = {int(length): (np.searchsorted(plan[0], length), np.searchsorted(plan[0], length, side="right")) for length in histogram}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        found = np.empty((2, len(lengths)), np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            first, last = edges[length]
            rank = ranks.to_numpy()[rows]
            entry = first + np.searchsorted(plan[1, first:last], rank, side="right") - 1
            nth, within = np.divmod(rank - plan[1, entry], plan[2, entry])
            found[0, rows] = plan[3, entry] + nth
            found[1, rows] = plan[4, entry] + within * length
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})

    dealt = pieces.withColumn("_random", unit_hash(id_column, "piece"))
    order = ranked(dealt, sum(histogram.values()), ["length"], "_random", [id_column, "piece"], "_rank")
    return order.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")
