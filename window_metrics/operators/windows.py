"""Event-time windows and decomposable aggregation over them.

A window is ``[b, b + size)`` for every ``b`` that is a multiple of ``period``
seconds since the Unix epoch, labelled by its end.  Size and period are free
positive integers, so windows may overlap (sliding), tile (tumbling), overlap
unevenly (size not a multiple of period) or leave gaps (size below period).

Two physical plans compute the same result:

``panes`` (default)
    Pre-aggregate each key into panes of ``gcd(size, period)`` seconds, then
    fan each pane out to the windows that hold it and merge.  Every window edge
    is a multiple of the pane width, so a pane lies wholly inside or outside a
    window.  The fan-out happens after the data has been reduced to one row per
    (key, pane), so its cost does not grow with events per pane, and a hot key
    is collapsed by partial aggregation before any shuffle ("No Pane, No Gain",
    Li et al., SIGMOD Record 2005).
    Windows of very many periods are read off running totals instead
    (``merge_panes``), so that their copies are never shuffled.
``direct``
    Fan every event out to its windows and aggregate once.  One shuffle, but
    the fan-out multiplies raw rows; kept as a cross-check of the pane plan.

Only decomposable measures are offered (count, sum, min, max); means and
rounding are derived after the merge, never averaged twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PANE = "pane_second"
WINDOW_END = "window_end"
SHAPE = "shape_index"
FIRST_END, LAST_END = "first_end", "last_end"
#: Windows that hold a pane, up to which panes are copied to each of them.
MOST_COPIES = 60
#: Window lengths in a span of time that one task handles for a key.
SPAN_WINDOWS = 8


@dataclass(frozen=True)
class WindowShape:
    """Window size and period in whole seconds."""

    size: int
    period: int

    def __post_init__(self) -> None:
        for name in ("size", "period"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
                raise ValueError(f"window {name} must be a positive whole number of seconds, got {value!r}")

    @property
    def pane(self) -> int:
        """Width of the largest panes that never straddle a window edge."""
        return math.gcd(self.size, self.period)

    @property
    def has_gaps(self) -> bool:
        return self.size < self.period


@dataclass(frozen=True)
class Measure:
    """One decomposable aggregate: ``kind`` is ``count``, ``sum``, ``min`` or ``max``."""

    name: str
    kind: str
    column: str | None = None

    def first(self) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1)).alias(self.name)
        return getattr(F, self.kind)(F.col(self.column)).alias(self.name)

    def combined(self, partial: Column) -> Column:
        return {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}[self.kind](partial)

    def merge(self) -> Column:
        return self.combined(F.col(self.name)).alias(self.name)

    def joined(self, one: Column, other: Column) -> Column:
        """Two partial results as one; null stands for no rows."""
        if self.kind in ("min", "max"):
            return {"min": F.least, "max": F.greatest}[self.kind](one, other)
        return F.coalesce(one + other, one, other)


def count_rows(name: str) -> Measure:
    return Measure(name, "count")


def total(name: str, column: str) -> Measure:
    return Measure(name, "sum", column)


def least(name: str, column: str) -> Measure:
    return Measure(name, "min", column)


def _as_long(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(int(value)).cast("long")


def end_range(second: Column, size: int | Column, period: int | Column) -> tuple[Column, Column]:
    """End seconds of the first and the last window holding epoch second ``second``.

    The windows holding ``t`` start at the multiples of ``period`` in
    ``(t - size, t]``.  Where there are none (``t`` in a gap), the first end is after the last.
    Only ``pmod`` arithmetic on longs is used, so instants before 1970 work.
    """
    size_c, period_c = _as_long(size), _as_long(period)
    first_start = (second - size_c) - F.pmod(second - size_c, period_c) + period_c
    last_start = second - F.pmod(second, period_c)
    return first_start + size_c, last_start + size_c


def window_ends(second: Column, size: int | Column, period: int | Column) -> Column:
    """Array of the end seconds of every window holding epoch second ``second``; null when there are none."""
    first, last = end_range(second, size, period)
    return F.when(first <= last, F.sequence(first, last, _as_long(period)))


def assign_windows(
    events: DataFrame,
    size: int | Column,
    period: int | Column,
    second: str = "event_second",
    out: str = WINDOW_END,
) -> DataFrame:
    """One row per (event, window holding it), with the window end in epoch seconds."""
    others = [F.col(c) for c in events.columns if c != out]
    return events.select(*others, F.explode(window_ends(F.col(second), size, period)).alias(out))


def pane_totals(events: DataFrame, keys: Sequence[str], measures: Iterable[Measure], pane: int | Column, second: str = "event_second") -> DataFrame:
    """Measures per key and pane; ``pane_second`` is the pane's first second."""
    start = F.col(second) - F.pmod(F.col(second), _as_long(pane))
    return events.groupBy(*keys, start.alias(PANE)).agg(*[m.first() for m in measures])


def _first_second(second: Column, length: int | Column) -> Column:
    """Start of the stretch of ``length`` seconds, counted from the epoch, that holds ``second``."""
    return second - F.pmod(second, _as_long(length))


def window_runs(panes: DataFrame, keys: Sequence[str], measures: Iterable[Measure], shapes: Sequence[WindowShape]) -> DataFrame:
    """Merge panes into runs of windows that hold the same ones, for every shape.

    Returns ``shape_index``, ``keys``, the ends ``first_end`` and ``last_end``
    of the run's first and last window, the ``period`` between ends, and the measures.

    The width of the panes must divide every size and period.  Time is cut into
    blocks as long as a window.  A window that ends in a block holds the last
    panes of the block before and the first ones of its own: a running total
    from the right joined to one from the left.  These change only where a pane
    enters or leaves, and all windows that end between two such seconds are
    made from one row.  Panes are shuffled once, by key and span of time, and
    those near the edge of a span go to both sides.  There are more partitions
    for more shapes, as a task sorts its panes for all of them.
    """
    keys = list(keys)
    held = Measure("_held", "max")
    measures = [*measures, held]
    names = [m.name for m in measures]
    longest = max(shape.size for shape in shapes)
    span = SPAN_WINDOWS * longest
    pane, change, enters, block = (F.col(c) for c in (PANE, "_change", "_enters", "_block"))
    size, period = F.col("_size"), F.col("_period")

    spans = F.sequence(_first_second(pane - longest, span), _first_second(pane + longest, span), _as_long(span))
    partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions")) * len(shapes)
    dealt = panes.withColumns({held.name: F.lit(1), "_span": F.explode(spans)}).repartition(partitions, *keys, "_span")
    tags = [F.struct(F.lit(i).alias(SHAPE), _as_long(s.size).alias("_size"), _as_long(s.period).alias("_period")) for i, s in enumerate(shapes)]
    tagged = dealt.select("*", F.inline(F.array(*tags)))
    sides = F.array(
        F.struct(pane.alias("_change"), F.lit(True).alias("_enters")),
        F.struct((pane + size).alias("_change"), F.lit(False).alias("_enters")),
    )
    changes = tagged.select("*", F.inline(sides)).withColumn("_block", _first_second(change, size))
    changes = changes.where(_first_second(block, span) == F.col("_span"))

    group = Window.partitionBy(*keys, "_span", SHAPE, "_block")
    forward, backward = group.orderBy("_change", "_enters"), group.orderBy(change.desc(), enters.desc())
    earlier = forward.rowsBetween(Window.unboundedPreceding, -1)
    later = backward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {f"_entered_{m.name}": m.combined(F.when(enters, F.col(m.name))).over(earlier) for m in measures}
    totals |= {f"_leaving_{m.name}": m.combined(F.when(~enters, F.col(m.name))).over(later) for m in measures}
    places = {"_after": F.lag("_change").over(forward), "_next": F.lag("_change").over(backward)}
    running = changes.withColumns(totals | places)

    def run(after: Column, until: Column, others: dict[str, Column]) -> Column:
        merged = [m.joined(F.col(f"_entered_{m.name}"), others[m.name]).alias(m.name) for m in measures]
        return F.struct(after.alias("_from"), until.alias("_until"), *merged)

    up_to_here = run(F.coalesce("_after", "_block"), change, {n: F.col(f"_leaving_{n}") for n in names})
    rest = run(change, block + size, {n: F.when(enters, F.col(n)) for n in names})
    runs = F.when(F.col("_next").isNull(), F.array(up_to_here, rest)).otherwise(F.array(up_to_here))
    filled = running.select(SHAPE, *keys, "_size", "_period", F.inline(runs)).where(F.col(held.name).isNotNull())
    first = _first_second(F.col("_from") - size, period) + period + size
    last = _first_second(F.col("_until") - size, period) + size
    ends = filled.select(SHAPE, *keys, first.alias(FIRST_END), last.alias(LAST_END), period.alias("period"), *names[:-1])
    return ends.where(F.col(FIRST_END) <= F.col(LAST_END))


def merge_panes(panes: DataFrame, keys: Sequence[str], measures: Iterable[Measure], shapes: Sequence[WindowShape]) -> DataFrame:
    """Merge panes into the windows of every shape; returns ``shape_index``, ``keys``, ``window_end`` and the measures."""
    measures = list(measures)
    ends = F.explode(F.sequence(FIRST_END, LAST_END, "period")).alias(WINDOW_END)
    return window_runs(panes, keys, measures, shapes).select(SHAPE, *keys, ends, *[m.name for m in measures])


def aggregate_windows(
    events: DataFrame,
    keys: Sequence[str],
    measures: Iterable[Measure],
    size: int | Column,
    period: int | Column,
    *,
    pane: int | Column | None = None,
    second: str = "event_second",
    plan: str = "panes",
) -> DataFrame:
    """Aggregate ``measures`` per key and window; returns ``keys``, ``window_end`` and the measures.

    Windows without events give no row.  ``size``, ``period`` and ``pane`` may
    be columns (one window shape per row, as in a settings sweep); they must
    then also be among ``keys`` so the pane step keeps them.
    """
    keys = list(keys)
    measures = list(measures)
    if plan == "direct":
        fanned = assign_windows(
            events.select(*keys, second, *[m.column for m in measures if m.column]), size, period, second
        )
        return fanned.groupBy(*keys, WINDOW_END).agg(*[m.first() for m in measures])
    if plan != "panes":
        raise ValueError(f"unknown window plan {plan!r}")
    if pane is None:
        if isinstance(size, Column) or isinstance(period, Column):
            raise ValueError("pane width is needed when size or period vary by row")
        pane = math.gcd(int(size), int(period))
    panes = pane_totals(events, keys, measures, pane, second)
    fixed = not isinstance(size, Column) and not isinstance(period, Column)
    if fixed and size > MOST_COPIES * period:
        return merge_panes(panes, keys, measures, [WindowShape(int(size), int(period))]).drop(SHAPE)
    fanned = panes.select(*keys, F.explode(window_ends(F.col(PANE), size, period)).alias(WINDOW_END), *[m.name for m in measures])
    return fanned.groupBy(*keys, WINDOW_END).agg(*[m.merge() for m in measures])
