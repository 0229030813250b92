"""Stateful window aggregation on a stream, emitted once per window when it closes.

The watermark is the latest event time seen minus the allowed delay.  A
window is emitted, and its state dropped, once its end is at or before the
watermark; a row arriving later counts only in its windows that are still
open.  The plan depends on the window shape so that Spark's own windowing
keeps those semantics and its cost stays flat:

* size a multiple of period (sliding, including very wide windows): each
  event is copied to ``t, t + period, ..., t + size - period`` and the copies
  fall in tumbling windows of ``period``; the tumbling window of copy ``j`` is
  exactly the ``j``-th sliding window of ``t``.  The watermark is put on the
  copies with ``size - period`` added to the delay, which equals the event
  watermark.  This avoids Spark's sliding-window expansion, whose cost grows
  with the number of windows per event.
* size below period (gaps): tumbling windows of ``period`` offset by ``size``
  end exactly where the gapped windows end; events in gaps are filtered out
  after the watermark, so they still advance it and close earlier windows.
* otherwise (tumbling, or sliding by a period that does not divide the size):
  ``window(time, size, period)``.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.functions.timestamps import epoch_second
from window_metrics.operators.windows import WINDOW_END, Measure, WindowShape

_SHIFTED = "shifted_event_time"
_WINDOW = "time_window"


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def stream_window_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    measures: Iterable[Measure],
    size: int,
    period: int,
    delay_seconds: int = 0,
    *,
    time: str = "event_time",
) -> DataFrame:
    """Aggregate ``measures`` per key and window of a streaming DataFrame.

    Returns ``keys``, ``window_end`` (epoch seconds) and the measures, in
    append mode: each (key, window) row appears once, after the window closed.
    ``delay_seconds`` is how late, in event time, a row may arrive and still
    count.
    """
    shape = WindowShape(int(size), int(period))
    if delay_seconds is None or int(delay_seconds) < 0:
        raise ValueError("delay_seconds must be zero or positive")
    delay = int(delay_seconds)
    keys = list(keys)
    measures = list(measures)
    inputs = [m.column for m in measures if m.column]

    if shape.size % shape.period == 0 and shape.size > shape.period:
        copies = shape.size // shape.period
        slot = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        shifted = events.select(*keys, *inputs, time, slot.alias("_slot")).select(
            *keys,
            *inputs,
            F.timestamp_add("SECOND", F.col("_slot") * F.lit(shape.period), F.col(time)).alias(_SHIFTED),
        )
        timed = shifted.withWatermark(_SHIFTED, _seconds(delay + shape.size - shape.period))
        window = F.window(_SHIFTED, _seconds(shape.period))
    elif shape.has_gaps:
        timed = events.withWatermark(time, _seconds(delay))
        in_window = F.pmod(epoch_second(F.col(time)), F.lit(shape.period)) < F.lit(shape.size)
        timed = timed.where(in_window)
        window = F.window(time, _seconds(shape.period), _seconds(shape.period), _seconds(shape.size))
    else:
        timed = events.withWatermark(time, _seconds(delay))
        window = F.window(time, _seconds(shape.size), _seconds(shape.period))

    aggregated = timed.groupBy(*keys, window.alias(_WINDOW)).agg(*[m.first() for m in measures])
    return aggregated.select(
        *keys,
        epoch_second(F.col(f"{_WINDOW}.end")).alias(WINDOW_END),
        *[m.name for m in measures],
    )
