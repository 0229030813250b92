"""Sliding-window delivery metrics over translation events, on Spark.

One set of DataFrame transforms serves batch files, message tables and
Structured Streaming:

* ``functions``  - column expressions: event-time parsing, window labels,
  rounding, typed JSON field access.
* ``operators``  - DataFrame -> DataFrame steps: status filter, window
  assignment, pane-based window aggregation, metrics, payload validation.
* ``sources``    - reading and writing tables, JSON lines and message payloads.
* ``streaming``  - the same metrics as stateful streaming queries with
  watermarks and checkpoints.
* ``plans``      - ready-made queries and jobs that wire the pieces together.
"""

from window_metrics.schema import (
    CLIENT_METRICS_SCHEMA,
    DELIVERED,
    EVENT_SCHEMA,
    MOVING_AVERAGE_SCHEMA,
)

__all__ = ["CLIENT_METRICS_SCHEMA", "DELIVERED", "EVENT_SCHEMA", "MOVING_AVERAGE_SCHEMA"]
