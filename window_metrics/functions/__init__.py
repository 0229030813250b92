"""Column expressions shared by batch and streaming jobs."""

from window_metrics.functions.json_fields import (
    is_json_integer,
    is_json_string,
    is_utf8,
    json_integer,
    json_number,
    json_string,
    parse_object,
    payload_text,
)
from window_metrics.functions.numbers import required, round_hundredths, translation_speed
from window_metrics.functions.timestamps import (
    epoch_second,
    is_valid_event_time,
    parse_event_time,
    window_label,
)

__all__ = [
    "epoch_second",
    "is_json_integer",
    "is_json_string",
    "is_utf8",
    "is_valid_event_time",
    "json_integer",
    "json_number",
    "json_string",
    "parse_event_time",
    "parse_object",
    "payload_text",
    "required",
    "round_hundredths",
    "translation_speed",
    "window_label",
]
