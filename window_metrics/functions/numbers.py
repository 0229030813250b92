"""Numeric helpers: fail-fast checks, translation speed and metric rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def required(value: Column, message: str) -> Column:
    """``value``, or a query failure with ``message`` when it is null.

    Used for fields a job cannot do without; the check holds with ANSI mode on
    or off because the inputs are produced by ``try_`` functions.
    """
    return F.coalesce(value, F.raise_error(F.lit(message)))


def translation_speed(nr_words: Column, duration: Column) -> Column:
    """Words per second of one translation; null when words are missing or duration is null or 0."""
    return F.try_divide(nr_words.cast("double"), duration.cast("double"))


def round_hundredths(value: Column) -> Column:
    """Round a double to two decimals, half to even on its exact binary value.

    ``0.125`` (exactly representable) gives ``0.12`` and ``2.675`` (stored just
    below) gives ``2.67``.  ``format_number`` with a pattern rounds the exact
    binary expansion half-even, which ``round`` and ``bround`` do not.
    """
    return F.call_function("format_number", value, F.lit("0.00")).cast("double")
