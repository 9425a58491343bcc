"""Typing captured number text the way ingest does.

Casts are written so that the result is the same whether the session runs
with strict (ANSI) or lenient casts: nothing here can raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_from_capture(capture: Column) -> Column:
    """32-bit integer from a digits-and-dots capture.

    NULL unless the capture is non-empty with at most one dot; otherwise the
    digits before the dot (none meaning 0), NULL when they do not fit.
    So '41.9' gives 41, '.5' gives 0 and '1.2.3' or '3000000000' give NULL.
    """
    dots = F.length(capture) - F.length(F.regexp_replace(capture, r"\.", ""))
    whole = F.concat(F.lit("0"), F.substring_index(capture, ".", 1))
    ok = capture.isNotNull() & (F.length(capture) > 0) & (dots <= 1) \
        & capture.rlike(r"^[0-9.]+$")
    return F.when(ok, whole.try_cast("int"))


def float_from_capture(capture: Column) -> Column:
    """Single-precision float read from a decimal capture, rounded to the
    nearest float; NULL when empty or not a number ('1.2.3', '.')."""
    return F.when(capture.rlike(r"^[0-9]*\.?[0-9]*$") & capture.rlike("[0-9]"),
                  capture.try_cast("float"))


def in_range(value: Column, low: int, high: int) -> Column:
    """``value`` when it lies within [low, high], else NULL."""
    return F.when(value.between(low, high), value)
