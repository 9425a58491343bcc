"""Message bytes to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column | str) -> Column:
    """Decode message bytes as UTF-8, replacing each invalid byte sequence
    with U+FFFD; a NULL value stays NULL."""
    return F.make_valid_utf8(F.col(value).cast("string") if isinstance(value, str)
                             else value.cast("string"))


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def fold_case(text: Column) -> Column:
    """Case-fold text for case-insensitive comparison: lower case, the sharp s
    as 'ss' and the final sigma as any other."""
    return F.translate(F.replace(F.lower(text), F.lit("ß"), F.lit("ss")), "ς", "σ")
