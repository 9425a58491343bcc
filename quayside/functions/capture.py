"""Key-colon-number capture from message text, and the fixed-slot text
packing that ingest uses between capture and typing.

The capture is a pattern match, not a JSON parser: it needs no valid JSON,
matches a key at any depth and takes the first match.  A minus sign, a
quote or a blank before the colon means no capture, and an exponent cuts
the number at the 'E'.  Use ``json.decode_json`` for new message formats.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def capture_pattern(key: str) -> str:
    """Regex capturing the digits-and-dots run after ``"key":`` and optional
    white space."""
    return '"' + re.escape(key) + r'":\s*([0-9.]+)'


def capture_number(text: Column, key: str) -> Column:
    """The first digits-and-dots run after ``"key":``; '' when there is none
    or the text is NULL."""
    return F.coalesce(F.regexp_extract(text, capture_pattern(key), 1), F.lit(""))


def extract_numeric_fields(df: DataFrame, text_col: str, keys: Sequence[str],
                           keep: Sequence[str] = ()) -> DataFrame:
    """One string column per key holding its capture (see ``capture_number``).

    The captures are computed once per row, behind a one-row generator, so
    that typing and filters downstream read plain columns instead of
    repeating the pattern match."""
    text = F.col(text_col)
    caught = df.select(*keep, text_col, F.inline(F.array(F.struct(
        F.struct(*[capture_number(text, k).alias(k) for k in keys]).alias("__c")))))
    return caught.select(*keep, *[F.col("__c")[k].alias(k) for k in keys])


def pack_fields(columns: Sequence[str], sep: str = " ") -> Column:
    """Join fields with ``sep`` in order; a NULL becomes '' so that every
    field keeps its slot."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def unpack_fields(packed: Column, names: Sequence[str], sep: str = " ") -> list[Column]:
    """Split packed text back into named fields by position; a slot missing
    after the split is NULL."""
    parts = F.split(packed, re.escape(sep))
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]
