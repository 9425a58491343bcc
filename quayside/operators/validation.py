"""Validating loads: accept rows that satisfy a table's constraints and
quarantine the rest with a reason, instead of failing the whole load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import work_folder


def load_checked(df: DataFrame, key: str, ranges: Mapping[str, tuple[int, int]],
                 not_null: Sequence[str] | None = None) -> DataFrame:
    """All input rows with ``reason``: NULL when accepted, else the first of
    'duplicate_key' (a non-NULL key found in more than one row; every such
    row is refused since none is first), 'null_value' and 'out_of_range'.

    Repeated keys are counted before the shuffle and stored; only this small
    table is joined back.  Since both sides of that join are then plain rows,
    adaptive execution can split a key that very many rows share.  Rows with a
    NULL key match nothing and are dealt out evenly.
    """
    required = list(not_null) if not_null is not None else list(df.columns)
    path = work_folder(df.sparkSession, "repeated-keys")
    (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__copies")).where("__copies > 1")
     .select(F.col(key).alias("__dup_key"), F.lit(0).cast("long").alias("__dup")).write.parquet(path))
    repeated = df.sparkSession.read.parquet(path)
    dealt = df.withColumn("__deal", F.when(F.col(key).isNull(), F.monotonically_increasing_id()).otherwise(0))
    flagged = dealt.join(repeated, (dealt[key] == repeated["__dup_key"]) & (dealt["__deal"] == repeated["__dup"]), "left")
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    outside = F.lit(False)
    for c, (lo, hi) in ranges.items():
        outside = outside | ~F.col(c).between(lo, hi)
    reason = (F.when(F.col("__dup").isNotNull(), "duplicate_key")
              .when(any_null, "null_value")
              .when(outside, "out_of_range"))
    return flagged.select(*df.columns, reason.alias("reason"))


def key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Keys found in two or more rows, with the row count (copies) and the
    number of distinct rows among them (variants, NULL equal to NULL)."""
    rows = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("__n"))
    return (rows.groupBy(key)
            .agg(F.sum("__n").cast("long").alias("copies"),
                 F.count(F.lit(1)).cast("long").alias("variants"))
            .where(F.col("copies") >= 2))
