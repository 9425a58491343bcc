"""Grouped aggregates.  All are partial-then-final hash aggregates: every
task reduces its rows before the shuffle, so a hot group sends one partial
row per task rather than its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL.  NaN is kept: unlike
    ``dropna``, only NULL counts as missing."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def conform_schema(df: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and cast in one projection: ``mapping`` maps each
    output name to (input column, SQL type).  Casts never raise, whatever
    the session's cast setting: a value that does not fit becomes NULL."""
    return df.select(*[F.col(src).try_cast(dtype).alias(name)
                       for name, (src, dtype) in mapping.items()])


def grouped_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Unrounded mean of ``value`` per key as a double, NULL values skipped.

    Decimal inputs are summed exactly before the single division, so the
    mean does not depend on row order or partitioning."""
    return df.groupBy(*keys).agg(F.avg(value).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     quantiles: dict[str, float], count_name: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate percentiles per key.

    ``percentile_approx`` keeps a mergeable summary per task; with
    ``accuracy`` a, each estimate is a value of the group whose rank is
    within n/a of the exact rank."""
    probs = list(quantiles.values())
    est = F.percentile_approx(value, probs, accuracy).alias("__q")
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(count_name), est)
    return out.select(*keys, count_name,
                      *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(quantiles)])


def approx_distinct(column: str, relative_error: float = 0.01):
    """HyperLogLog++ distinct count.  A requested error of 1% gives 2^14
    registers, a standard error of 0.86%, so the estimate is within 2% of
    the exact count with probability about 0.98; the sketch per group and
    task is a fixed 12 KiB whatever the input size."""
    return F.approx_count_distinct(column, relative_error)
