"""Versioned tables kept as an append-only log.

Each refresh appends rows stamped with a version; readers take, per key,
the row with the highest (version, tiebreak).  This gives replace-by-key
semantics on plain files, and compaction writes that view to a new
location without touching the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stamp_version(df: DataFrame, version: int | Column, name: str = "UpdateVersion") -> DataFrame:
    """Add one version value, the same for every row of a run."""
    v = version if isinstance(version, Column) else F.lit(int(version))
    return df.withColumn(name, v.cast("long"))


def stamp_ingest_time(df: DataFrame, at, name: str = "timestamp") -> DataFrame:
    """Add the ingest clock ``at`` (a UTC datetime or Column), truncated to
    whole seconds, as a wall-clock TIMESTAMP_NTZ."""
    if isinstance(at, Column):
        return df.withColumn(name, F.date_trunc("second", at).cast("timestamp_ntz"))
    naive = at.replace(microsecond=0, tzinfo=None)
    return df.withColumn(name, F.lit(naive).cast("timestamp_ntz"))


_FIXED = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
          T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FIXED) or (isinstance(dtype, T.DecimalType) and dtype.precision <= 18)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None, unique_order: bool = False) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (compared left to
    right).  A partial then final aggregate: each task pre-reduces its own
    rows, so a hot key costs no more than any other.  The struct-valued
    buffer makes Spark run it as a sort-based aggregate (each task sorts its
    rows by key, spilling as needed).  When ``unique_order`` promises that
    the single order column never ties within a key and every column is
    fixed-width, each column is taken by its own ``max_by`` instead, which
    Spark runs as a hash aggregate."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    if unique_order and len(order) == 1 and all(_fixed_width(types[c]) for c in [*cols, *order]):
        (o,) = order
        picks = [(F.max(o) if c == o else F.max_by(c, o)).alias(c) for c in cols]
        return df.groupBy(*keys).agg(*picks).select(*keys, *cols)
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("__best")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the least ``order`` tuple."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*cols), F.struct(*order)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("__best")[c].alias(c) for c in cols])


def as_of(df: DataFrame, keys: Sequence[str], version: str, tiebreak: str,
          at: int) -> DataFrame:
    """The versioned table as it stood at version ``at``."""
    return latest_per_key(df.where(F.col(version) <= F.lit(at)), keys, [version, tiebreak])


def version_changes(df: DataFrame, key: str, version: str, tiebreak: str,
                    value: str) -> DataFrame:
    """Per key and run, the value, the previous run's value and the change.

    The log holds one row per key and run, so a key's history is small;
    exact repeated rows are dropped first."""
    runs = df.dropDuplicates()
    w = Window.partitionBy(key).orderBy(version, tiebreak)
    prev = F.lag(value).over(w)
    return runs.select(key, version, tiebreak, value, prev.alias("previous_income"),
                       (F.col(value) - prev).alias("change"))


def compact(log: DataFrame, keys: Sequence[str], order: Sequence[str], target: str,
            columns: Sequence[str] | None = None) -> None:
    """Write the latest row per key of a change log to a new location.

    A keyed table kept as an append-only change log is merged on read by
    ``latest_per_key``; compaction materializes that merge so readers scan
    one row per key, and later batches are merged on top of it.  The log is
    left intact."""
    latest_per_key(log, keys, order, columns).write.parquet(target)
