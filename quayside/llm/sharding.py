"""Cut a table into shards along a Hilbert curve.

Several columns are quantised and combined into their place on a Hilbert
curve.  Rows close on the curve are close in every column, so each shard
covers a narrow range of all of them, and readers that filter on any can
skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import read_table, work_folder

BITS = 5
SHARDS = 40


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Place of each cell on the Hilbert curve through a grid with 2**bits
    cells a side, by Skilling's method (AIP Conf. Proc. 707, 2004)."""
    axes = [np.asarray(x, np.int64).copy() for x in cells]
    for bit in range(bits - 1, 0, -1):  # undo the rotations of each level
        low = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flip) >> bit & 1)
    return index


def _with_numbers(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add each dimension as a number, ``__d0`` and so on.  Texts are numbered
    in the order of their different values, which are sorted by range and
    written to the shared folder."""
    types = dict(df.dtypes)
    for i, column in enumerate(dimensions):
        if types[column] != "string":
            df = df.withColumn(f"__d{i}", F.col(column).cast("double"))
            continue
        path = work_folder(df.sparkSession, "values")
        values = df.select(F.col(column).alias("__value")).where("__value IS NOT NULL").distinct()
        (values.repartitionByRange("__value").sortWithinPartitions("__value")
         .withColumn(f"__d{i}", F.monotonically_increasing_id().cast("double")).write.parquet(path))
        df = df.join(df.sparkSession.read.parquet(path), F.col(column) == F.col("__value"), "left").drop("__value")
    return df


def with_curve(df: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> DataFrame:
    """Add ``curve``, the row's place on the curve through ``dimensions``.

    Each dimension is cut at its approximate quantiles over all rows, so
    that its cells hold about equally many.  Nulls lie in the first cell.
    """
    numbered, numbers = _with_numbers(df, dimensions), [f"__d{i}" for i in range(len(dimensions))]
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    row = numbered.agg(*[F.percentile_approx(x, steps, 1000).alias(x) for x in numbers]).first()
    bounds = [np.array(q or [], float) for q in row]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = [np.where(values.iloc[:, i].isna(), 0, np.searchsorted(b, values.iloc[:, i].to_numpy(float)))
                 for i, b in enumerate(bounds)]
        return pd.Series(hilbert_index(cells, bits))

    return numbered.withColumn("curve", place(F.struct(*numbers))).drop(*numbers)


def shard_by_curve(df: DataFrame, dimensions: Sequence[str], id_col: str, shards: int = SHARDS,
                   bits: int = BITS) -> DataFrame:
    """Number all rows along the curve and cut them into equal runs.

    Adds ``curve``, ``shard`` (from 0) and ``slot``, the row's place in its
    shard, from 0 without gaps; shard sizes differ by one row at most.
    Equal places are ordered by ``id_col``, repeated rows at random.  Columns
    of these names are replaced.  With fewer rows than shards, some stay empty.

    Rows are sorted by range, so that no task needs more than its part, and
    written to the shared folder; only the row count of each part is summed.
    """
    spark = df.sparkSession
    path = work_folder(spark, "curve")
    placed = with_curve(df.drop("curve", "shard", "slot"), dimensions, bits).withColumn("__tie", F.rand(3))
    order = ["curve", id_col, "__tie"]
    (placed.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("__at", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("__part", F.shiftright("__at", 33))
    parts = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
                          F.sum("__n").over(Window.partitionBy(F.lit(0))).alias("__all"))
    row = f"(__before + (__at & {(1 << 33) - 1}))"
    return (stored.join(F.broadcast(starts), "__part")  # one row for each part of the sort
            .withColumn("shard", F.expr(f"CAST({row} * {shards} DIV __all AS INT)"))
            .withColumn("slot", F.expr(f"{row} - (shard * __all + {shards - 1}) DIV {shards}"))
            .drop("__part", "__before", "__all", "__at", "__tie"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards by source, language and size."""
    text = F.encode(F.col("text"), "UTF-8")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return shard_by_curve(docs, ["source", "lang", "size"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
