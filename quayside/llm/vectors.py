"""Exact nearest vectors by inner product, over a bit-sliced index.

Vectors are quantised to whole numbers and stored in blocks as bit slices:
one bitmap over the block's rows for each bit of each component.  A query
adds the slices, shifted by the bits of its own components, with bitmap
arithmetic, which gives every row's score in slices.  The best rows are then
selected from the most significant slice downward; rows that tie at the
boundary are resolved by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import read_table, work_folder

SCALE = 1024
BLOCK_ROWS = 32_768
QUERY_ROWS = 1_024


def to_slices(values: np.ndarray, width: int) -> np.ndarray:
    """Two's complement bit slices of integers [rows, components]: words of
    64 rows as [components, width, words]."""
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((rows, values.shape[1]), np.int64)
    padded[:len(values)] = values
    bits = [np.packbits((padded.T >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(width)]
    return np.ascontiguousarray(np.stack(bits, axis=1)).view(np.uint64)


def add_slices(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two's complement slices [..., width, words], one bit wider."""
    width = a.shape[-2]
    out = np.empty((*a.shape[:-2], width + 1, a.shape[-1]), np.uint64)
    carry = np.zeros_like(a[..., 0, :])
    for i in range(width + 1):
        x, y = a[..., min(i, width - 1), :], b[..., min(i, width - 1), :]  # the sign extends upward
        either = x ^ y
        out[..., i, :] = either ^ carry
        carry = x & y | either & carry
    return out


def _widen(a: np.ndarray, width: int, shift: int = 0) -> np.ndarray:
    out = np.empty((width, a.shape[-1]), np.uint64)
    out[:shift] = 0
    out[shift:shift + len(a)] = a
    out[shift + len(a):] = a[-1]
    return out


def score_slices(slices: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, int]:
    """Slices of each row's inner product with ``query``, less the returned constant.

    Negative components add the complement, -x - 1, whose missing ones are
    the same for all rows and make up the constant.
    """
    total, constant = None, 0
    size = np.abs(query)
    for bit in range(int(size.max()).bit_length() - 1, -1, -1):
        chosen = np.flatnonzero(size >> bit & 1)
        constant += int((query[chosen] < 0).sum()) << bit
        if not len(chosen):
            continue
        terms = slices[chosen] ^ np.where(query[chosen] < 0, np.uint64(2**64 - 1), np.uint64(0))[:, None, None]
        while len(terms) > 1:  # add in pairs
            if len(terms) % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:1])])
            terms = add_slices(terms[::2], terms[1::2])
        if total is None:
            total = _widen(terms[0], len(terms[0]) + bit, bit)
        else:
            width = max(len(total), len(terms[0]) + bit)
            total = add_slices(_widen(total, width), _widen(terms[0], width, bit))
    return (np.zeros((1, slices.shape[-1]), np.uint64) if total is None else total), constant


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def select_top(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows surely among the ``k`` highest scores, and those that tie for
    the remaining places, from the most significant slice downward."""
    sure, open_rows = np.zeros_like(allowed), allowed
    for i in range(len(scores) - 1, -1, -1):
        high = ~scores[i] if i == len(scores) - 1 else scores[i]  # the top slice holds the sign
        ones = open_rows & high
        found = int(np.bitwise_count(sure | ones).sum())
        if found > k:
            open_rows = ones
        else:
            sure, open_rows = sure | ones, open_rows & ~high
            if found == k:
                return _rows(sure), np.zeros(0, np.int64)
    return _rows(sure), _rows(open_rows)


def top_rows(slices: np.ndarray, ids: np.ndarray, query_id: int, query: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
    """Id and score of the block's ``k`` best rows other than the query's own."""
    allowed = np.zeros(slices.shape[-1] * 64, np.uint8)
    allowed[:len(ids)] = ids != query_id
    scores, constant = score_slices(slices, query)
    sure, ties = select_top(scores, np.packbits(allowed, bitorder="little").view(np.uint64), k)
    ties = ties[np.argsort(ids[ties], kind="stable")][:k - len(sure)]
    for row in np.concatenate([sure, ties]).astype(int).tolist():
        bits = (scores[:, row // 64] >> np.uint64(row % 64) & np.uint64(1)).tolist()
        yield int(ids[row]), sum(b << i for i, b in enumerate(bits)) - (bits[-1] << len(bits)) + constant


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) for each component; null if the vector is null or
    empty, or if a component is null, infinite or not a number."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(numbers, lambda x: F.floor(x * scale).cast("long")))


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Bit-sliced index of ``vectors`` (vec_id, v), written to the shared
    folder: one row per block with its ids and slices."""
    spark = vectors.sparkSession
    path = work_folder(spark, "bit-slices")
    blocks = max(1, -(-vectors.count() // block_rows))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.array(rows["v"].tolist(), np.int64)
        width = int(max(values.max(), -values.min() - 1, 0)).bit_length() + 1
        return pd.DataFrame({"dimensions": [values.shape[1]], "width": [width],
                             "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "slices": [to_slices(values, width).tobytes()]})

    (vectors.withColumn("block", F.floor(F.rand(17) * blocks)).withColumn("dimensions", F.size("v"))
     .groupBy("block", "dimensions").applyInPandas(build, "dimensions int, width int, ids binary, slices binary")
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 10, scale: int = SCALE, block_rows: int = BLOCK_ROWS,
                    query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` highest inner products for each query (query_id, rank,
    vec_id, score), exact for the quantised vectors; ties go to smaller ids.

    Both tables have the two named columns.  A row with the query's own id
    is no candidate, nor is one with another number of components.  Unusable
    vectors take no part (see ``quantised``); rows with a null id neither.
    Repeated rows are all candidates; a repeated query is answered once, for
    its smallest vector.  Scores must fit 64 bits.

    Each block of the index meets each block of queries in one task.
    """
    def usable(df):
        return df.select(F.col(id_col).cast("long").alias("vec_id"), quantised(F.col(vector_col), scale).alias("v")).where(
            "vec_id IS NOT NULL AND v IS NOT NULL")

    index = build_index(usable(vectors), block_rows)
    asked = usable(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    parts = max(1, -(-asked.count() // query_rows))
    blocks = [r.block for r in index.select("block").collect()]  # one number per block
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.lit(blocks).cast("array<bigint>")))
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(block: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in block.itertuples():
            ids = np.frombuffer(row.ids, np.int64)
            slices = np.frombuffer(row.slices, np.uint64).reshape(row.dimensions, row.width, -1)
            for query_id, v in zip(some["vec_id"].tolist(), some["v"]):
                if len(v) == row.dimensions:
                    out += [(query_id, *x) for x in top_rows(slices, ids, query_id, np.asarray(v, np.int64), k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = spread.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
