"""Cluster vectors around centroids, in whole numbers and so exactly.

The distances of a vector to all centroids follow from its inner products
with them.  These are stored with the vector.  When centroids move, a product
changes only by the components that changed, so each round adds those changes
to the stored products and picks the nearest centroid again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.vectors import quantised
from quayside.session import read_table, work_folder

_STATE = "vec_id long, v array<long>, products array<long>, cluster int, distance long"


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel())


def reassign(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Move the centroids of ``state`` from ``before`` to ``after``: bring the
    stored products up to date and assign each vector to the nearest one."""
    moves = after - before
    lengths = (after ** 2).sum(axis=1)

    def move(batches):
        for batch in batches:
            v = _matrix(batch.column("v"), batch.num_rows)
            products = _matrix(batch.column("products"), batch.num_rows).copy()
            for c in np.flatnonzero(moves.any(axis=1)):
                changed = np.flatnonzero(moves[c])
                products[:, c] += v[:, changed] @ moves[c, changed]
            beyond = lengths - 2 * products  # squared distance less the vector's own length
            nearest = beyond.argmin(axis=1)  # the first of equal ones
            distance = (v ** 2).sum(axis=1) + beyond[np.arange(len(v)), nearest]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), _lists(products), pa.array(nearest.astype(np.int32)),
                 pa.array(distance)], names=["vec_id", "v", "products", "cluster", "distance"])

    return state.mapInArrow(move, _STATE)


def first_centroids(kept: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in that order."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.where("vec_id IS NOT NULL").orderBy(place, "v").limit(k).select("v").collect()
    return np.array([r.v for r in rows], np.int64)


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors."""
    sums = state.select("cluster", F.posexplode("v").alias("place", "x")).groupBy("cluster", "place").agg(
        F.sum("x").alias("total"), F.count(F.lit(1)).alias("n")).collect()  # a row per centroid and component
    out = centroids.copy()
    for row in sums:
        out[row.cluster, row.place] = row.total // row.n
    return out


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 40,
                    rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 0) -> DataFrame:
    """Lloyd's algorithm over floor(scale * x): vec_id, cluster, distance
    (squared), cluster_inertia, inertia and centroid_sha256 for each vector.

    Vectors that are null, hold a null or non-finite component or don't have
    ``dimensions`` components are left out.  Ties go to the smaller cluster
    number, and a centroid without vectors stays.  Rows without an id are
    clustered but start no centroid; repeated rows all count.  With fewer than
    ``k`` vectors there are as many centroids as vectors; without any, the
    result is empty.  Squared distances must fit 64 bits.

    Only centroids and their sums, ``k`` rows, pass through the driver.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "clusters")
    kept = vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantised(F.col(vector_col), scale).alias("v")).where(
        F.size("v") == dimensions)
    centroids = first_centroids(kept, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    state = kept.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    before = np.zeros_like(centroids)
    for number in range(rounds + 1):
        path = f"{folder}/{number}"
        reassign(state, before, centroids).write.parquet(path)
        state = spark.read.parquet(path)
        before = centroids
        if number < rounds:
            centroids = moved_centroids(state, centroids)
            if (centroids == before).all():
                break
    within = {r.cluster: r.total for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = spark.createDataFrame(
        [(c, total, sum(within.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, total in within.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the embeddings."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), seed=2)
