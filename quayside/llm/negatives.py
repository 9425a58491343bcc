"""Hard negatives for contrastive training, exact over all vectors.

A hard negative of an anchor and one of its positives is a row of another
label whose score comes close to the positive's.  Vectors are cut into
segments, and each segment's mean and deviation are stored.  For two vectors,
the product of the means plus or minus that of the deviations, times the
segment's length, bounds what the segment adds to their inner product.  Coarse
segments rule out pairs first, finer ones more of them, and only the rest is
scored exactly.

Rows are packed into blocks.  Each block of anchors meets each block of rows
in a join, so that neither table is gathered anywhere.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.vectors import quantised
from quayside.session import work_folder

# Segments per vector, from coarse to fine.
SEGMENTS = (8, 32)
BLOCK_ROWS, ANCHOR_ROWS = 16_384, 2_048
# Anchors and rows compared at once: bounds a worker's memory.
_ANCHORS, _ROWS = 512, 2_048
_FOUND = "anchor_id long, place int, vec_id long, score long"


def segment_summary(v: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length:
    plain products of these then bound the inner product."""
    edges = np.linspace(0, v.shape[1], min(segments, v.shape[1]) + 1).astype(int)
    size, v = np.diff(edges), v.astype(np.float64)
    total = np.add.reduceat(v, edges[:-1], axis=1)
    spread = np.add.reduceat((v - np.repeat(total / size, size, axis=1)) ** 2, edges[:-1], axis=1)
    return (total / np.sqrt(size)).astype(np.float32), np.sqrt(spread).astype(np.float32)


def pack_rows(rows: DataFrame, size: int, label: str) -> DataFrame:
    """Pack rows (vec_id, label, v, and maybe scores) into blocks of up to
    ``size`` rows with their segment summaries, written to the shared folder:
    block, dimensions, data."""
    def pack(batches):
        held, count = [], 0

        def flush():
            both = pa.Table.from_batches(held).to_pandas().sort_values("vec_id", kind="stable")
            for dimensions, own in both.groupby(both["v"].map(len)):
                v = np.stack(own["v"].to_numpy())
                arrays = {"ids": own["vec_id"].to_numpy(), "labels": own["label"].to_numpy(),
                          "v": v.astype(np.promote_types(np.min_scalar_type(v.min()), np.min_scalar_type(v.max())))}
                if "scores" in own:
                    arrays["scores"] = np.stack(own["scores"].to_numpy())
                for s in SEGMENTS:
                    arrays[f"mean{s}"], arrays[f"deviation{s}"] = segment_summary(v, s)
                data = io.BytesIO()
                np.savez(data, **arrays)
                yield pa.RecordBatch.from_arrays([pa.array([dimensions], pa.int32()), pa.array([data.getvalue()])],
                                                 names=["dimensions", "data"])
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size - count)
                held.append(part)
                count += part.num_rows
                batch = batch.slice(part.num_rows)
                if count == size:
                    yield from flush()
                    held, count = [], 0
        if count:
            yield from flush()

    path = work_folder(rows.sparkSession, label)
    rows.mapInArrow(pack, "dimensions int, data binary").withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all of ``b``."""
    largest = float(np.abs(a.astype(np.float64)).max()) * float(np.abs(b.astype(np.float64)).max()) * a.shape[1]
    kind = np.float64 if largest < 2 ** 53 else np.int64  # floating point is exact up to there, and faster
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def best_in_windows(asked: dict, rows: dict, low: np.ndarray, high: np.ndarray, k: int,
                    other_labels: bool) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows for each anchor and window of scores, low to high
    (both [anchors, windows]): anchor, window, row and score.  Ties go to
    earlier rows.  More than ``k`` may come back, but no better one is missing."""
    out, least = [], low.copy()  # least: no lower score can still be among the k best
    size = [float(np.linalg.norm(x["v"].astype(np.float64), axis=1).max()) for x in (asked, rows)]
    slack = 1 + 1e-5 * size[0] * size[1]  # for the rounding of the stored summaries
    for start in range(0, len(rows["ids"]), _ROWS):
        some = {name: x[start:start + _ROWS] for name, x in rows.items()}
        at = np.arange(len(some["ids"]))
        alive = asked["ids"][:, None] != some["ids"]
        if other_labels:
            alive &= asked["labels"][:, None] != some["labels"]
        for s in SEGMENTS:
            means = asked[f"mean{s}"] @ some[f"mean{s}"][at].T
            spreads = asked[f"deviation{s}"] @ some[f"deviation{s}"][at].T + slack
            alive &= (means + spreads >= least.min(axis=1)[:, None]) & (means - spreads <= high.max(axis=1)[:, None])
            left = alive.any(axis=0)
            at, alive = at[left], alive[:, left]
        if not len(at):
            continue
        scores = exact_scores(asked["v"], some["v"][at])
        for w in range(low.shape[1]):
            fits = alive & (scores >= least[:, w, None]) & (scores <= high[:, w, None])
            anchor, row = np.nonzero(fits)
            order = np.lexsort((row, -scores[anchor, row], anchor))
            anchor, row = anchor[order], row[order]
            place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
            last = place == k - 1
            least[anchor[last], w] = scores[anchor[last], row[last]]
            anchor, row = anchor[place < k], row[place < k]
            out.append((anchor, np.full(len(anchor), w), start + at[row], scores[anchor, row]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 4


def _search(anchors: DataFrame, index: DataFrame, k: int, windows, other_labels: bool) -> DataFrame:
    """The ``k`` best rows of the index for each anchor and window: anchor_id,
    place (the window's number), vec_id, score, rank."""
    slots = max(1, index.count())
    slot = F.expr(f"pmod(xxhash64(block), {slots}L)").alias("slot")
    every = F.expr(f"explode(sequence(0L, {slots - 1}L))").alias("slot")
    pairs = anchors.select("dimensions", F.col("data").alias("asked"), every).join(
        index.select("dimensions", "data", slot), ["slot", "dimensions"]).select("asked", "data")

    def search(batches):
        for batch in batches:
            for asked, data in zip(batch.column("asked"), batch.column("data")):
                with np.load(io.BytesIO(asked.as_py())) as a, np.load(io.BytesIO(data.as_py())) as b:
                    asked_all, rows_all = dict(a), dict(b)
                for asked, rows in _groups(asked_all, rows_all, other_labels):
                    anchor, window, row, score = best_in_windows(asked, rows, *windows(asked), k, other_labels)
                    found = pd.DataFrame({"anchor_id": asked["ids"][anchor], "place": window.astype(np.int32),
                                          "vec_id": rows["ids"][row], "score": score})
                    best = found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby(["anchor_id", "place"]).head(k)
                    yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    rank = F.expr("row_number() OVER (PARTITION BY anchor_id, place ORDER BY score DESC, vec_id)")
    return pairs.mapInArrow(search, _FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def _groups(asked: dict, rows: dict, other_labels: bool):
    """Anchors in small groups with the rows to compare them with: all rows,
    or only those of the anchors' own label."""
    for label in [None] if other_labels else np.intersect1d(asked["labels"], rows["labels"]):
        own = np.arange(len(asked["ids"])) if other_labels else np.flatnonzero(asked["labels"] == label)
        fit = rows if other_labels else {name: x[rows["labels"] == label] for name, x in rows.items()}
        for start in range(0, len(own), _ANCHORS):
            yield {name: x[own[start:start + _ANCHORS]] for name, x in asked.items()}, fit


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and positive: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score.

    Scores are inner products of floor(scale * x).  An anchor's positives are
    its ``positives`` best other rows of the same label; a positive's
    negatives are the ``negatives`` best rows of other labels that score from
    ``low`` to ``high`` percent of it.  Ties go to smaller ids.

    Both tables have the three named columns.  Rows with a null id or label or
    an unusable vector (see ``quantised``) take no part, and vectors with
    different numbers of components never meet.  Repeated rows all count; a
    repeated anchor is taken once, with its smallest label and vector.  A
    positive whose score is negative has no negatives.  Scores must stay
    below 2^62 / 100.
    """
    def usable(df):
        return df.select(F.col(id_col).cast("long").alias("vec_id"), F.xxhash64(label_col).alias("label"), F.col(
            label_col).isNotNull().alias("labelled"), quantised(F.col(vector_col), scale).alias("v")).where(
            "vec_id IS NOT NULL AND labelled AND v IS NOT NULL").drop("labelled")

    spark = vectors.sparkSession
    index = pack_rows(usable(vectors), BLOCK_ROWS, "segment-index")
    asked = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("x")).select("vec_id", "x.*")
    anything = np.iinfo(np.int64)

    def open_window(some):
        shape = (len(some["ids"]), 1)
        return np.full(shape, anything.min // 2), np.full(shape, anything.max // 2)

    path = work_folder(spark, "positives")
    _search(pack_rows(asked, ANCHOR_ROWS, "anchors"), index, positives, open_window, False).select(
        "anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")).write.parquet(path)
    near = spark.read.parquet(path)

    # The scores of an anchor's positives, -1 where it has fewer.
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("place") == i + 1, F.col("positive_score"))), F.lit(-1)) for i in range(positives)]).alias("scores"))

    def close_below(some):
        return -(-low * some["scores"] // 100), high * some["scores"] // 100

    found = _search(pack_rows(asked.join(scores, "vec_id"), ANCHOR_ROWS, "scored-anchors"), index, negatives, close_below, True)
    return found.withColumn("place", F.col("place") + 1).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
