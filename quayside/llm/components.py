"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import store, work_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node (columns node, component).

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops don't matter, edges with a null are ignored, and nodes without an
    edge to another node aren't returned.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until
    each node points at its component's smallest.  Both only regroup edges,
    so a component is never gathered in one place; each round's edges are
    written to the shared folder.
    """
    folder = work_folder(edges.sparkSession, "components")
    pairs = edges.toDF("a", "b").where("a <> b")
    pairs = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    last, turn = None, 0
    while True:
        pairs = store(pairs, f"{folder}/{turn}")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last or state[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        last, turn = state, turn + 1
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest).distinct())
