"""Clustering against a plain implementation that computes every distance anew."""

import hashlib

import numpy as np

from quayside.llm import clusters
from quayside.llm.clusters import cluster_vectors


def plain(rows, k, rounds, dimensions, scale=256, seed=0):
    kept = [(i, np.floor(scale * np.array(v, float)).astype(np.int64)) for i, v in rows
            if v and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    named = [r for r in kept if r[0] is not None]
    first = sorted(named, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centres = [v for _, v in first[:k]]

    def assign():
        far = np.array([[((v - c) ** 2).sum() for c in centres] for _, v in kept])
        return far.argmin(axis=1), far.min(axis=1)
    for _ in range(rounds):
        own, _ = assign()
        centres = [np.sum([v for (_, v), o in zip(kept, own) if o == c], axis=0) // (own == c).sum()
                   if (own == c).any() else centres[c] for c in range(len(centres))]
    own, far = assign()
    sha = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    return sorted((str(i), int(o), int(d), int(far[own == o].sum()), int(far.sum()), sha[o])
                  for (i, _), o, d in zip(kept, own, far))


def found(df):
    return sorted((str(r[0]), *r[1:]) for r in df.collect())


def test_equals_plain_clustering_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 4, .4, 6).round(2).tolist()) for i in range(150)]
    rows += [(i, rows[7][1]) for i in range(150, 260)]  # one vector many times over
    rows += [(300, None), (301, []), (302, [1.0, None] * 3), (303, [float("nan")] * 6), (304, [float("-inf")] * 6),
             (305, [1.0]), (None, rows[1][1]), (9, rows[9][1]), (9, rows[10][1]), (306, [0.0] * 6)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(4)
    for k, rounds in ((7, 3), (1, 2), (5, 0)):
        assert found(cluster_vectors(df, k=k, rounds=rounds, dimensions=6)) == plain(rows, k, rounds, 6)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.25])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert found(cluster_vectors(df, k=9, dimensions=2)) == plain(rows, 9, 5, 2)
    assert cluster_vectors(df.limit(0), dimensions=2).count() == 0
    assert cluster_vectors(df, dimensions=3).columns[0] == "vec_id"


def test_embeddings(spark, sf_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()]
    assert found(clusters.embedding_clusters(spark, sf_dir)) == plain(rows, 40, 5, 64, seed=2)
