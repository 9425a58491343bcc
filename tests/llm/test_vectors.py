"""Nearest vectors against plain integer inner products."""

import numpy as np

from quayside.llm import vectors
from quayside.llm.vectors import nearest_vectors


def plain(rows, query_ids, k=10):
    usable = {}
    for i, v in rows:
        if v and all(x is not None and np.isfinite(x) for x in v):
            usable.setdefault(i, []).append(np.floor(1024 * np.array(v, float)).astype(np.int64))
    out = []
    for q in query_ids:
        if q in usable:
            own = min(usable[q], key=tuple)
            scores = sorted((-int(v @ own), i) for i, vs in usable.items() if i != q for v in vs if len(v) == len(own))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_exact_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, .3, 8).round(2).tolist()) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 780)]  # one vector many times over
    rows += [(800, None), (801, []), (802, [1.0, None] * 4), (803, [float("nan")] * 8), (804, [float("inf")] * 8),
             (805, [0.5, 0.5]), (806, [0.25, -0.5]), (807, [0.0] * 8), (3, rows[3][1]), (20, rows[20][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int").repartition(5)
    wanted = [i for i, _ in rows if i % 20 == 0 or i > 798]
    got = nearest_vectors(df, df.where("vec_id % 20 = 0 OR vec_id > 798"), block_rows=100, query_rows=7).collect()
    assert sorted(map(tuple, got)) == plain(rows, sorted(set(wanted)))
    assert nearest_vectors(df.limit(0), df).count() == 0
    assert nearest_vectors(df, df.limit(0)).count() == 0


def test_embeddings(spark, sf_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()]
    got = vectors.embedding_neighbours(spark, sf_dir).collect()
    assert sorted(map(tuple, got)) == plain(rows, [i for i, _ in rows if i % 100 == 0])
