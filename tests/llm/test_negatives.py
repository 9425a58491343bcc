"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest

from quayside.llm import negatives
from quayside.llm.negatives import mine_hard_negatives, segment_summary


def plain(rows, wanted, scale=256):
    kept = [(i, label, np.floor(scale * np.array(v, float)).astype(np.int64)) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor in sorted({i for i, _, _ in kept if i in wanted}):
        (own,) = {(label, tuple(v)) for i, label, v in kept if i == anchor}
        ranked = sorted((-int(np.dot(v, own[1])), i, label) for i, label, v in kept if i != anchor and len(v) == len(own[1]))
        for score, positive, _ in [r for r in ranked if r[2] == own[0]][:5]:
            fit = [(i, -s) for s, i, label in ranked if label != own[0] and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fit[:3], 1)]
    return sorted(out)


def test_bounds_hold():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-300, 300, (40, 13)), rng.integers(-300, 300, (50, 13))
    for segments in (1, 4, 5, 13, 64):
        (m, d), (n, e) = segment_summary(a, segments), segment_summary(b, segments)
        assert (np.abs(a @ b.T - m @ n.T) <= d @ e.T + 1).all()


def test_equals_plain_search_with_odd_rows(spark, monkeypatch):
    for name, size in (("BLOCK_ROWS", 90), ("ANCHOR_ROWS", 11), ("_ROWS", 32), ("_ANCHORS", 4)):
        monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(3)
    rows = [(i, f"label {i % 3}", (rng.normal(0, .4, 9) + np.eye(9)[i % 3]).round(2).tolist()) for i in range(400)]
    rows += [(i, rows[4][1], rows[4][2]) for i in range(400, 600)]  # one vector many times over
    rows += [(600, "label 1", None), (601, None, rows[0][2]), (602, "label 1", []), (603, "label 2", [None] * 9),
             (604, "label 2", [float("nan")] * 9), (None, "label 1", rows[1][2]), (606, "label 0", [0.5]), (609, "label 1", [0.25]),
             (610, "alone", rows[5][2]), rows[20], rows[20], (612, "label 0", [0.0] * 9)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label string, embedding array<double>, score int").repartition(3)
    got = mine_hard_negatives(df, df.where("vec_id % 20 = 0 OR vec_id > 590")).collect()
    wanted = {i for i, _, _ in rows if i is not None and (i % 20 == 0 or i > 590)}
    assert sorted(map(tuple, got)) == plain(rows, wanted)
    assert mine_hard_negatives(df.limit(0), df).count() == 0
    assert mine_hard_negatives(df, df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [256, 1 << 22])
def test_embeddings(spark, sf_dir, scale):
    df = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in df.collect()]
    got = mine_hard_negatives(df, df.where("vec_id % 50 = 0"), scale=scale).collect()
    assert sorted(map(tuple, got)) == plain(rows, {r[0] for r in rows if r[0] % 50 == 0}, scale)
