"""Toxicity: the index against plain cosines, held-out accuracy, odd rows."""

from collections import Counter

import numpy as np

from quayside.llm import toxicity
from quayside.llm.toxicity import ExampleIndex, Terms, fit_examples, rising_curve, score_toxicity


def test_index_finds_the_nearest_examples(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    rng = np.random.default_rng(4)
    terms = Terms([f"word{i}" for i in range(30)])
    idf = rng.uniform(1, 5, 31)

    def draw():
        return tuple(sorted(Counter(rng.zipf(1.5, 12).clip(1, 31).tolist()).items()))
    counts = [[(t - 1, n) for t, n in draw()] for _ in range(203)]
    index = ExampleIndex(terms, idf, list(range(203, 0, -1)), [bool(i % 3) for i in range(203)], counts)

    def dense(c):
        v = np.zeros(31)
        for t, n in c:
            v[t] = n * idf[t]
        return v / np.linalg.norm(v)
    every = np.stack([dense(c) for c in counts])
    for query in (counts[5], counts[9], [(30, 7)], [(0, 1), (3, 2)]):
        cosines = every @ dense(query)
        want = sorted((-round(s, 6), i) for s, i in zip(cosines, range(203, 0, -1)) if i != 198)[:15]
        found, scores = index.nearest(query, without=198)
        assert index.ids[found].tolist() == [i for _, i in want]
        assert np.allclose(scores, [-s for s, _ in want], atol=1e-6)


def test_terms_of_a_text():
    terms = Terms(["mill", "numpt-", "river", "rivers"])
    assert terms.find("Numpties! The RIVERS, the river, a numpt; numpties' mill_2") == ((0, 1), (1, 2), (2, 1), (3, 1), (4, 3))
    assert terms.find(None) == terms.find("4 %") == ()


def test_curve_rises():
    votes = np.array([0, 0, .1, .4, .4, .6, .9, 1])
    x, y = rising_curve(votes, np.array([0, 0, 1, 0, 0, 1, 1, 1.]))
    assert (np.diff(x) > 0).all() and (np.diff(y) >= 0).all()
    assert y[0] < .3 < y[-1] < 1


# Made up for the test.
CLEAN, RUDE = "the river runs past the old mill and the {} bridge", "you are a blithering numpty and the {} bridge agrees"


def test_odd_rows_have_a_defined_result(spark):
    labelled = spark.createDataFrame(
        [(i, (RUDE if i % 4 == 0 else CLEAN).format(str(i).translate(str.maketrans("0123456789", "qwxzvkjpyh"))), int(i % 4 == 0)) for i in range(200)]
        + [(201, None, 1), (202, "", 0), (203, "12 !", 1), (204, CLEAN, None), (None, CLEAN, 0)], "doc_id long, text string, toxic int")
    texts = [None, "", "42 !?", CLEAN, "numpty, you blithering numpty", "bridge " * 50_000, "橋" * 9, CLEAN]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, score string")
    index = fit_examples(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    rows = score_toxicity(docs, index).collect()
    assert len(rows) == 2 * len(texts)
    got = {r.doc_id: r for r in rows}
    assert [got[i].predicted for i in range(len(texts))] == [0, 0, 0, 0, 1, 0, 0, 0]
    assert [len(got[i].evidence) > 0 for i in range(4)] == [False, False, False, True]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}
    assert fit_examples(docs, labelled.limit(0)) is None
    assert score_toxicity(docs.limit(0), index).count() == 0


def test_held_out_accuracy(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    found = toxicity.document_toxicity(spark, sf_dir).where("held_out")
    rows = found.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").collect()
    assert len(rows) > 900
    caught = [r.predicted for r in rows if r.toxic == 1]
    assert sum(caught) >= 0.85 * len(caught)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.01 * len(rows)
