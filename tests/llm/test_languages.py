"""Language models: probabilities that sum to one, held-out accuracy, odd rows."""

import numpy as np

from quayside.llm import languages
from quayside.llm.languages import ORDER, fit_languages, gram_codes, identify_languages

# The texts of this file are made up for the tests.
ENGLISH = ["the cat sat on the mat and the dog ran after the ball", "when the rain stops they walk to the old mill"]
GERMAN = ["die katze sitzt auf der matte und der hund läuft weg", "wenn der regen aufhört gehen sie zur mühle"]


def train(spark):
    rows = [(t, "en") for t in ENGLISH * 3] + [(t, "de") for t in GERMAN * 3]
    return fit_languages(spark.createDataFrame(rows + [(None, "en"), ("bonjour", None), ("1 2", "fr")],
                                               "text string, lang string"))


def test_probabilities_sum_to_one_in_every_context(spark):
    models = train(spark)
    assert models.languages == ["de", "en"]
    contexts = np.concatenate([np.unique(gram_codes(ENGLISH[0]) >> 6), [12345]]).astype(np.int64)
    grams = (contexts[:, None] << 6 | np.arange(64)).ravel()
    chances = np.exp(models.log_probabilities(grams, ORDER).astype(float)).reshape(len(contexts), 64, 2)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)


def test_top_array_agrees_with_backing_off(spark):
    models = train(spark)
    assert models.index()[models.keys[-1]].tolist() == list(range(len(models.keys[-1])))
    assert np.allclose(models.log_probabilities(models.keys[-1]), models.logs[-1])


def test_index_finds_every_code_and_stays_small():
    known = np.unique(np.random.default_rng(5).integers(0, 1 << 24, 300_000))
    known = np.union1d(known, [0, 63, 64, (1 << 24) - 1])
    index = languages.GramIndex(known)
    wanted = np.full(1 << 24, -1)
    wanted[known] = np.arange(len(known))
    assert np.array_equal(index[np.arange(1 << 24, dtype=np.uint32)], wanted)
    assert sum(a.nbytes for a in vars(index).values()) < 4 << 20


def test_odd_rows_have_a_defined_result(spark):
    texts = [None, "", "12 !?", "the dog and the cat", "der hund und die katze", "the dog " * 30_000,
             "qzxv jqkx zzqv xkjq vvxz qqjz " * 20, "\U0001F600 \U00020000"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, score string")
    rows = identify_languages(docs, train(spark)).collect()
    assert len(rows) == 2 * len(texts)
    got = {r.doc_id: r for r in rows}
    assert [got[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert [got[i].rejected for i in (0, 2, 3, 4, 5, 6)] == [True, True, False, False, False, True]
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert fit_languages(spark.createDataFrame([], "text string, lang string")) is None


def test_held_out_accuracy(spark, sf_dir):
    found = languages.document_languages(spark, sf_dir)
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
