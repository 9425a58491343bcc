"""Quality rules against plain counting, and the likelihood ratio's verdicts."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.quality import gram_log_ratios, judge_quality, text_counts

# The texts of this file are made up for the tests.
GOOD = "the quick brown fox jumps over the lazy dog near river number {} while birds sing softly"
BAD = "##@ zz{}qq %% xx~~ ||| qzx vvkk &&& jjqq zzxx %%% kkvv #{}"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)), "n_repeat_words": len(inside)}


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.none(), st.text(), st.text(alphabet="ab \n\t\x0b\x1c\x85#é"),
                 st.lists(st.sampled_from("ab"), max_size=40).map(" ".join)))
def test_counts_match_plain_counting(text):
    assert text_counts(text) == plain_counts(text)


def test_verdicts(spark):
    rows = [(i, GOOD.format(i)) for i in range(200)] + [(1000 + i, BAD.format(i, i)) for i in range(60)]
    rows += [(2000, None), (2001, ""), (2002, "too short"), (2003, "a b c d e f " * 20_000), (1, GOOD.format(1))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)
    trusted = spark.createDataFrame([(i,) for i in range(0, 200, 2)] * 2 + [(None,)], "n long")
    got = judge_quality(docs, trusted).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == set(range(200))
    assert all(r.base_failed == (r.doc_id >= 2000) for r in got)


def test_without_trusted_texts_only_counts_decide(spark):
    docs = spark.createDataFrame([(1, BAD), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long")
    assert {r.doc_id: (r.kept, r.log_ratio) for r in judge_quality(docs, none).collect()} == {
        1: (True, 0.0), 2: (False, 0.0)}
    assert judge_quality(docs.limit(0), none).count() == 0


def test_buckets_grow_with_the_corpus(spark):
    rng = random.Random(7)
    texts = ["".join(chr(rng.randint(33, 126)) for _ in range(5_000)) for _ in range(60)]
    different = {t[i:i + 4] for t in texts for i in range(len(t) - 3)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ratios = gram_log_ratios(docs, docs.select("doc_id").where("doc_id < 30"))
    assert len(different) > 1 << 17 and len(different) <= len(ratios) < 2 * len(different)
    assert (ratios != 0).sum() > len(different) / 2
