"""Licence scans against a plain word-by-word search."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import licenses
from quayside.llm.licenses import evaluate_expression, parse_expression, scan_licenses

# The texts of this file are made up for the tests.
TEXTS = [
    None, "", "   \n", "Released under the MIT License.", "under the mit license" * 2,
    "CC BY-NC cc by nc", "Apache License, Version 2.0 and CC-BY-NC", "under the mit licenses",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0) AND Apache-2.0\ncode", "é under the MIT license é",
    "SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0", "x " * 50_000 + "cc by nc",
    "All rights reserved.", "SPDX-License-Identifier:", "cc by nc " * 300,
]


def places_by_search(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in licenses.PHRASES.items():
        want = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(want)] == want]
    starts = [p for p, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            sorted({label for _, label in places}))


def test_places_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "id long, text string, labels int")
    got = {r.doc_id: tuple(r)[1:6] for r in scan_licenses(docs, id_col="id").collect()}
    assert got == {i: places_by_search(t) for i, t in enumerate(TEXTS)}


def test_tags_add_labels_and_a_verdict(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) * 2, "doc_id long, text string")
    rows = scan_licenses(docs).collect()
    assert len(rows) == 2 * len(TEXTS)
    got = {r.doc_id: r for r in rows}
    assert got[8].labels == ["apache-2", "gpl-2.0", "mit"] and got[8].permitted and got[8].score == 1
    assert got[10].labels == ["gpl-2.0"] and got[10].permitted is False
    assert got[13].labels == [] and got[13].permitted is None and got[13].score == 0
    assert got[12].permitted is False
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, postfix", [
    ("MIT", ["mit"]), ("", []), ("AND MIT", []), ("MIT AND", ["mit"]), ("(MIT", ["mit"]), ("MIT) x", ["mit"]),
    ("a OR b AND c", ["a", "b", "c", "and", "or"]), ("(a OR b) AND c", ["a", "b", "or", "c", "and"]),
    ("a WITH e OR b", ["a", "e", "with", "b", "or"]), ("MIT. This file", ["mit"]), ("a AND (b */", ["a", "b", "and"]),
])
def test_expressions_in_postfix_form(text, postfix):
    assert parse_expression(text) == postfix


@settings(max_examples=200, deadline=None)
@given(st.recursive(st.sampled_from("abcd"), lambda x: st.tuples(x, st.sampled_from(["and", "or"]), x), max_leaves=12),
       st.sets(st.sampled_from("abcd")))
def test_expressions_evaluate_like_python(tree, accepted):
    def text(t):
        return t if isinstance(t, str) else f"({text(t[0])} {t[1]} {text(t[2])})"
    want = eval(text(tree), {}, {x: x in accepted for x in "abcd"})
    assert evaluate_expression(parse_expression(text(tree)), accepted)[0] == want


def test_report_columns(spark, sf_dir):
    report = licenses.license_report(spark, sf_dir)
    assert report.columns[:8] == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                  "labels", "score"]
    assert report.where("base_labels = 'mit'").count() > 0
