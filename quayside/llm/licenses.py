"""Licence scan of whole texts.

An Aho-Corasick automaton finds notice phrases and SPDX identifier tags in
one pass over a text's words.  The expression after a tag (``MIT OR
(Apache-2.0 AND BSD-3-Clause)``) is parsed by a shunting-yard parser and
evaluated against the licences that the caller accepts.

Words are runs of letters, digits and non-ASCII characters, with A-Z in
lower case; everything else separates them, so ``CC-BY-NC`` is three words.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from quayside.llm.batches import id_and_text, map_texts
from quayside.session import read_table

# Notice phrases whose places are reported, with their licence labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices that only add labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3.0",
    "mozilla public license version 2": "mpl-2.0",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0 universal": "cc0-1.0",
    "all rights reserved": "all-rights-reserved",
}
# SPDX identifiers whose labels equal those of the notice phrases.
IDENTIFIER_LABELS = {"apache-2.0": "apache-2", "cc-by-nc-4.0": "cc-by-nc", "cc-by-4.0": "cc-by"}
PERMISSIVE = ("mit", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by", "unlicense")
TAG = "spdx license identifier"

_TAG_LINE = re.compile(r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_STRENGTH = {"or": 1, "and": 2, "with": 3}
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def parse_expression(text: str) -> list[str]:
    """Postfix form of the licence expression at the start of ``text``.

    WITH binds tightest, then AND, then OR.  Parsing ends at the first
    token that cannot continue the expression; an operator without a right
    side is dropped and open parentheses are closed there.
    """
    out: list[str] = []
    waiting: list[str] = []
    want_operand, at, pending = True, 0, None

    def push(operator):
        while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[operator]:
            out.append(waiting.pop())
        waiting.append(operator)

    while match := _TOKEN.match(text, at):
        token, at = match[1].rstrip(".:").lower(), match.end()
        if want_operand:
            if token == "(":
                if pending:
                    push(pending)
                    pending = None
                waiting.append(token)
                continue
            if token == ")" or token in _STRENGTH:
                break
            if pending:
                push(pending)
                pending = None
            out.append(IDENTIFIER_LABELS.get(token, token))
            want_operand = False
        elif token == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in _STRENGTH:
            pending, want_operand = token, True
        else:
            break
    out.extend(op for op in reversed(waiting) if op != "(")
    return out


def evaluate_expression(postfix: list[str], accepted: Collection[str]) -> tuple[bool | None, set[str]]:
    """Whether the accepted licences satisfy a postfix expression, and the
    licences it names.  An exception after WITH only widens its licence, so
    the licence decides.  An empty expression gives None."""
    stack: list[bool] = []
    labels: set[str] = set()
    for i, token in enumerate(postfix):
        if token not in _STRENGTH:
            stack.append(token in accepted)
            if postfix[i + 1:i + 2] != ["with"]:
                labels.add(token)
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(left if token == "with" else left and right if token == "and" else left or right)
    return (stack[0] if stack else None), labels


def _build_scan(phrases: Mapping[str, str], notices: Mapping[str, str], accepted: frozenset[str]):
    automaton = ahocorasick.Automaton()
    known = {**{p: (label, False) for p, label in notices.items()},
             **{p: (label, True) for p, label in phrases.items()}, TAG: (None, False)}
    for phrase, (label, placed) in known.items():
        key = f" {phrase} ".encode().decode("latin-1")
        automaton.add_word(key, (len(key), phrase.count(" "), label, placed))
    automaton.make_automaton()

    def scan(text: str | None) -> dict:
        words = (text or "").encode().translate(_WORD_BYTES).split()
        line = b" ".join([b"", *words, b""]) if words else b""
        starts, base, labels, tagged = [], set(), set(), False
        for end, (length, _, label, placed) in automaton.iter(line.decode("latin-1")):
            if label is None:
                tagged = True
                continue
            labels.add(label)
            if placed:
                base.add(label)
                starts.append(end - length + 1)
        found, verdicts = bool(labels), [x in accepted for x in labels]
        expressions = []
        if tagged:
            for match in _TAG_LINE.finditer(text):
                postfix = parse_expression(match[1])
                verdict, named = evaluate_expression(postfix, accepted)
                if verdict is not None:
                    expressions.append(" ".join(postfix))
                    verdicts.append(verdict)
                    labels |= named
        first = last = None
        if starts:
            spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            first, last = (int(x) for x in np.searchsorted(spaces, [min(starts), max(starts)]))
        return {"n_words": len(words), "n_places": len(starts), "first_word": first, "last_word": last,
                "place_labels": sorted(base), "labels": sorted(labels), "expressions": expressions,
                "permitted": all(verdicts) if verdicts else None,
                "score": 1.0 if expressions else 0.75 if found else 0.0}

    return scan


SCAN_SCHEMA = StructType([
    StructField("doc_id", LongType()), StructField("n_words", LongType()), StructField("n_places", LongType()),
    StructField("first_word", LongType()), StructField("last_word", LongType()),
    StructField("place_labels", ArrayType(StringType())), StructField("labels", ArrayType(StringType())),
    StructField("expressions", ArrayType(StringType())), StructField("permitted", BooleanType()),
    StructField("score", DoubleType())])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  accepted: Collection[str] = PERMISSIVE) -> DataFrame:
    """Licences named in each text, one row per input row.

    ``n_places``, ``first_word`` and ``last_word`` place the ``phrases`` by
    word number from 0, overlapping ones included.  ``labels`` also holds
    those of ``notices`` and identifier tags; ``expressions`` are the tags'
    expressions in postfix form.  ``permitted`` is true if every notice and
    expression is satisfied by ``accepted``, null if there is none.
    ``score`` is 1 with a parsed tag, 0.75 with a notice only, else 0.

    A null text counts as empty.  Rows are judged one by one: repeated rows
    and null ids come back as they are, other columns are ignored.
    """
    frozen = frozenset(accepted)

    def make():
        scan = _build_scan(phrases, notices, frozen)

        def apply(batch):
            found = [scan(t) for t in batch["text"]]
            return {"doc_id": batch["doc_id"]} | {
                f: [x[f] for x in found] for f in SCAN_SCHEMA.names[1:]}
        return apply

    return map_texts(id_and_text(docs, id_col, text_col), make, SCAN_SCHEMA)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("place_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score", "expressions", "permitted")
