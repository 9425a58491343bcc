"""Generated inputs against plain-Python versions: the capture rule
against Python's regex search, and the JSON validation against the
standard library parser."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.capture import capture_number
from quayside.functions.json_codec import decode_json

KEYS = ["age", "income", "Age", "ages"]
pieces = st.one_of(
    st.sampled_from(['"age":', '"age": ', '"age" :', '"income":\t', '{', '}', ',', '"', ' ',
                     '-', '.', 'E', '"child": {', 'null', 'x']),
    st.from_regex(r"[0-9.]{1,12}", fullmatch=True),
    st.text(alphabet="abå :,", max_size=4))
texts = st.lists(pieces, max_size=12).map("".join)


def python_capture(text, key):
    m = re.search('"' + re.escape(key) + r'":[ \t\n\r\f\v]*([0-9.]+)', text)
    return m.group(1) if m else ""


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=40))
def test_capture_matches_python_regex(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = [r.c for r in df.select("i", capture_number(F.col("t"), "age").alias("c")).orderBy("i").collect()]
    assert got == [python_capture(t, "age") for t in batch]


scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(alphabet="ab é\"\\", max_size=5))
objects = st.dictionaries(st.sampled_from(["city", "temperature", "condition", "City", "x"]),
                          scalars, max_size=5)
values = st.one_of(objects, st.lists(scalars, max_size=2), scalars)


def messages():
    def render(v, pad, tail):
        return pad + json.dumps(v, ensure_ascii=bool(len(pad) % 2)) + pad + tail
    return st.builds(render, values, st.sampled_from(["", " ", "\n\t"]),
                     st.sampled_from(["", "", "", "}", " x", "{}"]))


def python_reason(text):
    if text.strip(" \t\n\r") == "":
        return "empty"
    try:
        v = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(v, dict):
        return "not_object"
    if not all(k in v for k in ("city", "temperature", "condition")):
        return "missing_key"
    ok = (v["city"] is None or isinstance(v["city"], str)) \
        and (v["condition"] is None or isinstance(v["condition"], str)) \
        and (v["temperature"] is None
             or (isinstance(v["temperature"], (int, float)) and not isinstance(v["temperature"], bool)))
    return None if ok else "wrong_type"


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(messages(), min_size=1, max_size=40))
def test_decode_matches_python_json(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, text string")
    fields = {"city": "string", "temperature": "number", "condition": "string"}
    rows = decode_json(df, "text", fields, keep=("i",)).orderBy("i").collect()
    for row, text in zip(rows, batch):
        assert row.reason == python_reason(text), text
        if row.reason is None:
            v = json.loads(text)
            assert row.city == v["city"] and row.condition == v["condition"]
            assert row.temperature == (None if v["temperature"] is None else float(v["temperature"]))


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 50)),
    min_size=1, max_size=60)
