"""Column functions on hand-made edge inputs."""

from __future__ import annotations

import json
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.functions.capture import capture_number, pack_fields, unpack_fields
from quayside.functions.json_codec import decode_json, encode_json, flatten_json
from quayside.functions.text import utf8_text
from quayside.functions.casting import float_from_capture, integer_from_capture

# (message text, expected capture of "age", expected 32-bit integer)
AGE_CASES = [
    ('{"age": 41}', "41", 41),
    ('{"age":41.9}', "41.9", 41),
    ('{"age": -41}', "", None),
    ('{"age": "41"}', "", None),
    ('{"age": null}', "", None),
    ('{"Age": 41}', "", None),
    ('{"age" : 41}', "", None),
    ('{"age": 4.1E1}', "4.1", 4),
    ('{"age": 1.2.3}', "1.2.3", None),
    ('{"age": 3000000000}', "3000000000", None),
    ('{"child": {"age": 7}, "age": 41}', "7", 7),
    ('not json "age": 41', "41", 41),
    ('{"age": .5}', ".5", 0),
    (None, "", None),
]


def test_capture_and_integer_rule(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in AGE_CASES], "text string")
    got = df.select(capture_number(F.col("text"), "age").alias("c")) \
        .select("c", integer_from_capture(F.col("c")).alias("i")).collect()
    assert [(r.c, r.i) for r in got] == [(c, i) for _, c, i in AGE_CASES]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_typing_same_under_strict_and_lenient_casts(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        caps = ["41", "41.9", "", "1.2.3", ".", "5.", ".5", "3000000000", "54321.98765"]
        df = spark.createDataFrame([(c,) for c in caps], "c string")
        rows = df.select(integer_from_capture(F.col("c")).alias("i"),
                         float_from_capture(F.col("c")).alias("f")).collect()
        assert [r.i for r in rows] == [41, 41, None, None, 0, 5, 0, None, 54321]
        single = [float(np.float32(x)) for x in (41.0, 41.9)]
        assert [r.f for r in rows] == [*single, None, None, None, 5.0, 0.5, 3e9, 54321.98828125]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_pack_keeps_slots(spark):
    names = ["a", "b", "c"]
    df = spark.createDataFrame([("1", None, "3"), ("", "", ""), (None, None, None)],
                               "a string, b string, c string")
    out = df.select(pack_fields(names).alias("p")).select("p", *unpack_fields(F.col("p"), names))
    assert [tuple(r) for r in out.collect()] == [("1  3", "1", "", "3"), ("  ", "", "", ""),
                                                ("  ", "", "", "")]
    short = spark.createDataFrame([("x y",)], "p string").select(*unpack_fields(F.col("p"), names))
    assert tuple(short.first()) == ("x", "y", None)


def test_utf8_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"A\xffB\xe2\x82"),), (None,)], "v binary")
    assert [r.t for r in df.select(utf8_text("v").alias("t")).collect()] == ["A�B�", None]


def test_encode_json_plain_numbers_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, Decimal("0.000000100"), None, "a\"b"), (None, Decimal("12000000.00000"), 5, None)],
        "number bigint, income decimal(18,9), age int, note string")
    texts = [r.v for r in df.select(encode_json(df).alias("v")).collect()]
    assert "E" not in texts[0] and "E" not in texts[1]
    parsed = [json.loads(t, parse_float=Decimal) for t in texts]
    assert parsed[0] == {"number": 1, "income": Decimal("1.00E-7"), "age": None, "note": 'a"b'}
    assert parsed[1]["income"] == Decimal("12000000") and parsed[1]["number"] is None
    assert all('":' in t for t in texts)


# Made-up message texts covering each rejection reason.
DECODE_CASES = [
    ('{"city": "Oslo", "temperature": -3.5, "condition": "snow"}', None, ("Oslo", -3.5, "snow")),
    ('  {"city": null, "temperature": null, "condition": null, "x": 1}\n', None, (None, None, None)),
    ('{"city": "Åre", "temperature": 12, "condition": "clear"}', None, ("Åre", 12.0, "clear")),
    ('{"city": "\\u00c5re", "temperature": 1e2, "condition": "c"}', None, ("Åre", 100.0, "c")),
    (None, "null_value", None),
    ("", "empty", None),
    ("  \t", "empty", None),
    ('{"city": "Oslo", "temperature": 1', "not_json", None),
    ('{"city": "a", "temperature": 1, "condition": "b"} x', "not_json", None),
    ('{"city": "a", "temperature": 1, "condition": "b"}{}', "not_json", None),
    ("<html>", "not_json", None),
    ('[{"city": "a"}]', "not_object", None),
    ('"text"', "not_object", None),
    ('{"City": "a", "temperature": 1, "condition": "b"}', "missing_key", None),
    ('{"city": "a", "condition": "b"}', "missing_key", None),
    ('{"city": "a", "temperature": "1", "condition": "b"}', "wrong_type", None),
    ('{"city": "a", "temperature": true, "condition": "b"}', "wrong_type", None),
    ('{"city": 5, "temperature": 1, "condition": "b"}', "wrong_type", None),
]


def test_decode_reasons(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(DECODE_CASES)],
                               "i int, text string")
    fields = {"city": "string", "temperature": "number", "condition": "string"}
    rows = decode_json(df, "text", fields, keep=("i",)).orderBy("i").collect()
    for row, (text, reason, values) in zip(rows, DECODE_CASES):
        assert row.reason == reason, text
        if values is not None:
            assert (row.city, row.temperature, row.condition) == values


def test_flatten_reads_first_item_only(spark):
    bodies = [
        '{"main": {"temp": 2}, "weather": [{"description": "a"}, {"description": "b"}]}',
        '{"main": {"temp": -1.5}, "weather": []}',
        '{"cod": "404", "message": "unknown location"}',
        '{"main": {"temp": "3"}, "weather": [{"description": 7}]}',
        '{"main": {"temp": 1}, "weather": [{"description": "a"}]',
        "",
        None,
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    paths = {"temperature": ("$.main.temp", "number"),
             "condition": ("$.weather[0].description", "string")}
    got = [(r.temperature, r.condition) for r in flatten_json(df, "body", paths).orderBy("i").collect()]
    assert got == [(2.0, "a"), (-1.5, None), (None, None), (None, None), (None, None),
                   (None, None), (None, None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_small_decimals_have_no_exponent(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.sql("""SELECT explode(array(0.000000100, -0.000000001, 0, 12.345678901, -0.5, NULL)) AS v""")
        df = df.select(F.col("v").cast("decimal(11,9)").alias("v"))
        got = [r[0] for r in df.select(encode_json(df)).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == [f'{{"v":{v}}}' for v in (
        "0.000000100", "-0.000000001", "0.000000000", "12.345678901", "-0.500000000", "null")]


def test_decode_accepts_long_texts_and_repeated_keys(spark):
    df = spark.range(1).select(F.explode(F.array(
        F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}')),
        F.lit('{"a": "1", "a": "2"}'), F.lit("{'a': '1'}"))).alias("t"))
    got = decode_json(df, "t", {"a": "string"}).select(F.length("a"), F.right("a", F.lit(1)), "reason").collect()
    assert [tuple(r) for r in got] == [(21_000_000, "x", None), (1, "2", None), (None, None, "not_json")]


def test_case_folding_joins_all_spellings(spark):
    from quayside.functions.text import fold_case
    rows = spark.createDataFrame([(x,) for x in ("Gießen", "GIESSEN", "giessen", "GIEẞEN", "ΟΔΟΣ", "οδός", None)], "name string")
    assert [r[0] for r in rows.select(fold_case(F.col("name"))).collect()] == ["giessen"] * 4 + ["οδοσ", "οδόσ", None]
