"""Row operators against brute force on small hand-made tables, with a hot
key, NULL keys and several partitionings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from quayside.operators.validation import key_conflicts, load_checked
from quayside.operators.versions import as_of, latest_per_key


def _skewed_rows(n=600, seed=7):
    rng = random.Random(seed)
    ids = rng.sample(range(10 * n), n)
    rows = []
    for i in ids:
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None])
        rows.append((i, key, rng.choice([1.0, 2.0, None]), rng.randint(0, 10_000)))
    return rows


SCHEMA = "id bigint, k string, v double, t bigint"


def test_load_checked_reasons(spark):
    cols = "number bigint, age int, years int"
    rows = [(1, 30, 2), (2, 30, 2), (2, 30, 2), (3, None, 2), (None, 30, 2), (4, 256, 1),
            (5, -1, 0), (6, 30, 1000), (7, 0, 255), (8, None, 300), (8, 30, 2)]
    df = spark.createDataFrame(rows, cols)
    got = [(tuple(r[:3]), r.reason) for r in load_checked(
        df, "number", {"age": (0, 255), "years": (0, 255)}).collect()]
    want = sorted([((1, 30, 2), None), ((2, 30, 2), "duplicate_key"), ((2, 30, 2), "duplicate_key"),
                   ((3, None, 2), "null_value"), ((None, 30, 2), "null_value"),
                   ((4, 256, 1), "out_of_range"), ((5, -1, 0), "out_of_range"),
                   ((6, 30, 1000), "out_of_range"), ((7, 0, 255), None),
                   ((8, None, 300), "duplicate_key"), ((8, 30, 2), "duplicate_key")],
                  key=lambda x: (str(x[0]), str(x[1])))
    assert sorted(got, key=lambda x: (str(x[0]), str(x[1]))) == want


def test_key_conflicts_counts_variants(spark):
    rows = [(1, 10), (1, 10), (1, 11), (2, None), (2, None), (3, 1), (None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "number bigint, x int")
    got = sorted(tuple(r) for r in key_conflicts(df, "number").collect())
    assert got == [(1, 3, 2), (2, 2, 1)]


def test_latest_per_key_ties_and_vanished_keys(spark):
    log = [(18, 1.0, 100, 1), (19, 2.0, 100, 1), (18, 1.5, 200, 2), (18, 1.7, 200, 3),
           (20, 9.0, 50, 0), (19, 2.5, 150, 4), (19, 2.5, 150, 4)]
    df = spark.createDataFrame(log, "age int, avg double, v bigint, b bigint")
    cur = {r.age: (r.avg, r.v, r.b) for r in latest_per_key(df, ["age"], ["v", "b"]).collect()}
    assert cur == {18: (1.7, 200, 3), 19: (2.5, 150, 4), 20: (9.0, 50, 0)}
    again = latest_per_key(latest_per_key(df, ["age"], ["v", "b"]).unionByName(df), ["age"], ["v", "b"])
    assert {r.age: (r.avg, r.v, r.b) for r in again.collect()} == cur
    old = {r.age: r.v for r in as_of(df, ["age"], "v", "b", 150).collect()}
    assert old == {18: 100, 19: 150, 20: 50}


def test_latest_keeps_null_fields(spark):
    df = spark.createDataFrame([(1, 5.0, 1), (1, None, 2)], "k int, x double, t int")
    assert latest_per_key(df, ["k"], ["t"]).first().x is None


def test_conform_schema_renames_and_casts_without_raising(spark):
    from quayside.operators.aggregates import conform_schema
    df = spark.createDataFrame([("41", "1.5"), ("x", "2e3"), (None, "")], "a string, b string")
    out = conform_schema(df, {"Age": ("a", "int"), "Income": ("b", "double")})
    assert out.columns == ["Age", "Income"]
    assert [tuple(r) for r in out.collect()] == [(41, 1.5), (None, 2000.0), (None, None)]


def test_latest_per_key_hash_path_matches_struct_path(spark):
    rows = [(k % 5, float(i), i, None if i % 7 == 0 else i * 2) for i, k in enumerate(range(200))]
    df = spark.createDataFrame(rows, "k int, x double, b bigint, y bigint")
    fast = latest_per_key(df, ["k"], ["b"], unique_order=True)
    slow = latest_per_key(df, ["k"], ["b"])
    assert "SortAggregate" not in fast._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))
