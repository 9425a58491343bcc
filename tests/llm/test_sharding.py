"""Hilbert curve sharding: the curve's law, equal shards, narrow ranges."""

import itertools

import numpy as np
import pytest

from quayside.llm.sharding import hilbert_index, shard_by_curve, sharded_documents, write_shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_each_cell_once_in_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index.tolist()) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_odd_rows(spark):
    # Rows made up for the test: nulls, a hot source, repeated rows, clashing columns.
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", None if i % 5 == 0 else float(i), 1) for i in range(1000)]
    rows += [(None, None, None, 1)] * 30 + [(5, "hot", float("nan"), 1)] * 30
    df = spark.createDataFrame(rows, "id long, source string, size double, shard int").repartition(7)
    got = shard_by_curve(df, ["source", "size"], "id", shards=7).collect()
    assert len(got) == len(rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert shard_by_curve(df.limit(0), ["source", "size"], "id").count() == 0
    few = shard_by_curve(df.limit(3), ["source", "size"], "id", shards=5).collect()
    assert sorted(r.slot for r in few) == [0, 0, 0]


def test_texts_with_a_long_common_prefix_stay_apart(spark):
    rows = [(i, f"https://www.example.org/{i % 8}") for i in range(800)]
    got = shard_by_curve(spark.createDataFrame(rows, "id long, source string"), ["source"], "id", shards=8).collect()
    assert len({(r.shard, r.source) for r in got}) == 8
    assert sorted(r.source for r in got) == [r.source for r in sorted(got, key=lambda r: (r.shard, r.slot))]


def test_shards_are_narrow_in_every_dimension(spark, sf_dir, tmp_path):
    found = sharded_documents(spark, sf_dir)
    sizes = found.groupBy("shard").count().toPandas()["count"]
    assert len(sizes) == 40 and sizes.max() - sizes.min() <= 1
    write_shards(found, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    spread = stored.groupBy("shard").agg({"size": "stddev"}).toPandas().iloc[:, 1].mean()
    assert spread < 0.7 * stored.agg({"size": "stddev"}).first()[0]
