"""Table scans and writers: split reads, clustered layout, date folders and
JSON exports."""

from __future__ import annotations

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from quayside.plans import customers as C
from quayside.plans import weather as W
from quayside.session import work_folder
from quayside.sources.tables import (append_batch, export_json_arrays, quote_of, range_predicates, scan_table,
                                     write_clustered)


@pytest.mark.parametrize("splits", [1, 2, 4, 7])
def test_scan_splits_read_every_row_once(spark, sf_dir, splits):
    path = os.path.join(sf_dir, "customer_extract.parquet")
    got = scan_table(spark, path, "number", splits)
    assert got.exceptAll(spark.read.parquet(path)).isEmpty()
    assert spark.read.parquet(path).exceptAll(got).isEmpty()


def test_range_predicates_cover_outside_bounds():
    preds = range_predicates("n", [13, 16])
    assert preds[0].endswith("OR `n` IS NULL)") and "<" not in preds[-1]
    assert range_predicates("n", []) == ["TRUE"]


def test_an_outlying_key_leaves_the_splits_even(spark):
    path = f"{work_folder(spark, 'test-outlier')}/t"
    spark.range(4000).select(F.when(F.col("id") == 9, 10**12).otherwise(F.col("id")).alias("number")).write.parquet(path)
    sizes = scan_table(spark, path, "number", 4).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 4000 and max(r["count"] for r in sizes) < 1100


class Database:
    """Made up for the test: keeps what Spark is asked to send to a database,
    and answers each statement with a table of its own."""

    def __init__(self, monkeypatch, answers):
        self.read, self.written = [], []

        def read(reader, url, table, predicates=None, properties=None, **_):
            self.read.append((url, table, predicates, properties))
            return next(df for part, df in answers.items() if part in table)

        def write(writer, url, table, mode=None, properties=None):
            self.written.append((url, table, properties, sorted(map(tuple, writer._df.collect()))))
        monkeypatch.setattr(DataFrameReader, "jdbc", read)
        monkeypatch.setattr(DataFrameWriter, "jdbc", write)


def test_database_scan_asks_for_even_splits(spark, monkeypatch):
    rows = spark.createDataFrame([(1,)], "Number int")
    db = Database(monkeypatch, {"NTILE": spark.createDataFrame([(1,), (70,), (40,)], "cut int"), "customers": rows})
    got = scan_table(spark, "customers", "Number", 3, jdbc_properties={"url": "jdbc:postgresql://db/x", "user": "me"})
    assert got.columns == ["Number"]
    (_, statement, _, _), (url, table, predicates, properties) = db.read
    assert 'NTILE(3) OVER (ORDER BY "Number")' in statement
    assert (url, table, properties) == ("jdbc:postgresql://db/x", "customers", {"user": "me"})
    assert predicates == ['("Number" < 40 OR "Number" IS NULL)', '"Number" >= 40 AND "Number" < 70', '"Number" >= 70']


def test_repeated_batch_adds_only_missing_rows_to_a_database(spark, monkeypatch):
    db = Database(monkeypatch, {"batch_id": spark.createDataFrame([(0, 5)], "partition int, offset int")})
    batch = spark.createDataFrame([(0, 5, "a"), (0, 6, "b")], "partition int, offset int, v string")
    append_batch(batch, "stored", 7, ["partition", "offset"], jdbc_properties={"url": "jdbc:postgresql://db/x"})
    assert db.read[0][1] == '(SELECT "partition", "offset" FROM stored WHERE "batch_id" = 7) stored'
    assert db.written == [("jdbc:postgresql://db/x", "stored", {"batchsize": "10000"}, [(0, 6, "b", 7)])]


def test_clustered_files_hold_disjoint_sorted_ranges(spark):
    path = f"{work_folder(spark, 'test-clustered')}/t"
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("number"))
    write_clustered(df.repartition(5), path, ["number"], partitions=4, max_records_per_file=800)
    ranges = []
    for f in glob.glob(f"{path}/*.parquet"):
        vals = pq.read_table(f).column("number").to_pylist()
        assert vals == sorted(vals)
        ranges.append((vals[0], vals[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).where("number BETWEEN 100 AND 199").count() == 100


def _arrays(path):
    docs = {}
    for f in glob.glob(f"{path}/file=*/*.txt"):
        with open(f, encoding="utf-8") as fh:
            docs[int(os.path.basename(os.path.dirname(f))[5:])] = json.load(fh)
    return docs


def test_json_array_export_cuts_contiguous_runs(spark, sf_dir):
    path = f"{work_folder(spark, 'test-export')}/json"
    rows = W.export_rows(W.store_table(spark, sf_dir))
    export_json_arrays(rows, path, "id", rows_per_file=1000)
    docs = _arrays(path)
    assert len(docs) == (rows.count() + 999) // 1000
    flat = []
    for n in sorted(docs):
        ids = [o["id"] for o in docs[n]]
        assert ids == sorted(ids) and len(ids) <= 1000
        assert list(docs[n][0]) == ["id", "city", "temperature", "condition", "timestamp"]
        flat += ids
    assert flat == sorted(flat) and len(flat) == rows.count()


def test_json_array_export_of_empty_table(spark, sf_dir):
    path = f"{work_folder(spark, 'test-export')}/json"
    empty = W.export_rows(W.store_table(spark, sf_dir).where("id < 0"))
    export_json_arrays(empty, path, "id")
    assert _arrays(path) == {0: []}


def test_store_by_date_folders_hold_their_date(spark, sf_dir):
    got = W.weather_store_by_date(spark, sf_dir)
    assert got.where(F.to_date("timestamp") != F.col("obs_date")).isEmpty()
    assert got.count() == W.store_table(spark, sf_dir).count()


def test_rows_to_json_round_trip(spark, sf_dir):
    extract = spark.read.parquet(os.path.join(sf_dir, "customer_extract.parquet"))
    values = C.customer_rows_to_json(spark, sf_dir)
    parsed = values.select(F.from_json("value", C.EXTRACT_SCHEMA).alias("r")).select("r.*")
    assert parsed.exceptAll(extract).isEmpty() and extract.exceptAll(parsed).isEmpty()
    assert values.where(F.col("value").rlike("[0-9][eE]")).isEmpty()


def test_snapshot_publish_decodes_to_accepted_rows(spark, sf_dir):
    msgs = C.customer_snapshot_publish(spark, sf_dir)
    assert msgs.where(F.col("key").isNotNull()).isEmpty()
    decoded = msgs.select(F.from_json(F.col("value").cast("string"), C.EXTRACT_SCHEMA).alias("r")) \
        .select("r.*")
    accepted = C.customer_source_load(spark, sf_dir)
    assert decoded.exceptAll(accepted).isEmpty() and accepted.exceptAll(decoded).isEmpty()
    count = C.customer_publish_count(spark, sf_dir).first()
    assert (count.rows, count.status) == (accepted.count(), "sent")


def test_source_table_files_hold_disjoint_number_ranges(spark, sf_dir):
    folder = work_folder(spark, "test-load")
    accepted, rejected = C.load_source(spark.read.parquet(os.path.join(sf_dir, "customer_extract.parquet")),
                                       folder)
    ranges = []
    for f in glob.glob(f"{accepted}/*.parquet"):
        vals = pq.read_table(f).column("number").to_pylist()
        if vals:
            assert vals == sorted(vals)
            ranges.append((vals[0], vals[-1]))
    ranges.sort()
    assert ranges and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    everything = spark.read.parquet(accepted)
    lo, hi = ranges[0]
    in_range = everything.where(F.col("number").between(lo, hi))
    assert in_range.count() == pq.read_table(
        [f for f in glob.glob(f"{accepted}/*.parquet")
         if pq.read_table(f).num_rows and pq.read_table(f).column("number")[0].as_py() == lo][0]).num_rows


def test_append_table_accumulates_like_union_all(spark):
    from quayside.sources.tables import append_table
    path = f"{work_folder(spark, 'test-append')}/t"
    rows = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    append_table(rows, path)
    append_table(rows, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == \
        [(1, "a"), (1, "a"), (2, None), (2, None)]


def test_load_spreads_repeated_and_missing_numbers(spark):
    path = work_folder(spark, "test-hot-load")
    rows = spark.range(0, 40_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("number"), F.lit(30).alias("age"), F.lit(3).alias("membership_years"))
    accepted, rejected = C.load_source(rows, path)
    sizes = [pq.read_metadata(f).num_rows for f in glob.glob(f"{rejected}/*.parquet")]
    assert sum(sizes) == 20_000 and max(sizes) < 5_000
    assert spark.read.parquet(accepted).count() == 20_000


def test_load_without_broadcasts_splits_a_hot_number(spark):
    path = work_folder(spark, "test-hot-load")
    rows = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, 7).alias("number"),
        F.lit(30).alias("age"), F.lit(3).alias("membership_years"))
    # No side is broadcast, and a few kB count as skewed.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        accepted, rejected = C.load_source(rows, path)
    finally:
        for name in conf:
            spark.conf.unset(name)
    numbers = [pq.read_table(f).column("number") for f in glob.glob(f"{rejected}/*.parquet")]
    hot, missing = [len(n) - n.null_count for n in numbers], [n.null_count for n in numbers]
    assert sum(hot) == sum(missing) == 20_000
    assert max(hot) < 15_000 and max(missing) < 15_000  # several tasks share either
    assert spark.read.parquet(accepted).count() == 20_000


def test_names_are_quoted_for_the_database():
    assert range_predicates("Number", [5], quote_of("jdbc:postgresql://db/x"))[1] == '"Number" >= 5'
    assert quote_of("jdbc:mysql://db/x") == "`"
