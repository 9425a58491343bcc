"""Refreshes, publishing of changes and segments of customers on small tables."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from quayside.plans import customers as C
from quayside.session import work_folder
from quayside.sources.topics import Topic, publish, read_topic
from quayside.streaming.sinks import batch_folder


def test_days_without_new_rows_add_no_version(spark):
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(30, 10.0, start), (30, 20.0, start + timedelta(days=2)), (None, 5.0, start + timedelta(days=4)),
            (41, 7.0, start + timedelta(days=40))]
    stored = spark.createDataFrame(rows, "Age smallint, Income double, timestamp timestamp")
    got = C.write_daily_versions(stored, work_folder(spark, "test-days"), 7, only_grown=True).collect()
    versions = {(r.UpdateVersion - int(start.timestamp())) // 86400: (r.Age, r.AverageIncome) for r in got}
    assert versions == {1: (30, 10.0), 3: (30, 15.0), 5: (30, 15.0)}
    assert C.write_daily_versions(stored.limit(0), work_folder(spark, "test-days"), 7, only_grown=True).count() == 0


def test_refresh_only_when_the_stored_table_has_grown(spark):
    folder = work_folder(spark, "test-grown")
    empty = spark.createDataFrame([], "age int, average_income double, update_version bigint, batch_id bigint")

    def refresh(version):
        return C.refresh_if_grown(spark, f"{folder}/store", empty, f"{folder}/log", version)

    def store(number):
        spark.createDataFrame([(number, 30, 10.0 * number)], "Number bigint, Age smallint, Income double").write.parquet(
            batch_folder(f"{folder}/store", number))
    assert not refresh(1)
    store(1)
    assert refresh(2) and not refresh(3)
    store(2)
    assert refresh(4) and not refresh(5)
    log = spark.read.parquet(f"{folder}/log").orderBy("batch_id").collect()
    assert [(r.update_version, r.average_income) for r in log] == [(2, 10.0), (4, 15.0)]


def test_second_run_publishes_only_unreadable_numbers(spark, sf_dir):
    folder = work_folder(spark, "test-changes")
    accepted = C.customer_source_load(spark, sf_dir).where("number % 3 = 0")
    unreadable = accepted.limit(2).withColumn("number", -1 - F.col("number"))
    accepted = accepted.unionAll(unreadable).persist()
    topic = Topic("customers", path=f"{folder}/topic")
    nobody = spark.createDataFrame([], C.CURRENT_SCHEMA)
    first = C.publish_changes(accepted, nobody, topic, f"{folder}/first")
    assert first.count() == accepted.count() == read_topic(spark, topic).count()
    assert {r[0] for r in first.select("change_kind").distinct().collect()} == {"insert"}
    C.publish_changes(accepted, nobody, topic, f"{folder}/first")  # repeated: nothing is sent again
    assert read_topic(spark, topic).count() == accepted.count()
    current = C.maintain_current_customers(spark, topic, f"{folder}/current")
    again = C.publish_changes(accepted, current, topic, f"{folder}/second")
    assert sorted(r.number for r in again.collect()) == sorted(r.number for r in unreadable.collect())
    richer = accepted.withColumn("income", F.when(F.col("number") == 3, F.col("income") + 1).otherwise(F.col("income")).cast("decimal(11,5)"))
    changes = C.changed_customers(richer.where("number > 0"), current).collect()
    assert [(r.row.number, r.change_kind) for r in changes] == [(r.number, "update") for r in accepted.where("number = 3").collect()]


def test_merge_rewrites_only_the_buckets_it_touches(spark):
    folder = work_folder(spark, "test-buckets")
    topic = Topic("customers", path=f"{folder}/topic")

    def send(numbers, age):
        text = F.concat(F.lit('{"number": '), F.col("id").cast("string"), F.lit(f', "age": {age}}}'))
        publish(spark.range(*numbers).select(text.alias("value")), topic)
        return {r.Number: r.Age for r in C.maintain_current_customers(spark, topic, f"{folder}/state", buckets=8).collect()}
    assert send((0, 100), 30) == dict.fromkeys(range(100), 30)
    assert send((4, 5), 31) == dict.fromkeys(range(100), 30) | {4: 31}
    assert send((200, 202), 50) == dict.fromkeys(range(100), 30) | {4: 31, 200: 50, 201: 50}
    assert len(glob.glob(f"{folder}/state/current/batch_id=0/bucket=*")) == 8
    assert len(glob.glob(f"{folder}/state/current/batch_id=1/bucket=*")) == 1


def _best_split(points, k, tries=30):
    """Least sum of squares of many plain k-means runs."""
    rng, least = np.random.default_rng(0), np.inf
    for _ in range(tries):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[own == c].mean(0) if (own == c).any() else centres[c] for c in range(k)])
        least = min(least, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return least


def test_segments_are_close_to_the_best_split(spark, sf_dir):
    found = {r.number: r.segment for r in C.customer_segments(spark, sf_dir).collect()}
    rows = C.customer_source_load(spark, sf_dir).collect()
    assert len(found) == len(rows) and set(found.values()) == {1, 2, 3, 4, 5}
    raw = np.array([[float(x) for x in r[1:]] for r in rows])
    points, own = (raw - raw.mean(0)) / raw.std(0), np.array([found[r.number] for r in rows])
    centres = np.array([points[own == s].mean(0) for s in range(1, 6)])
    far = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
    mine = far[np.arange(len(own)), own - 1]
    assert (mine - far.min(1)).max() <= 0.05
    assert (mine ** 2).sum() <= 1.1 * _best_split(points, 5)
    incomes = [raw[own == s, 1].mean() for s in range(1, 6)]
    assert incomes == sorted(incomes)


def test_segments_of_few_customers(spark):
    rows = [(i, 30, 10 * (i % 3), 1, 2, 3, 4) for i in range(12)]
    few = spark.createDataFrame(rows, "number bigint, age int, income int, spending_score int, membership_years int, "
                                      "purchase_frequency int, last_purchase_amount int")
    assert {(r.number % 3, r.segment) for r in C.segment_customers(few).collect()} == {(0, 1), (1, 2), (2, 3)}
    assert C.segment_customers(few.limit(0)).count() == 0
