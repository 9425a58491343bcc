"""Per-key fetches and the polling stream, with a pure fake transport."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from quayside.plans import weather as W
from quayside.session import work_folder
from quayside.sources.polling import RoundReader, fetch_per_key
from quayside.sources.topics import Topic


def fake_fetch(key, round_no):
    """Made-up transport for the test: a reply built from key and round,
    and a failure for one key."""
    if key == "Nowhere":
        raise RuntimeError("no response")
    return 200, f'{{"main": {{"temp": {len(key) + round_no}}}, "weather": [{{"description": "r{round_no}"}}]}}'


def test_fetch_per_key_turns_failures_into_rows(spark):
    keys = spark.createDataFrame([(1, "Oslo"), (2, "Nowhere"), (3, " Bergen ")],
                                 "city_id bigint, name string")
    got = {r.city_id: r for r in fetch_per_key(keys, "name", fake_fetch, keep=("city_id",),
                                                round_no=2, partitions=2).collect()}
    assert got[1].status == 200 and '"temp": 6' in got[1].body and got[1].error is None
    assert got[2].status is None and got[2].body is None and got[2].error == "no response"
    assert got[3].key == " Bergen " and '"temp": 10' in got[3].body


def test_each_task_fetches_its_keys_in_order(spark):
    keys = spark.createDataFrame([(i, f"city{i * 37 % 100:02}") for i in range(100)], "city_id bigint, name string")
    got = fetch_per_key(keys, "name", fake_fetch, partitions=3).withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == 100
    for task in range(3):
        fetched = [r.key for r in got if r.task == task]
        assert fetched and fetched == sorted(fetched)


def test_tasks_fetch_separate_ranges_of_keys(spark):
    rows = [(i, f"city{i * 37 % 100:02}") for i in range(100)] + [(i, "city50") for i in range(100, 200)]
    keys = spark.createDataFrame(rows, "city_id bigint, name string").repartition(20)
    got = fetch_per_key(keys, "name", fake_fetch, ("city_id",)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.city_id, r.key) for r in got) == sorted(rows)
    tasks = {}
    for r in got:
        tasks.setdefault(r.task, []).append(r.key)
    ranges = sorted((min(keys), max(keys)) for keys in tasks.values())
    assert all(end <= start for (_, end), (start, _) in zip(ranges, ranges[1:]))
    assert sum("city50" in keys for keys in tasks.values()) > 1


def test_poll_stream_resumes_at_first_uncommitted_round(spark):
    keys = spark.createDataFrame([(i, f"city{i}") for i in range(20)] + [(99, "Nowhere")],
                                 "city_id bigint, name string")
    folder = f"{work_folder(spark, 'test-poll')}/poll"
    first = W.poll_stream(spark, keys, folder, fake_fetch, rounds=2)
    assert sorted({r.round for r in first.collect()}) == [0, 1]
    both = W.poll_stream(spark, keys, folder, fake_fetch, rounds=3).collect()
    assert len(both) == 3 * 21
    assert len({(r.round, r.city_id) for r in both}) == len(both)
    errors = [r for r in both if r.city_id == 99]
    assert all(r.error == "no response" and r.status is None for r in errors)
    sample = next(r for r in both if r.round == 2 and r.city_id == 5)
    assert '"temp": 7' in sample.body


def test_one_key_is_polled(spark):
    keys = spark.createDataFrame([(1, "Oslo")], "city_id bigint, name string")
    got = W.poll_stream(spark, keys, work_folder(spark, "test-one-key"), fake_fetch, rounds=1).collect()
    assert [(r.round, r.city_id, r.status) for r in got] == [(0, 1, 200)]


def test_rounds_open_on_schedule():
    now = time.time()
    assert RoundReader({"start_epoch": str(now - 130), "period_s": "60"}).latestOffset() == {"round": 3}
    assert RoundReader({"start_epoch": str(now)}).latestOffset() == {"round": 1}


def test_rounds_missed_during_a_stop_are_left_out():
    (open_round,) = RoundReader({"start_epoch": "0"}).partitions({"round": 3}, {"round": 1443})
    assert [n for n, in RoundReader({}).read(open_round)] == [1442]
    (every,) = RoundReader({"rounds": "5"}).partitions({"round": 3}, {"round": 5})
    assert [n for n, in RoundReader({}).read(every)] == [3, 4]


def test_repeated_round_publishes_each_reply_once(spark):
    keys = spark.createDataFrame([(1, "Oslo"), (2, "Nowhere"), (3, "Bergen")], "city_id bigint, name string")
    folder = work_folder(spark, "test-poll-topic")
    topic = Topic("weather", path=f"{folder}/topic")
    W.poll_to_topic(spark, keys, f"{folder}/poll", fake_fetch, topic, rounds=2)
    # As after a crash before the last commit: the round runs again.
    for name in os.listdir(f"{folder}/poll/checkpoint/commits"):
        os.remove(f"{folder}/poll/checkpoint/commits/{name}")
    got = W.poll_to_topic(spark, keys, f"{folder}/poll", fake_fetch, topic, rounds=3)
    assert sorted((r.city, r.temperature) for r in got.collect()) == [
        ("Bergen", 6.0), ("Bergen", 7.0), ("Bergen", 8.0), ("Oslo", 4.0), ("Oslo", 5.0), ("Oslo", 6.0)]
    assert spark.read.parquet(f"{folder}/poll/published/2/report").first()["rows"] == 2


def test_flattened_publish_round_trips(spark, sf_dir):
    published = W.weather_poll_publish(spark, sf_dir)
    back = published.select("city", "temperature", "condition",
                            F.from_json(F.col("value").cast("string"),
                                        "city string, temperature double, condition string").alias("j"))
    assert back.where(~(F.col("city").eqNullSafe(F.col("j.city"))
                        & F.col("temperature").eqNullSafe(F.col("j.temperature"))
                        & F.col("condition").eqNullSafe(F.col("j.condition")))).isEmpty()


class OrderedFetch:
    """Made-up transport for the test: it answers the keys of a task in order only."""
    last = ""

    def __call__(self, key, round_no):
        if key < self.last:
            raise RuntimeError("out of order")
        self.last = key
        return fake_fetch(key, round_no)


def test_every_reply_is_published_by_a_transport_that_needs_order(spark):
    keys = spark.createDataFrame([(i, f"city{i * 37 % 100:02}") for i in range(100)], "city_id bigint, name string")
    folder = work_folder(spark, "test-ordered-topic")
    got = W.poll_to_topic(spark, keys, f"{folder}/poll", OrderedFetch(), Topic("weather", path=f"{folder}/topic"), rounds=2)
    assert got.count() == 200
