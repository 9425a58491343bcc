"""Topics and streaming jobs: publishing, restarts from a checkpoint,
replayed copies and a crash between a batch's write and its commit."""

from __future__ import annotations

import glob
import os
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quayside.plans import customers as C
from quayside.plans import weather as W
from quayside.plans.topics import stream_text
from quayside.session import work_folder
from quayside.sources.topics import Topic, publish, read_topic
from quayside.streaming.sinks import read_sink


def _topic(spark, name):
    return Topic(name, path=f"{work_folder(spark, 'test-topic')}/{name}", partitions=3)


def test_published_messages_have_rising_offsets_of_their_own(spark):
    topic = _topic(spark, "t")
    first = spark.range(10).select(F.col("id").cast("string").alias("value"))
    second = spark.range(10, 17).select(F.col("id").cast("string").alias("value"))
    assert publish(first, topic) == 10
    assert publish(second, topic) == 7
    assert publish(spark.range(0).select(F.lit("x").alias("value")), topic) == 0
    msgs = read_topic(spark, topic).collect()
    assert sorted(int(bytes(m.value)) for m in msgs) == list(range(17))
    assert all(m.key is None and m.topic == "t" for m in msgs)
    assert [int(bytes(m.value)) for m in sorted(msgs, key=lambda m: m.offset)] == list(range(17))
    assert len({m.offset for m in msgs}) == 17


def _land_copy(spark, topic, rows):
    """Land some records a second time, as an at-least-once landing job would."""
    rows.write.mode("append").parquet(topic.path)


def _customer_messages(spark, sf_dir):
    return read_topic(spark, C.landed_topic(sf_dir))


def _split(df, n):
    return [df.where(F.pmod(F.col("offset"), F.lit(n)) == i) for i in range(n)]


def test_customer_ingest_survives_restart_and_crash(spark, sf_dir):
    topic = _topic(spark, "customers")
    msgs = _customer_messages(spark, sf_dir)
    parts = _split(msgs, 3)
    parts[0].write.parquet(topic.path)
    folder = work_folder(spark, "test-ingest")
    store, ck = f"{folder}/store", f"{folder}/ck"
    C.run_ingest(spark, topic, store, ck, max_files_per_trigger=1)
    # A crash after the last batch wrote its output but before it committed:
    # drop that commit record so the restart replays the batch.
    commits = sorted(glob.glob(f"{ck}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    parts[1].write.mode("append").parquet(topic.path)
    _land_copy(spark, topic, parts[0].limit(50))
    C.run_ingest(spark, topic, store, ck, max_files_per_trigger=1)
    parts[2].write.mode("append").parquet(topic.path)
    C.run_ingest(spark, topic, store, ck, max_files_per_trigger=1)
    got = read_sink(spark, store).select(*C.STORED)
    want = C.typed_messages(msgs.distinct(), keep=()).select(*C.STORED)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_weather_ingest_ids_continue_across_restarts(spark, sf_dir):
    topic = _topic(spark, "weather")
    msgs = read_topic(spark, W.landed_topic(sf_dir))
    parts = _split(msgs, 2)
    parts[0].write.parquet(topic.path)
    base = W.store_table(spark, sf_dir)
    base_max = W.max_store_id(base)
    folder = work_folder(spark, "test-weather-ingest")
    W.run_weather_ingest(spark, topic, base, folder)
    parts[1].write.mode("append").parquet(topic.path)
    _land_copy(spark, topic, parts[1].limit(40))
    W.run_weather_ingest(spark, topic, base, folder)
    new = read_sink(spark, f"{folder}/store").collect()
    ids = sorted(r.id for r in new)
    assert ids == list(range(base_max + 1, base_max + 1 + len(new)))
    valid = W.decode_messages(msgs.distinct()).where("reason IS NULL")
    assert len(new) == valid.count()
    assert len({(r.partition, r.offset) for r in new}) == len(new)
    # Within a batch, ids follow (partition, offset); later batches get higher ids.
    by_batch = {}
    for r in new:
        by_batch.setdefault(r.batch_id, []).append(r)
    last = base_max
    for b in sorted(by_batch):
        rows = sorted(by_batch[b], key=lambda r: r.id)
        assert [(r.partition, r.offset) for r in rows] == sorted((r.partition, r.offset) for r in rows)
        assert rows[0].id == last + 1
        last = rows[-1].id
    quarantine = read_sink(spark, f"{folder}/quarantine")
    assert quarantine.count() == W.decode_messages(msgs.distinct()).where("reason IS NOT NULL").count()


def test_streaming_aggregate_equals_batch_after_restart(spark, sf_dir):
    topic = _topic(spark, "customers")
    msgs = _customer_messages(spark, sf_dir)
    parts = _split(msgs, 3)
    folder = work_folder(spark, "test-income-stream")
    parts[0].write.parquet(topic.path)
    first = {r.Age: r.UpdateVersion for r in C.maintain_income_by_age(spark, topic, folder).collect()}
    parts[1].write.mode("append").parquet(topic.path)
    _land_copy(spark, topic, parts[0].limit(30))
    parts[2].write.mode("append").parquet(topic.path)
    result = C.maintain_income_by_age(spark, topic, folder).collect()
    batch = C.income_by_age_run(C.typed_messages(msgs.distinct(), keep=()), 0)
    want = {r.Age: r.AverageIncome for r in batch.collect()}
    rows = dict(C.typed_messages(msgs.distinct(), keep=()).where("Age IS NOT NULL AND Income IS NOT NULL")
                .groupBy(F.col("Age").cast("int")).count().collect())
    got = {r.Age: (r.rows, r.AverageIncome, r.UpdateVersion) for r in result}
    assert set(got) == set(want)
    for age, (n, mean, version) in got.items():
        assert n == rows[age]
        assert abs(mean - want[age]) <= 1e-9 * abs(want[age])
        assert version >= first.get(age, version)


def test_empty_source_publishes_nothing(spark):
    topic = _topic(spark, "customers")
    missing_source = f"{work_folder(spark, 'test-empty')}/accepted"
    assert C.publish_snapshot(spark, missing_source, topic) == 0
    assert read_topic(spark, topic).isEmpty()


def test_same_snapshot_twice_gives_same_means(spark, sf_dir):
    stored = C.stored_customers(spark, C.landed_topic(sf_dir))
    once = {r.Age: r.AverageIncome for r in C.income_by_age_run(stored, 1).collect()}
    twice = {r.Age: r.AverageIncome for r in C.income_by_age_run(stored.unionAll(stored), 1).collect()}
    assert once.keys() == twice.keys()
    assert all(abs(once[a] - twice[a]) <= 1e-9 * abs(once[a]) for a in once)


def test_periodic_refresh_adds_a_run_when_the_table_has_grown(spark, sf_dir):
    import time
    topic = _topic(spark, "customers")
    folder = work_folder(spark, "test-refresh")
    parts = _split(_customer_messages(spark, sf_dir), 2)
    log = spark.read.parquet(f"{sf_dir}/income_versions.parquet")
    parts[0].write.parquet(topic.path)
    C.ingested_customers(spark, topic, folder)
    query = C.refresh_periodically(spark, f"{folder}/store", log, f"{folder}/log", f"{folder}/ck", period="1 seconds")

    def wait_for_refreshes(n):
        seen, deadline = query.lastProgress["batchId"] if query.lastProgress else -1, time.time() + 120
        while time.time() < deadline and (query.lastProgress or {"batchId": -1})["batchId"] < seen + n:
            time.sleep(0.5)
    try:
        wait_for_refreshes(4)
        parts[1].write.mode("append").parquet(topic.path)
        C.ingested_customers(spark, topic, folder)
        wait_for_refreshes(4)
    finally:
        query.stop()
    batches = sorted(r.batch_id for r in spark.read.parquet(f"{folder}/log").select("batch_id").distinct().collect())
    logged = log.agg(F.max("batch_id")).first()[0]
    assert batches == [logged + 1, logged + 2]


def test_copies_are_dropped_alike_with_and_without_blocks(spark):
    from quayside.sources.topics import one_per_message
    rows = [("t", 0, 1, "a", 1.5), ("t", 0, 1, "a", 1.5), ("t", 0, 1, "b", 1.5), ("t", 0, 2, None, 0.0), ("t", 0, 2, None, -0.0),
            ("t", 1, 1, "a", None), ("t", None, None, "a", 2.0), ("t", None, None, "a", 2.0), ("t", None, None, "c", 2.0),
            ("u", 0, 1, "a", 1.5), ("t", 0, 3, "d", float("nan")), ("t", 0, 3, "d", float("nan")), ("t", 0, 4, "e", -0.0)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v string, x double")
    for some in (df, df.limit(0)):
        want = sorted(map(str, one_per_message(some).collect()))
        got = one_per_message(some, W.topic_block(2)).drop("block")
        assert sorted(map(str, got.collect())) == want
    assert len(rows) - len(one_per_message(df).collect()) == 4


def test_unseen_messages_drops_positions_of_earlier_batches(spark):
    from quayside.streaming.sinks import batch_folder, unseen_messages
    table = f"{work_folder(spark, 'test-unseen')}/t"
    schema = "partition int, offset bigint, v string"
    spark.createDataFrame([(0, 0, "a"), (0, 1, "b"), (1, 5, "c")], schema) \
        .write.parquet(batch_folder(table, 0))
    spark.createDataFrame([(0, 2, "d")], schema).write.parquet(batch_folder(table, 1))
    batch = spark.createDataFrame([(0, 1, "b"), (0, 2, "d"), (0, 3, "e"), (1, 5, "c"), (2, 0, "f")],
                                  schema)
    # Batch 1 replayed: its own earlier output must not hide its rows.
    got = sorted(tuple(r) for r in unseen_messages(batch, 1, [table]).collect())
    assert got == [(0, 2, "d"), (0, 3, "e"), (2, 0, "f")]
    got = sorted(tuple(r) for r in unseen_messages(batch, 2, [table]).collect())
    assert got == [(0, 3, "e"), (2, 0, "f")]


def test_first_batch_is_not_read_for_its_offset_ranges(spark):
    from quayside.streaming.sinks import batch_folder, unseen_messages
    table = f"{work_folder(spark, 'test-unseen')}/t"
    batch = spark.createDataFrame([(0, 1, "b"), (0, None, None)], "partition int, offset bigint, v string")

    def jobs(group, batch_id):
        spark.sparkContext.setJobGroup(group, group)
        try:
            fresh = unseen_messages(batch, batch_id, [table])
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)), fresh

    ran, fresh = jobs("first batch", 0)
    assert ran == 0 and fresh.count() == 2
    fresh.write.parquet(batch_folder(table, 0))
    ran, fresh = jobs("second batch", 1)
    assert ran > 0 and [tuple(r) for r in fresh.collect()] == [(0, None, None)]


def test_stream_dedupe_modes_drop_landed_copies(spark, sf_dir):
    from quayside.sources.topics import read_topic_stream
    from quayside.streaming.sinks import foreach_batch, run_to_end, stream_to_table
    topic = _topic(spark, "weather")
    msgs = read_topic(spark, W.landed_topic(sf_dir))
    first, second = _split(msgs, 2)
    first.write.parquet(topic.path)
    _land_copy(spark, topic, first.limit(25))
    second.write.mode("append").parquet(topic.path)
    distinct = msgs.select("partition", "offset").distinct().count()
    for mode in ("state",):
        folder = work_folder(spark, f"test-dedupe-{mode}")
        stream = read_topic_stream(spark, topic, dedupe=mode, max_files_per_trigger=2)
        run_to_end(stream_to_table(stream.select("partition", "offset"), f"{folder}/t", f"{folder}/ck"))
        got = read_sink(spark, f"{folder}/t")
        assert got.count() == distinct, mode
        assert got.select("partition", "offset").distinct().count() == distinct, mode


def test_hourly_aggregate_survives_restart(spark, sf_dir):
    topic = _topic(spark, "weather")
    msgs = read_topic(spark, W.landed_topic(sf_dir))
    first, second = _split(msgs, 2)
    folder = work_folder(spark, "test-hourly")
    first.write.parquet(topic.path)
    W.maintain_hourly_temperatures(spark, topic, folder).count()
    _land_copy(spark, topic, first.limit(40))
    second.write.mode("append").parquet(topic.path)
    got = {(r.city, r.hour): (r.readings, r.mean_temp, r.min_temp, r.max_temp)
           for r in W.maintain_hourly_temperatures(spark, topic, folder).collect()}
    valid = W.decode_messages(msgs.distinct()).where(
        "reason IS NULL AND city IS NOT NULL AND temperature IS NOT NULL")
    want = {(r.city, r.hour): (r.n, r.m, r.lo, r.hi) for r in valid.groupBy(
        "city", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("m"),
        F.min("temperature").alias("lo"), F.max("temperature").alias("hi")).collect()}
    assert set(got) == set(want)
    for k, (n, m, lo, hi) in got.items():
        wn, wm, wlo, whi = want[k]
        assert (n, lo, hi) == (wn, wlo, whi) and abs(m - wm) <= 1e-9 * max(1.0, abs(wm))


def test_files_dated_long_ago_are_stored_after_a_restart(spark, sf_dir):
    topic = _topic(spark, "customers")
    parts = _split(_customer_messages(spark, sf_dir), 2)
    folder = work_folder(spark, "test-old-files")
    store, ck = f"{folder}/store", f"{folder}/ck"
    parts[0].write.parquet(topic.path)
    C.run_ingest(spark, topic, store, ck)
    known = set(glob.glob(f"{topic.path}/*.parquet"))
    parts[1].write.mode("append").parquet(topic.path)
    for path in set(glob.glob(f"{topic.path}/*.parquet")) - known:
        ten_days_back = os.path.getmtime(path) - 10 * 86400
        os.utime(path, (ten_days_back, ten_days_back))
    C.run_ingest(spark, topic, store, ck)
    stored = read_sink(spark, store).select("partition", "offset").distinct().count()
    assert stored == read_topic(spark, topic).select("partition", "offset").distinct().count()


@pytest.mark.parametrize("written", [True, False])
def test_repeated_run_sends_each_message_once(spark, monkeypatch, written):
    topic = _topic(spark, "t")
    rows = spark.range(20).select(F.col("id").cast("string").alias("value"))
    publish(rows, topic, run="first")
    write = DataFrameWriter.save

    def die(self, path, *a):
        if written:  # the publisher dies before it hears of its success
            write(self, path, *a)
        raise RuntimeError("made up for the test")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(DataFrameWriter, "save", die)
        publish(rows, topic, run="second")
    publish(rows, topic, run="third")
    assert publish(rows, topic, run="second") == 20
    sent = read_topic(spark, topic)
    assert sent.count() == 60 == sent.select("partition", "offset").distinct().count()


def test_publish_writes_with_the_tasks_of_its_input(spark):
    topic = _topic(spark, "t")
    publish(spark.range(0, 60_000, 1, 6).select(F.col("id").cast("string").alias("value")), topic)
    assert len(glob.glob(f"{topic.path}/*/*.parquet")) == 6


def test_current_customers_and_texts_resume(spark, sf_dir):
    topic = _topic(spark, "customers")
    msgs = _customer_messages(spark, sf_dir)
    parts = _split(msgs, 2)
    folder = work_folder(spark, "test-resume")
    for part in parts:
        part.write.mode("append").parquet(topic.path)
        current = C.maintain_current_customers(spark, topic, f"{folder}/current", max_files_per_trigger=4)
        texts = stream_text(spark, topic, f"{folder}/text")
    want = C.latest_per_key(C.typed_messages(msgs, keep=C.NEWEST).where("Number IS NOT NULL"), ["Number"], C.NEWEST)
    want = want.select(*C.STORED, F.col("timestamp").alias("last_timestamp"))
    assert current.exceptAll(want).isEmpty() and want.exceptAll(current).isEmpty()
    want = C.message_text(msgs).distinct()
    assert texts.exceptAll(want.select(texts.columns)).isEmpty() and texts.count() == want.count()


def test_closed_hours_appear_once_and_late_messages_are_dropped(spark):
    topic = _topic(spark, "weather")
    folder = work_folder(spark, "test-final-hours")

    def send(hour, minute, temp):
        value = F.lit(f'{{"city": "Oslo", "temperature": {temp}, "condition": "rain"}}')
        publish(spark.range(1).select(value.alias("value")), topic, at=datetime(2025, 3, 1, hour, minute, tzinfo=timezone.utc))
        return {r.hour.hour: (r.readings, r.mean_temp) for r in W.finalize_hours(spark, topic, folder).collect()}

    assert send(1, 10, 4) == {}
    assert send(1, 50, 6) == {}
    assert send(5, 0, 9) == {1: (2, 5.0)}
    assert send(1, 20, 50) == {1: (2, 5.0)}
    assert send(9, 0, 1) == {1: (2, 5.0), 5: (1, 9.0)}


def _landed_in_several_files(spark, table, texts):
    """A tables folder whose topic is itself a folder, with a file per message."""
    tables = work_folder(spark, "test-landed-folder")
    rows = spark.createDataFrame(list(enumerate(texts)), "offset bigint, value string").repartition(len(texts), "offset")
    rows.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"), F.lit(table).alias("topic"),
                F.lit(0).alias("partition"), "offset", (F.lit(1740790800) + F.col("offset") * 7200).cast("timestamp").alias("timestamp"),
                F.lit(0).alias("timestampType")).write.parquet(f"{tables}/{table}.parquet")
    spark.range(1).write.parquet(f"{tables}/other.parquet")
    return tables


def test_income_is_streamed_from_a_topic_of_several_files(spark):
    # Messages made up for the test.
    tables = _landed_in_several_files(spark, "customer_messages", [
        f'{{"number": {n}, "age": {age}, "income": {income}, "spending_score": 1, "membership_years": 1, '
        f'"purchase_frequency": 1, "last_purchase_amount": 1}}' for n, age, income in [(1, 30, 100), (2, 30, 300), (3, 41, 50)]])
    got = C.income_by_age_stream(spark, tables).collect()
    assert sorted((r.Age, r.rows, r.AverageIncome) for r in got) == [(30, 2, 200.0), (41, 1, 50.0)]
    assert C.typed_messages(read_topic(spark, C.landed_topic(tables)), keep=()).count() == 3


# Made up for the test: readings two hours apart.
READINGS = [f'{{"city": "{city}", "temperature": {temp}, "condition": "rain"}}' for city, temp in [("Oslo", 4), ("Oslo", 8), ("Bergen", 5)]]


def test_city_statistics_are_streamed_from_a_topic_of_several_files(spark):
    got = W.weather_city_stats_stream(spark, _landed_in_several_files(spark, "weather_messages", READINGS)).collect()
    assert sorted((r.city, r.readings, r.mean_temp) for r in got) == [("Bergen", 1, 5.0), ("Oslo", 2, 6.0)]


def test_hours_are_streamed_from_a_topic_of_several_files(spark):
    got = W.weather_hourly_stream(spark, _landed_in_several_files(spark, "weather_messages", READINGS)).collect()
    assert sorted((r.city, r.hour.hour, r.readings, r.mean_temp) for r in got) == [
        ("Bergen", 5, 1, 5.0), ("Oslo", 1, 1, 4.0), ("Oslo", 3, 1, 8.0)]


def test_final_hours_are_streamed_from_a_topic_of_several_files(spark):
    got = W.weather_hourly_watermarked(spark, _landed_in_several_files(spark, "weather_messages", READINGS)).collect()
    # The hours from 3 on stay open: no later message closes them.
    assert sorted((r.city, r.hour.hour, r.mean_temp) for r in got) == [("Oslo", 1, 4.0)]
