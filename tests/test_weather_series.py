"""Hourly series and recovered outages on small tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quayside.plans import weather as W

START = datetime(2025, 3, 1)


def _store(spark, rows):
    return spark.createDataFrame([(i, city, float(i), None, START + timedelta(seconds=at)) for i, city, at in rows],
                                 "id bigint, city string, temperature double, condition string, timestamp timestamp_ntz")


def test_hours_are_filled_across_blocks(spark):
    rows = [(1, "Oslo", 600), (2, "Oslo", 1200), (3, "Oslo", 7200), (4, "Oslo", 7200), (5, "Oslo", 36_001), (6, "Bergen", 39_000),
            (7, None, 90_000), (8, "Late", 43_300), (9, "Oslo", 43_400)]
    want = [("Bergen", 11, 6, 600), ("Bergen", 12, 6, 4200)]
    want += [("Oslo", 1, 2, 2400)] + [("Oslo", h, 4, (h - 2) * 3600) for h in range(2, 11)]
    want += [("Oslo", h, 5, h * 3600 - 36_001) for h in (11, 12)]
    for block in (1, 4, 10_000):
        got = W.hourly_series(_store(spark, rows), hours_per_block=block).collect()
        assert sorted((r.city, (r.hour - START).seconds // 3600, int(r.temperature), r.age_seconds) for r in got) == want
    assert W.hourly_series(_store(spark, rows).limit(0)).count() == 0


def test_reply_in_two_outages_is_recovered_once(spark):
    at = {n: START + timedelta(hours=n) for n in range(100)}
    outages = spark.createDataFrame([("Oslo", at[1], at[60]), ("Oslo", at[30], at[70]), ("Bergen", at[1], at[2])],
                                    "city string, gap_start timestamp_ntz, gap_end timestamp_ntz")
    good = '{"main": {"temp": 4}, "weather": [{"description": "rain"}]}'
    replies = spark.createDataFrame(
        [(1, 7, "Oslo", 500, good, at[40]), (2, 7, "Oslo", 200, good, at[40]), (3, 7, "Oslo", 200, good, at[41]),
         (4, 8, "Oslo", 200, good, at[1]), (5, 9, "Oslo", 200, "", at[50]), (6, 9, "Bergen", 200, good, at[50]),
         (7, 9, "Oslo", 200, good, at[69])],
        "fetch_id bigint, poll_round bigint, city string, status int, body string, requested_at timestamp_ntz").withColumn(
        "requested_at", F.col("requested_at").cast("timestamp"))
    assert sorted(r.fetch_id for r in W.recovered_replies(outages, replies).collect()) == [2, 7]
