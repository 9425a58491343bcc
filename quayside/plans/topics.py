"""Monitoring of landed topics: offsets, completeness and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import utf8_text
from quayside.session import read_table
from quayside.sources.topics import POSITION, Topic, one_per_message, read_topic
from quayside.streaming.landing import land_messages
from quayside.streaming.sinks import read_sink


def landed_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both landed topics as one table of records, copies included."""
    topics = [Topic("customers", path=tables_dir, file_glob="customer_messages.parquet"),
              Topic("weather", path=tables_dir, file_glob="weather_messages.parquet")]
    frames = [read_topic(spark, t) for t in topics]
    return frames[0].unionByName(frames[1])


def topic_offsets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct messages, landed copies,
    offsets missing inside the range and the producer-time span.  Copies
    are counted per offset first, so no task sees a partition's rows."""
    rows = landed_topics(spark, tables_dir).select(*POSITION, "timestamp")
    per_offset = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    out = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.sum("n").alias("rows"),
        F.min("t0").alias("first_time"), F.max("t1").alias("last_time"))
    return out.select("topic", "partition", "min_offset", "max_offset", "messages",
                      (F.col("rows") - F.col("messages")).cast("long").alias("copies"),
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
                      .cast("long").alias("missing"),
                      "first_time", "last_time")


def topic_hourly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, value bytes and NULL values per topic and hour of producer time, each
    message once."""
    sizes = landed_topics(spark, tables_dir).select(
        *POSITION, "timestamp", F.octet_length("value").alias("bytes"),
        F.col("value").isNull().alias("null_value"))
    rows = one_per_message(sizes)
    return rows.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.sum(F.col("null_value").cast("long")).alias("null_values"))


def topic_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each streaming job is behind: per partition of the topics it
    reads, its last committed offset against the landed end."""
    commits = read_table(spark, tables_dir, "topic_commits")
    known = F.when(F.col("next_offset").isNotNull(), F.col("commit_id"))
    done = commits.groupBy("job", "topic", "partition").agg(
        F.max_by("next_offset", known).alias("committed_offset"), F.max_by("committed_at", known).alias("committed_at"))
    landed = landed_topics(spark, tables_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))
    readable = commits.select("job", "topic").distinct().join(landed, "topic")
    return readable.join(done, ["job", "topic", "partition"], "full").select(
        "job", "topic", "partition", "committed_offset", "committed_at", "end_offset",
        (F.col("end_offset") - F.coalesce("committed_offset", "first_offset")).alias("lag"))


def stream_text(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Stream a topic into a table of message texts with their topic
    position, each message once and without streaming state (see
    ``land_messages``), and read the table back.  Calling it again with the
    same ``folder`` resumes from the checkpoint there."""
    land_messages(spark, topic, f"{folder}/table", f"{folder}/checkpoint",
                  lambda batch: batch.select(*POSITION, "timestamp", utf8_text("value").alias("text")))
    schema = "topic string, partition int, offset bigint, timestamp timestamp, text string"
    return read_sink(spark, f"{folder}/table", schema).drop("batch_id")


# ------------------------------------------------------ reference SQL

_LANDED_SQL = """
landed AS (SELECT * FROM customer_messages UNION ALL SELECT * FROM weather_messages)"""

TOPIC_OFFSETS_SQL = f"""WITH {_LANDED_SQL}
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset")::BIGINT AS messages,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS copies,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM landed GROUP BY topic, partition"""

TOPIC_HOURLY_RATES_SQL = f"""WITH {_LANDED_SQL}
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*)::BIGINT AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values
FROM (SELECT DISTINCT * FROM landed) GROUP BY ALL"""

TOPIC_CONSUMER_LAG_SQL = f"""WITH {_LANDED_SQL},
ends AS (SELECT topic, partition, min("offset") AS lo, max("offset") + 1 AS hi FROM landed GROUP BY ALL),
done AS (SELECT job, topic, partition, arg_max(next_offset, commit_id) AS o, arg_max(committed_at, commit_id) AS t
         FROM topic_commits WHERE next_offset IS NOT NULL GROUP BY ALL),
places AS (SELECT job, topic, partition FROM topic_commits
           UNION SELECT c.job, c.topic, e.partition FROM topic_commits c JOIN ends e USING (topic))
SELECT job, topic, partition, o AS committed_offset, t AS committed_at, hi AS end_offset,
       hi - coalesce(o, lo) AS lag
FROM places LEFT JOIN done USING (job, topic, partition) LEFT JOIN ends USING (topic, partition)"""
