"""The weather feed.

City keys are polled for current weather; replies are flattened to city,
temperature and condition and published as three-key JSON messages to the
``weather`` topic; the ingest stream decodes them, quarantines bad ones,
gives each a consecutive id and an ingest time and appends them to the
observation store, which is exported as JSON.  The remaining jobs read
the store for summaries, change feeds and monitoring.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_codec import decode_json, encode_json, flatten_json
from quayside.functions.text import fold_case, strip_unicode_space, utf8_text
from quayside.operators.aggregates import approx_distinct, approx_quantiles
from quayside.operators.sequences import (block_of, number_rows, with_neighbour,
                                          with_running_max_before)
from quayside.operators.versions import first_per_key, latest_per_key, stamp_ingest_time
from quayside.plans.topics import stream_text
from quayside.session import read_table, spread, work_folder
from quayside.sources.files import path_exists
from quayside.sources.polling import Fetch, RoundSource, fetch_per_key
from quayside.sources.tables import (export_json_arrays, export_jsonl, footer_bounds,
                                     read_json_arrays, scan_table, write_by_date, write_once)
from quayside.sources.topics import (POSITION, Topic, one_per_message, publish, read_topic,
                                     read_topic_stream, report_sent)
from quayside.streaming.landing import land_messages, stream_landed
from quayside.streaming.sinks import (batch_folder, foreach_batch, read_sink, run_to_end,
                                      stream_to_table, unseen_messages)

MESSAGE_FIELDS = {"city": "string", "temperature": "number", "condition": "string"}
REPLY_PATHS = {"temperature": ("$.main.temp", "number"),
               "condition": ("$.weather[0].description", "string")}
STORE_SCHEMA = "id bigint, city string, temperature double, condition string, timestamp timestamp_ntz"
STORE_COLUMNS = ["id", "city", "temperature", "condition", "timestamp"]
EXPORT_SCHEMA = "id bigint, city string, temperature double, condition string, timestamp string"
# Offsets (and ids) per block of an ordered scan; bounds the rows one task
# orders at a time.
BLOCK = 1_000_000
# The same where whole messages are shuffled by block: small enough to spread them evenly.
MESSAGE_BLOCK = 20_000


def landed_topic(tables_dir: str) -> Topic:
    """The weather topic as landed in ``tables_dir``."""
    return Topic("weather", path=tables_dir, file_glob="weather_messages.parquet")


def store_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation store as delivered in ``tables_dir``."""
    return read_table(spark, tables_dir, "weather_store")


# ------------------------------------------------------------ decode

def decode_messages(messages: DataFrame) -> DataFrame:
    """Validate and decode weather messages; ``reason`` is NULL for valid
    ones (see ``decode_json``)."""
    keep = ("topic", "partition", "offset", "timestamp")
    texts = messages.select(*keep, utf8_text("value").alias("text"))
    return decode_json(texts, "text", MESSAGE_FIELDS, keep=keep)


def valid_messages(spark: SparkSession, tables_dir: str, block: F.Column | None = None) -> DataFrame:
    """Decoded valid messages, one per message position (see ``one_per_message``)."""
    decoded = decode_messages(read_topic(spark, landed_topic(tables_dir)))
    return one_per_message(decoded.where(F.col("reason").isNull()).select(
        *POSITION, "timestamp", "city", "temperature", "condition"), block).drop("topic")


def weather_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid weather messages decoded to city, temperature and condition, each message once."""
    return valid_messages(spark, tables_dir)


def weather_decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid weather messages with their text and the reason they were refused."""
    decoded = decode_messages(read_topic(spark, landed_topic(tables_dir)))
    return one_per_message(decoded.where(F.col("reason").isNotNull()).select(
        *POSITION, "timestamp", "text", "reason")).drop("topic")


def weather_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather topic streamed into a text table, each message once."""
    return stream_text(spark, landed_topic(tables_dir), work_folder(spark, "weather-text"))


def max_store_id(store: DataFrame) -> int:
    """Highest id in a store, 0 when it is empty."""
    top = store.agg(F.max("id")).first()[0]
    return 0 if top is None else int(top)


def stored_max_id(spark: SparkSession, tables_dir: str) -> int:
    """Highest id of the delivered store, answered from Parquet footers."""
    bounds = footer_bounds(spark, f"{tables_dir.rstrip('/')}/weather_store.parquet", "id")
    if bounds is None:
        return max_store_id(store_table(spark, tables_dir))
    return 0 if bounds["hi"] is None else int(bounds["hi"])


def topic_block(size: int = BLOCK) -> F.Column:
    """Block of a message: its partition and a range of ``size`` offsets."""
    return F.struct("partition", block_of("offset", size))


def assign_ids(valid: DataFrame, after: int, block: F.Column | None = None) -> DataFrame:
    """Ids after+1, after+2, ... in (partition, offset) order."""
    return number_rows(valid, ["partition", "offset"], topic_block() if block is None else block, start=after, name="id")


def weather_assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages numbered in (partition, offset) order after the store's highest id."""
    # Copies are dropped and ids counted in the same blocks, so messages are shuffled once.
    valid = valid_messages(spark, tables_dir, topic_block(MESSAGE_BLOCK))
    numbered = assign_ids(valid, stored_max_id(spark, tables_dir), F.col("block"))
    return numbered.select("id", "partition", "offset", "city", "temperature", "condition")


# ------------------------------------------------------------ ingest

def run_weather_ingest(spark: SparkSession, topic: Topic, base_store: DataFrame,
                       folder: str, max_files_per_trigger: int | None = None,
                       timeout_s: float | None = None, base_max: int | None = None) -> None:
    """Stream a weather topic into the store kept under ``folder``.

    Per micro-batch: invalid messages go to ``quarantine``; valid ones get
    ids continuing after the highest id of the base store and of earlier
    batches, the batch's ingest clock, and are appended to ``store``.  A
    one-row-per-batch ledger records each batch's last id, so a replayed
    batch recomputes the same ids from the same ledger.  No streaming state
    is kept: copies within a batch are dropped after decoding, and positions
    stored by earlier batches through ``unseen_messages``.  The decoded batch
    is cached once for the two writes."""
    if base_max is None:
        base_max = max_store_id(base_store)
    ledger = f"{folder}/ledger"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        rows = one_per_message(decode_messages(spread(batch))).drop("topic").persist()
        decoded = unseen_messages(rows, batch_id,
                                  [f"{folder}/store", f"{folder}/quarantine"]).persist()
        try:
            write_once(decoded.where(F.col("reason").isNotNull())
                       .select("partition", "offset", "timestamp", "text", "reason")
                       .sortWithinPartitions("partition", "offset"),
                       batch_folder(f"{folder}/quarantine", batch_id))
            earlier = read_sink(spark, ledger, "last_id bigint") \
                .where(F.col("batch_id") < batch_id).agg(F.max("last_id")).first()[0]
            after = max(base_max, 0 if earlier is None else int(earlier))
            valid = decoded.where(F.col("reason").isNull())
            rows = stamp_ingest_time(assign_ids(valid, after), datetime.now(timezone.utc)) \
                .select(*STORE_COLUMNS, "partition", "offset")
            stored = Observation(f"ingest_{batch_id}_{uuid.uuid4().hex[:8]}")
            write_once(rows.observe(stored, F.count(F.lit(1)).alias("n"))
                       .sortWithinPartitions("partition", "offset"),
                       batch_folder(f"{folder}/store", batch_id))
            try:
                n = int(stored.get["n"])
            except Exception:  # no metrics: the batch's output was kept from before
                n = spark.read.parquet(batch_folder(f"{folder}/store", batch_id)).count()
            write_once(spark.createDataFrame([(after + n,)], "last_id bigint").coalesce(1),
                       batch_folder(ledger, batch_id))
        finally:
            decoded.unpersist()
            rows.unpersist()

    stream = read_topic_stream(spark, topic, dedupe="none",
                               max_files_per_trigger=max_files_per_trigger)
    run_to_end(foreach_batch(stream, f"{folder}/checkpoint", ingest), timeout_s)


def ingested_store(spark: SparkSession, base_store: DataFrame, folder: str) -> DataFrame:
    """The base store plus every row the ingest under ``folder`` appended."""
    new = read_sink(spark, f"{folder}/store", STORE_SCHEMA + ", partition int, offset bigint")
    return base_store.select(*STORE_COLUMNS).unionByName(new.select(*STORE_COLUMNS))


def weather_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation store after streaming the whole weather topic into it."""
    folder = work_folder(spark, "weather-ingest")
    base = store_table(spark, tables_dir)
    run_weather_ingest(spark, landed_topic(tables_dir), base, folder,
                       base_max=stored_max_id(spark, tables_dir))
    return ingested_store(spark, base, folder)


def weather_late_messages(spark: SparkSession, tables_dir: str, lag_s: int = 60) -> DataFrame:
    """Messages whose producer time lags more than ``lag_s`` seconds behind an earlier
    offset of the same partition."""
    msgs = one_per_message(read_topic(spark, landed_topic(tables_dir))
                           .select(*POSITION, "timestamp")).drop("topic")
    marked = with_running_max_before(msgs, ["partition"], ["offset"], block_of("offset", BLOCK),
                                     "timestamp", "high")
    lag = F.unix_micros("high") - F.unix_micros("timestamp")
    return marked.where(lag > lag_s * 1_000_000).select(
        "partition", "offset", "timestamp", "high", (lag / 1e6).alias("lag_seconds"))


# --------------------------------------------------------- streaming

VALID_SCHEMA = ("partition int, offset bigint, timestamp timestamp, city string, "
                "temperature double, condition string")


def land_valid_messages(spark: SparkSession, topic: Topic, folder: str) -> str:
    """Land the valid decoded messages of a topic into ``folder/valid``,
    each message once and without streaming state; returns the table."""
    table = f"{folder}/valid"

    def valid(batch: DataFrame) -> DataFrame:
        decoded = decode_messages(batch)
        return decoded.where(F.col("reason").isNull()).select(
            *POSITION, "timestamp", "city", "temperature", "condition")

    land_messages(spark, topic, table, f"{folder}/landing-checkpoint", valid)
    return table


def _valid_stream(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Valid messages with a city as a stream over their landed table, so
    the aggregates downstream keep state per group only."""
    table = land_valid_messages(spark, topic, folder)
    return stream_landed(spark, table, VALID_SCHEMA).where(F.col("city").isNotNull())


def _maintained(spark: SparkSession, aggregated: DataFrame, keys, folder: str,
                schema: str) -> DataFrame:
    """Run an update-mode streaming aggregate whose changed groups each
    micro-batch appends to a log; return the latest row per group."""

    def append(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, batch_folder(f"{folder}/log", batch_id))

    run_to_end(foreach_batch(aggregated, f"{folder}/checkpoint", append, output_mode="update"))
    log = read_sink(spark, f"{folder}/log", schema)
    # Each batch logs a changed group once, so batch ids never tie per group.
    return latest_per_key(log, keys, ["batch_id"], unique_order=True)


def maintain_hourly_temperatures(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Bring the hourly temperature per city up to date with ``topic``.

    Kept in streaming state without a watermark, so a late message still
    updates its own hour.  Messages are landed once first, so the state
    holds one row per city and hour.  Calling it again with the same
    ``folder`` resumes from the checkpoints."""
    valid = _valid_stream(spark, topic, folder).where(F.col("temperature").isNotNull())
    hourly = valid.groupBy("city", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temp_sum"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
    cur = _maintained(spark, hourly, ["city", "hour"], folder,
                      "city string, hour timestamp, readings bigint, temp_sum double, "
                      "min_temp double, max_temp double")
    return cur.select("city", "hour", "readings", (F.col("temp_sum") / F.col("readings")).alias("mean_temp"),
                      "min_temp", "max_temp")


def weather_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean, minimum and maximum temperature per city over the
    weather topic (see ``maintain_hourly_temperatures``)."""
    return maintain_hourly_temperatures(spark, landed_topic(tables_dir),
                                        work_folder(spark, "weather-hourly"))


def weather_city_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-city statistics over the weather topic (see ``maintain_city_stats``)."""
    return maintain_city_stats(spark, landed_topic(tables_dir), work_folder(spark, "weather-city-stream"))


def maintain_city_stats(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Bring per-city counts, mean temperature and last producer time, kept in
    streaming state, up to date with ``topic``.  Calling it again with the
    same ``folder`` resumes from the checkpoints."""
    valid = _valid_stream(spark, topic, folder)
    stats = valid.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("temps"),
        F.sum("temperature").alias("temp_sum"), F.max("timestamp").alias("last_time"))
    cur = _maintained(spark, stats, ["city"], folder,
                      "city string, readings bigint, temps bigint, temp_sum double, last_time timestamp")
    return cur.select("city", "readings", "temps",
                      (F.col("temp_sum") / F.col("temps")).alias("mean_temp"), "last_time")


def weather_hourly_watermarked(spark: SparkSession, tables_dir: str,
                               lateness: str = "2 hours") -> DataFrame:
    """Final hourly temperatures of the weather topic (see ``finalize_hours``)."""
    return finalize_hours(spark, landed_topic(tables_dir), work_folder(spark, "weather-hourly-final"), lateness)


def finalize_hours(spark: SparkSession, topic: Topic, folder: str, lateness: str = "2 hours") -> DataFrame:
    """Hourly temperature per city, each hour emitted once when the
    watermark (greatest producer time seen minus ``lateness``) passes its
    end; later messages for a closed hour are dropped.  State stays bounded
    by the open hours.  Calling it again with the same ``folder`` resumes."""
    valid = (_valid_stream(spark, topic, folder)
             .where(F.col("temperature").isNotNull())
             .withWatermark("timestamp", lateness))
    hourly = valid.groupBy("city", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temp"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
    out = hourly.select("city", F.col("w.start").alias("hour"), "readings", "mean_temp",
                        "min_temp", "max_temp")

    run_to_end(stream_to_table(out, f"{folder}/hours", f"{folder}/checkpoint"))
    return read_sink(spark, f"{folder}/hours",
                     "city string, hour timestamp, readings bigint, mean_temp double, "
                     "min_temp double, max_temp double").drop("batch_id")


# ------------------------------------------------------------ polling

def city_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag NULL, padded and case-duplicated city keys before polling."""
    cities = read_table(spark, tables_dir, "cities").select("city_id", "name")
    key = fold_case(strip_unicode_space(F.col("name")))
    keyed = cities.withColumn("__key", key)
    repeated = (keyed.where(F.col("__key").isNotNull()).groupBy("__key")
                .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
                .select(F.col("__key").alias("__dup")))
    flagged = keyed.join(repeated, keyed["__key"] == repeated["__dup"], "left")
    problem = (F.when(F.col("name").isNull(), "null_name")
               .when(strip_unicode_space(F.col("name")) != F.col("name"), "padded")
               .when(F.col("__dup").isNotNull(), "duplicate"))
    return flagged.select("city_id", "name", problem.alias("problem"))


def flatten_replies(replies: DataFrame) -> DataFrame:
    """Replies with the flattened temperature and condition."""
    return flatten_json(spread(replies), "body", REPLY_PATHS)


def weather_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply flattened to its requested city, temperature and condition."""
    replies = read_table(spark, tables_dir, "weather_responses")
    return flatten_replies(replies).select("fetch_id", "poll_round", "city", "temperature", "condition")


def weather_responses_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reply per poll round and city, the first fetched, so retries do not enter the
    feed twice."""
    replies = read_table(spark, tables_dir, "weather_responses")
    once = first_per_key(replies, ["poll_round", "city"], ["fetch_id"],
                         ["fetch_id", "requested_at", "status", "body"])
    return once.select("fetch_id", "poll_round", "city", "requested_at", "status", "body")


def _answered() -> F.Column:
    return (F.col("status") == 200) & F.col("temperature").isNotNull() & F.col("condition").isNotNull()


def weather_poll_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed or unflattenable replies per city and status, with the last failure time."""
    flat = flatten_replies(read_table(spark, tables_dir, "weather_responses"))
    failed = flat.where(~F.coalesce(_answered(), F.lit(False)))
    return failed.groupBy("city", "status").agg(
        F.count(F.lit(1)).alias("failures"), F.max("requested_at").alias("last_failed_at"))


def weather_round_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested and answered cities and retries per poll round, from a
    per-(round, city) pre-aggregate."""
    flat = flatten_replies(read_table(spark, tables_dir, "weather_responses"))
    per_city = flat.groupBy("poll_round", "city").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce(_answered(), F.lit(False)).cast("int")).alias("ok"))
    return per_city.groupBy("poll_round").agg(
        F.count(F.lit(1)).alias("requested"), F.sum("ok").cast("long").alias("answered"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("retries"))


def poll_publish(spark: SparkSession, replies: DataFrame, topic: Topic, folder: str,
                 run: str | None = None) -> str:
    """Flatten replies once into a staging table split by outcome
    (``outcome=published`` with the message body, ``outcome=rejected``
    with a reason), then publish the published part to the weather topic
    and write the number of messages sent to ``folder/report``.  Repeating it
    with the same ``folder`` and ``run`` sends nothing new.  Returns the
    staging folder."""
    flat = flatten_replies(replies)
    ok = F.coalesce(_answered(), F.lit(False))
    reason = (F.when(F.col("status") != 200, "status")
              .when(F.col("status").isNull(), "status")
              .when(F.col("temperature").isNull(), "missing_temperature")
              .when(F.col("condition").isNull(), "missing_condition"))
    value = encode_json(flat, ["city", "temperature", "condition"]).cast("binary")
    staged = flat.select("fetch_id", "poll_round", "city", "status", "temperature", "condition",
                         F.when(ok, value).alias("value"), F.when(~ok, reason).alias("reason"),
                         F.when(ok, "published").otherwise("rejected").alias("outcome"))
    staging = f"{folder}/replies"
    write_once(staged, staging, partition_by=["outcome"])
    sent = 0
    if path_exists(spark, f"{staging}/outcome=published"):
        published = spark.read.parquet(f"{staging}/outcome=published")
        sent = publish(published, topic, value="value", run=run)
    report_sent(spark, sent, f"{folder}/report")
    return staging


def weather_poll_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies published to a weather topic: fetch id, flattened fields and
    the message body, read back from the staging table."""
    folder = work_folder(spark, "weather-publish")
    replies = read_table(spark, tables_dir, "weather_responses")
    staging = poll_publish(spark, replies, Topic("weather", path=f"{folder}/topic"), folder)
    if not path_exists(spark, f"{staging}/outcome=published"):
        return spark.createDataFrame(
            [], "fetch_id bigint, city string, temperature double, condition string, value binary")
    return spark.read.parquet(f"{staging}/outcome=published").select(
        "fetch_id", "city", "temperature", "condition", "value")


def weather_fetch_per_key(spark: SparkSession, tables_dir: str, fetch, round_no: int = 0,
                          partitions: int | None = None) -> DataFrame:
    """Fetch every city key once on executors; failures become error rows."""
    cities = read_table(spark, tables_dir, "cities").where(F.col("name").isNotNull())
    got = fetch_per_key(cities, "name", fetch, keep=("city_id",), round_no=round_no,
                        partitions=partitions)
    return got.select("city_id", "key", "status", "body", "error")


def poll_stream(spark: SparkSession, keys: DataFrame, folder: str, fetch: Fetch,
                rounds: int | None = None, period_s: float = 60,
                after_round: Callable[[DataFrame, int], None] | None = None,
                timeout_s: float | None = None) -> DataFrame:
    """Poll every key once per round and land each round in a table.

    With ``rounds``, that many are polled; without, a new round opens every
    ``period_s`` seconds after the first start, until the query is stopped.
    ``after_round(replies, round)`` is called once a round has landed.  Calling
    this again with the same ``folder`` resumes at the first uncommitted round;
    if that one had landed, its replies are kept and not fetched again."""
    spark.dataSource.register(RoundSource)
    write_once(spark.range(1).select(F.lit(time.time()).alias("start")), f"{folder}/start")
    start = spark.read.parquet(f"{folder}/start").first()[0]
    reader = spark.readStream.format("poll_rounds").option("start_epoch", start).option("period_s", period_s)
    if rounds is not None:
        reader = reader.option("rounds", rounds)

    def poll(batch: DataFrame, batch_id: int) -> None:
        for number in sorted(r["round"] for r in batch.collect()):
            path = batch_folder(f"{folder}/rounds", number)
            if not path_exists(spark, f"{path}/_SUCCESS"):
                got = fetch_per_key(keys, "name", fetch, keep=("city_id",), round_no=number)
                write_once(got.select(F.lit(number).cast("bigint").alias("round"), "city_id", "key",
                                      "status", "body", "error"), path)
            if after_round:
                after_round(spark.read.parquet(path), number)

    schedule = {} if rounds is not None else {"processing_time": f"{period_s} seconds"}
    while True:
        run_to_end(foreach_batch(reader.load(), f"{folder}/checkpoint", poll, **schedule), timeout_s)
        # A run that repeats a batch after a stop ends there; the rounds after it are still open.
        if not rounds or path_exists(spark, f"{batch_folder(f'{folder}/rounds', rounds - 1)}/_SUCCESS"):
            break
    return read_sink(spark, f"{folder}/rounds", REPLY_SCHEMA).drop("batch_id")


REPLY_SCHEMA = "round bigint, city_id bigint, key string, status int, body string, error string"


def poll_to_topic(spark: SparkSession, keys: DataFrame, folder: str, fetch: Fetch, topic: Topic,
                  rounds: int | None = None, period_s: float = 60) -> DataFrame:
    """Poll every key once per round and publish each usable reply to ``topic``.

    Rejected replies with their reason and the number of messages sent are
    kept per round under ``folder/published``.  A round that is repeated after
    a stop publishes at the offsets it had reserved, so each reply stays one
    message.  Returns the topic's messages, decoded."""
    def send(replies: DataFrame, number: int) -> None:
        usable = F.when(F.col("error").isNull(), F.col("status")).alias("status")
        poll_publish(spark, replies.select(F.col("city_id").alias("fetch_id"), F.col("round").alias("poll_round"),
                                           F.col("key").alias("city"), usable, "body"),
                     topic, f"{folder}/published/{number}", run=f"round-{number}")

    poll_stream(spark, keys, folder, fetch, rounds, period_s, after_round=send)
    sent = one_per_message(read_topic(spark, topic).select(*POSITION, F.col("value").cast("string").alias("text")))
    message = F.from_json("text", "city string, temperature double, condition string")
    return sent.select(message.alias("m")).select("m.*")


# ------------------------------------------------------------- store

def weather_store_scan(spark: SparkSession, tables_dir: str, splits: int = 4) -> DataFrame:
    """The observation store read as ``splits`` id ranges in parallel."""
    return scan_table(spark, f"{tables_dir.rstrip('/')}/weather_store.parquet",
                      split_column="id", splits=splits)


def export_rows(store: DataFrame) -> DataFrame:
    """Store rows in export form: the timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return store.select("id", "city", "temperature", "condition",
                        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"))


def weather_export_json(spark: SparkSession, tables_dir: str,
                        rows_per_file: int = 100_000) -> DataFrame:
    """Export the store as JSON array documents over bounded id runs and read the records back."""
    path = f"{work_folder(spark, 'weather-export')}/json"
    export_json_arrays(export_rows(store_table(spark, tables_dir)), path, "id", rows_per_file)
    return read_json_arrays(spark, path, EXPORT_SCHEMA).select(*STORE_COLUMNS)


def weather_export_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the store as JSON Lines and read the records back."""
    path = f"{work_folder(spark, 'weather-export')}/jsonl"
    export_jsonl(export_rows(store_table(spark, tables_dir)), path)
    return spark.read.schema(EXPORT_SCHEMA).json(path)


def weather_store_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the store with one folder per storage date and read it back."""
    path = f"{work_folder(spark, 'weather-by-date')}/store"
    dated = store_table(spark, tables_dir).withColumn("obs_date", F.to_date("timestamp"))
    write_by_date(dated, path, "obs_date", "id")
    return spark.read.parquet(path).select(*STORE_COLUMNS, "obs_date")


def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_table(spark, tables_dir).where(F.col("city").isNotNull())


def weather_latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the stored row with the highest id: current conditions."""
    latest = latest_per_key(_named(spark, tables_dir), ["city"], ["id"],
                            ["id", "temperature", "condition", "timestamp"])
    return latest.select(*STORE_COLUMNS)


def weather_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city reading counts, temperature mean, minimum and maximum, and first and last
    storage time."""
    return _named(spark, tables_dir).groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("temps"),
        F.avg("temperature").alias("mean_temp"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def weather_daily_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and storage date: readings and temperature mean, minimum and maximum."""
    return _named(spark, tables_dir).groupBy("city", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temp"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))


def weather_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that differ from the same city's previous reading (by id)."""
    rows = _named(spark, tables_dir)
    paired = with_neighbour(rows, ["city"], ["id"], block_of("id", BLOCK),
                            ["temperature", "condition"])
    keep = (F.col("prev_id").isNull()
            | ~F.col("temperature").eqNullSafe(F.col("prev_temperature"))
            | ~F.col("condition").eqNullSafe(F.col("prev_condition")))
    return paired.where(keep).select(*STORE_COLUMNS)


def weather_city_outages(spark: SparkSession, tables_dir: str, gap_s: int = 3600) -> DataFrame:
    """Gaps longer than ``gap_s`` between a city's consecutive readings."""
    rows = _named(spark, tables_dir).select("id", "city", "timestamp")
    paired = with_neighbour(rows, ["city"], ["id"], block_of("id", BLOCK), ["timestamp"],
                            previous=False, prefix="next_")
    gap = F.unix_seconds(F.col("next_timestamp").cast("timestamp")) \
        - F.unix_seconds(F.col("timestamp").cast("timestamp"))
    return paired.where(gap > gap_s).select(
        "city", F.col("id").alias("from_id"), F.col("next_id").alias("to_id"),
        F.col("timestamp").alias("gap_start"), F.col("next_timestamp").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"))


HOUR_MICROS = 3_600_000_000


def hourly_series(readings: DataFrame, hours_per_block: int = 10_000) -> DataFrame:
    """A reading per city and full hour, without gaps: the last one known then.

    ``readings`` has id, city, temperature, condition and timestamp.  A city's
    series runs from its first reading to the last full hour of the table.
    Readings are first reduced to the last one of each hour, by all tasks;
    what remains of a city is a row per hour at most, scanned in blocks of
    hours, and each row then fills the hours up to the next one."""
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    named = readings.where("city IS NOT NULL AND timestamp IS NOT NULL").withColumn("micros", micros)
    top = named.agg(F.max("micros")).first()[0]
    end = F.lit(0 if top is None else top // HOUR_MICROS).cast("long")
    # The first full hour at or after the reading.
    mark = F.expr(f"micros div {HOUR_MICROS} + IF(micros % {HOUR_MICROS} > 0, 1, 0)")
    last = latest_per_key(named.withColumn("mark", mark).where(F.col("mark") <= end), ["city", "mark"], ["micros", "id"],
                          ["micros", "temperature", "condition"])
    upto = with_neighbour(last, ["city"], ["mark"], block_of("mark", hours_per_block), [], previous=False, prefix="next_")
    filled = upto.withColumn("hour", F.explode(F.sequence("mark", F.coalesce(F.col("next_mark") - 1, end))))
    at = F.col("hour") * HOUR_MICROS
    return filled.select("city", F.timestamp_micros(at).cast("timestamp_ntz").alias("hour"), "temperature", "condition",
                         F.floor((at - F.col("micros")) / 1_000_000).cast("long").alias("age_seconds"))


def weather_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store as a regular hourly series per city, for charts and models."""
    return hourly_series(store_table(spark, tables_dir))


DAY_SECONDS = 86_400


def recovered_replies(outages: DataFrame, replies: DataFrame) -> DataFrame:
    """Usable replies requested inside an outage of their city, the first
    fetched of each round and city: fetch_id, city, temperature, condition,
    requested_at.

    Outages and replies meet by city and day, so that a busy city's replies
    are spread over its days; a reply inside several outages comes back once."""
    def day(time):
        return F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / DAY_SECONDS)

    gaps = outages.select(F.col("city").alias("gap_city"), "gap_start", "gap_end",
                          F.explode(F.sequence(day("gap_start"), day("gap_end"))).alias("gap_day"))
    usable = flatten_replies(replies).where(_answered()).select(
        "fetch_id", "poll_round", "city", "temperature", "condition", "requested_at", day("requested_at").alias("day"),
        F.col("requested_at").cast("timestamp_ntz").alias("at"))
    inside = usable.join(gaps, (F.col("city") == F.col("gap_city")) & (F.col("day") == F.col("gap_day"))
                         & (F.col("at") > F.col("gap_start")) & (F.col("at") < F.col("gap_end")), "left_semi")
    return first_per_key(inside, ["poll_round", "city"], ["fetch_id"], ["fetch_id", "temperature", "condition", "requested_at"]).select(
        "fetch_id", "city", "temperature", "condition", "requested_at")


def weather_recover_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations missing from the store, recovered from the polled replies
    of its outages and written to a table of their own."""
    path = f"{work_folder(spark, 'weather-recovered')}/observations"
    recovered_replies(weather_city_outages(spark, tables_dir), read_table(spark, tables_dir, "weather_responses")).write.parquet(path)
    return spark.read.parquet(path)


def weather_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per (city, condition) and their share of the city's rows.
    The city totals come from the small per-(city, condition) table."""
    store = store_table(spark, tables_dir)
    pairs = store.groupBy("city", "condition").agg(F.count(F.lit(1)).alias("readings"))
    totals = pairs.groupBy("city").agg(F.sum("readings").alias("__total"))
    joined = pairs.join(totals, pairs["city"].eqNullSafe(totals["city"])).drop(totals["city"])
    return joined.select("city", "condition", "readings",
                         (F.col("readings") / F.col("__total")).cast("double").alias("share"))


def weather_with_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows enriched with the matching city row (exact key text).
    No broadcast hint: adaptive execution broadcasts the city table once
    its measured size allows and splits a hot city's rows otherwise."""
    store = store_table(spark, tables_dir)
    cities = read_table(spark, tables_dir, "cities").select(
        F.col("name").alias("__name"), "city_id", "country", "latitude", "longitude")
    joined = store.join(cities, store["city"] == cities["__name"], "left")
    return joined.select(*STORE_COLUMNS, "city_id", "country", "latitude", "longitude")


def weather_temperature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: exact count and approximate 10th, 50th and 90th temperature percentiles."""
    rows = _named(spark, tables_dir).where(F.col("temperature").isNotNull())
    return approx_quantiles(rows, ["city"], "temperature",
                            {"p10": 0.1, "p50": 0.5, "p90": 0.9}, "temps")


def weather_distinct_cities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per storage date: approximate distinct cities and the exact row count."""
    return store_table(spark, tables_dir).groupBy(F.to_date("timestamp").alias("day")).agg(
        approx_distinct("city").cast("long").alias("cities"), F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------- whole feed

def weather_feed(spark: SparkSession, tables_dir: str, rows_per_file: int = 100_000) -> DataFrame:
    """Publish the polled replies to a new weather topic, stream it into the
    store (ids continue after the existing store) and export the whole
    store as JSON arrays; returns the exported records."""
    folder = work_folder(spark, "weather-feed")
    topic = Topic("weather", path=f"{folder}/topic")
    poll_publish(spark, read_table(spark, tables_dir, "weather_responses"), topic, folder)
    base = store_table(spark, tables_dir)
    if path_exists(spark, topic.path):
        run_weather_ingest(spark, topic, base, f"{folder}/ingest",
                           base_max=stored_max_id(spark, tables_dir))
    store = ingested_store(spark, base, f"{folder}/ingest")
    export_json_arrays(export_rows(store), f"{folder}/export", "id", rows_per_file)
    return read_json_arrays(spark, f"{folder}/export", EXPORT_SCHEMA).select(*STORE_COLUMNS)


# ------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# table names) that state what the jobs above return.  Tests compare each
# job with its statement.

_NUMBER_JSON_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

_DECODED_MESSAGES_SQL = f"""
msg AS (SELECT DISTINCT * FROM weather_messages),
txt AS (SELECT partition, "offset", "timestamp", decode(value) AS text FROM msg),
js AS (SELECT *, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS j FROM txt),
classified AS (
  SELECT *,
    CASE WHEN text IS NULL THEN 'null_value'
         WHEN regexp_full_match(text, '\\s*') THEN 'empty'
         WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN NOT (json_exists(j, '$.city') AND json_exists(j, '$.temperature')
                   AND json_exists(j, '$.condition')) THEN 'missing_key'
         WHEN json_type(j, '$.city') NOT IN ('VARCHAR', 'NULL')
           OR json_type(j, '$.temperature') NOT IN {_NUMBER_JSON_TYPES[:-1]}, 'NULL')
           OR json_type(j, '$.condition') NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type'
    END AS reason
  FROM js),
valid AS (
  SELECT partition, "offset", "timestamp", j->>'$.city' AS city,
         CAST(j->>'$.temperature' AS DOUBLE) AS temperature, j->>'$.condition' AS condition
  FROM classified WHERE reason IS NULL)"""

VALID_WEATHER_MESSAGES_SQL = f"WITH {_DECODED_MESSAGES_SQL}\nSELECT * FROM valid"

REJECTED_WEATHER_MESSAGES_SQL = f"""WITH {_DECODED_MESSAGES_SQL}
SELECT partition, "offset", "timestamp", text, reason FROM classified WHERE reason IS NOT NULL"""

WEATHER_IDS_SQL = f"""WITH {_DECODED_MESSAGES_SQL}
SELECT (SELECT coalesce(max(id), 0) FROM weather_store)
         + row_number() OVER (ORDER BY partition, "offset") AS id,
       partition, "offset", city, temperature, condition
FROM valid"""

_FLAT_REPLIES_SQL = f"""
flat AS (
  SELECT *,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.main.temp') IN {_NUMBER_JSON_TYPES}
         THEN CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) END AS temperature,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.weather[0].description') = 'VARCHAR'
         THEN json_extract_string(body, '$.weather[0].description') END AS condition
  FROM weather_responses)"""

FLAT_REPLIES_SQL = f"""WITH {_FLAT_REPLIES_SQL}
SELECT fetch_id, poll_round, city, temperature, condition FROM flat"""

PUBLISHED_REPLIES_SQL = f"""WITH {_FLAT_REPLIES_SQL}
SELECT fetch_id, city, temperature, condition,
       encode(json_object('city', city, 'temperature', temperature,
                          'condition', condition)::VARCHAR) AS value
FROM flat WHERE status = 200 AND temperature IS NOT NULL AND condition IS NOT NULL"""

POLL_ERRORS_SQL = f"""WITH {_FLAT_REPLIES_SQL}
SELECT city, status, count(*)::BIGINT AS failures, max(requested_at) AS last_failed_at
FROM flat
WHERE NOT coalesce(status = 200 AND temperature IS NOT NULL AND condition IS NOT NULL, false)
GROUP BY city, status"""

ROUND_COVERAGE_SQL = f"""WITH {_FLAT_REPLIES_SQL}
SELECT poll_round, count(DISTINCT city)::BIGINT AS requested,
       count(DISTINCT city) FILTER (WHERE status = 200 AND temperature IS NOT NULL
                                    AND condition IS NOT NULL)::BIGINT AS answered,
       (count(*) - count(DISTINCT city))::BIGINT AS retries
FROM flat GROUP BY poll_round"""

FIRST_REPLY_PER_ROUND_SQL = """
SELECT fetch_id, poll_round, city, requested_at, status, body FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_round, city ORDER BY fetch_id) AS rn
  FROM weather_responses) WHERE rn = 1"""

LATE_WEATHER_MESSAGES_SQL = """
SELECT partition, "offset", "timestamp", high,
       (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM (SELECT DISTINCT partition, "offset", "timestamp" FROM weather_messages))
WHERE epoch_us(high) - epoch_us("timestamp") > 60000000"""

CITY_KEY_AUDIT_SQL = """
WITH keyed AS (SELECT city_id, name, translate(replace(lower(trim(name)), 'ß', 'ss'), 'ς', 'σ') AS k FROM cities),
dup AS (SELECT k FROM keyed WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)
SELECT city_id, name,
       CASE WHEN name IS NULL THEN 'null_name'
            WHEN trim(name) <> name THEN 'padded'
            WHEN k IN (SELECT k FROM dup) THEN 'duplicate' END AS problem
FROM keyed"""

STORE_ROWS_SQL = "SELECT id, city, temperature, condition, \"timestamp\" FROM weather_store"

EXPORTED_STORE_SQL = """
SELECT id, city, temperature, condition, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp"
FROM weather_store"""

STORE_BY_DATE_SQL = """
SELECT id, city, temperature, condition, "timestamp", CAST("timestamp" AS DATE) AS obs_date
FROM weather_store"""

LATEST_PER_CITY_SQL = """
SELECT id, city, temperature, condition, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY id DESC) AS rn
  FROM weather_store WHERE city IS NOT NULL) WHERE rn = 1"""

CITY_STATS_SQL = """
SELECT city, count(*)::BIGINT AS readings, count(temperature)::BIGINT AS temps,
       avg(temperature) AS mean_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM weather_store WHERE city IS NOT NULL GROUP BY city"""

DAILY_CITY_STATS_SQL = """
SELECT city, CAST("timestamp" AS DATE) AS day, count(*)::BIGINT AS readings,
       avg(temperature) AS mean_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM weather_store WHERE city IS NOT NULL GROUP BY ALL"""

WEATHER_CHANGES_SQL = """
SELECT id, city, temperature, condition, "timestamp" FROM (
  SELECT *, row_number() OVER w AS rn, lag(temperature) OVER w AS pt, lag(condition) OVER w AS pc
  FROM weather_store WHERE city IS NOT NULL
  WINDOW w AS (PARTITION BY city ORDER BY id))
WHERE rn = 1 OR temperature IS DISTINCT FROM pt OR condition IS DISTINCT FROM pc"""

CITY_OUTAGES_SQL = """
SELECT city, id AS from_id, next_id AS to_id, "timestamp" AS gap_start, next_ts AS gap_end,
       CAST(epoch(next_ts) - epoch("timestamp") AS BIGINT) AS gap_seconds
FROM (SELECT *, lead(id) OVER w AS next_id, lead("timestamp") OVER w AS next_ts
      FROM weather_store WHERE city IS NOT NULL WINDOW w AS (PARTITION BY city ORDER BY id))
WHERE epoch(next_ts) - epoch("timestamp") > 3600"""

HOURLY_SERIES_SQL = """
WITH last AS (SELECT city, "timestamp", arg_max(struct_pack(t := temperature, c := condition), id) AS r
              FROM weather_store WHERE city IS NOT NULL GROUP BY city, "timestamp"),
ends AS (SELECT date_trunc('hour', max("timestamp")) AS top FROM last),
marks AS (SELECT city, unnest(generate_series(date_trunc('hour', min("timestamp") + INTERVAL '59 minutes 59.999999 seconds'),
                                              any_value(top), INTERVAL 1 HOUR)) AS hour
          FROM last, ends GROUP BY city)
SELECT m.city, m.hour, l.r.t AS temperature, l.r.c AS condition,
       CAST(floor(epoch(m.hour) - epoch(l."timestamp")) AS BIGINT) AS age_seconds
FROM marks m ASOF JOIN last l ON m.city = l.city AND m.hour >= l."timestamp"
"""

RECOVERED_OUTAGES_SQL = f"""WITH {_FLAT_REPLIES_SQL}, gaps AS ({CITY_OUTAGES_SQL}),
inside AS (SELECT *, row_number() OVER (PARTITION BY poll_round, city ORDER BY fetch_id) AS rn FROM flat
           WHERE status = 200 AND temperature IS NOT NULL AND condition IS NOT NULL
             AND EXISTS (SELECT 1 FROM gaps g WHERE g.city = flat.city
                         AND CAST(requested_at AS TIMESTAMP) > gap_start AND CAST(requested_at AS TIMESTAMP) < gap_end))
SELECT fetch_id, city, temperature, condition, requested_at FROM inside WHERE rn = 1"""

CONDITION_COUNTS_SQL = """
SELECT city, condition, count(*)::BIGINT AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM weather_store GROUP BY city, condition"""

STORE_WITH_CITY_SQL = """
SELECT s.id, s.city, s.temperature, s.condition, s."timestamp", c.city_id, c.country,
       c.latitude, c.longitude
FROM weather_store s LEFT JOIN cities c ON s.city = c.name"""

CITY_STATS_STREAM_SQL = f"""WITH {_DECODED_MESSAGES_SQL}
SELECT city, count(*)::BIGINT AS readings, count(temperature)::BIGINT AS temps,
       avg(temperature) AS mean_temp, max("timestamp") AS last_time
FROM valid WHERE city IS NOT NULL GROUP BY city"""

HOURLY_CITY_STATS_SQL = f"""WITH {_DECODED_MESSAGES_SQL}
SELECT city, date_trunc('hour', "timestamp") AS hour, count(*)::BIGINT AS readings,
       avg(temperature) AS mean_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM valid WHERE city IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL"""
