"""The customer feed.

Delivered customer rows are validated into a keyed source table, published
one JSON message per row to the ``customers`` topic, captured and typed by
the ingest stream into the stored customer table, and aggregated into the
versioned mean-income-by-age table.

Column types change at each hop: the source holds exact decimals, ingest
reads the message text with a key-colon-number capture and types the
measures as single-precision floats, and the stored table widens them to
doubles and keeps age and membership years within 0-255.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.capture import extract_numeric_fields, pack_fields, unpack_fields
from quayside.functions.json_codec import encode_json
from quayside.functions.text import utf8_text
from quayside.functions.casting import float_from_capture, in_range, integer_from_capture
from quayside.operators.aggregates import (approx_distinct, approx_quantiles, conform_schema,
                                           drop_incomplete, grouped_mean)
from quayside.operators.sequences import with_neighbour
from quayside.operators.validation import key_conflicts, load_checked
from quayside.operators.versions import (as_of, compact, latest_per_key, stamp_version,
                                         version_changes)
from quayside.plans.topics import stream_text
from quayside.session import read_table, spread, work_folder
from quayside.sources.files import path_exists
from quayside.sources.tables import scan_table, write_clustered, write_once
from quayside.sources.topics import (POSITION, Topic, one_per_message, publish, read_topic,
                                     read_topic_stream, report_sent)
from quayside.streaming.landing import land_messages, stream_landed
from quayside.streaming.sinks import batch_folder, foreach_batch, read_sink, run_to_end

# Message keys, in publishing order, and the stored column each becomes.
FIELDS = ["number", "age", "income", "spending_score", "membership_years",
          "purchase_frequency", "last_purchase_amount"]
STORED = ["Number", "Age", "Income", "Spending_Score", "Membership_Years",
          "Purchase_Frequency", "Last_Purchase_Amount"]
INTEGER_FIELDS = {"number", "age", "membership_years"}
# Range of the stored table's unsigned 8-bit age and membership columns.
BYTE_RANGE = (0, 255)
STORED_SCHEMA = ("Number bigint, Age smallint, Income double, Spending_Score double, "
                 "Membership_Years smallint, Purchase_Frequency double, "
                 "Last_Purchase_Amount double")
LOG_COLUMNS = ["age", "average_income", "update_version", "batch_id"]
SPAN_START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def landed_topic(tables_dir: str) -> Topic:
    """The customers topic as landed in ``tables_dir``."""
    return Topic("customers", path=tables_dir, file_glob="customer_messages.parquet")


# ---------------------------------------------------------------- typing

def message_text(messages: DataFrame) -> DataFrame:
    """Topic position, producer time and the value decoded as UTF-8 text."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           utf8_text("value").alias("text"))


def captures(texts: DataFrame, keep=("partition", "offset"), columns=STORED) -> DataFrame:
    """The captures of each message text, for all seven stored ``columns`` or some."""
    return extract_numeric_fields(texts, "text", [k for k, s in zip(FIELDS, STORED) if s in columns], keep)


def conform(captured: DataFrame, keep=("partition", "offset"), columns=STORED) -> DataFrame:
    """Three 32-bit integers and four single-precision floats."""
    typed = [(integer_from_capture(F.col(k)) if k in INTEGER_FIELDS
              else float_from_capture(F.col(k))).alias(s) for k, s in zip(FIELDS, STORED) if s in columns]
    return captured.select(*keep, *typed)


def to_stored(conformed: DataFrame, keep=(), columns=STORED) -> DataFrame:
    """Stored column types: measures widened exactly to double, age and
    membership years NULL outside 0-255."""
    lo, hi = BYTE_RANGE

    def stored(name):
        if name == "Number":
            return F.col(name).cast("bigint")
        if name in ("Age", "Membership_Years"):
            return in_range(F.col(name), lo, hi).cast("smallint")
        return F.col(name).cast("double")
    return conformed.select(*keep, *[stored(s).alias(s) for s in STORED if s in columns])


def typed_messages(messages: DataFrame, keep=("partition", "offset"), columns=STORED) -> DataFrame:
    """Messages typed as ingest stores them, with ``keep`` columns.  Only the
    named stored ``columns`` are captured: each costs a search of every text."""
    texts = messages.select(*keep, utf8_text("value").alias("text"))
    return to_stored(conform(captures(texts, keep, columns), keep, columns), keep, columns)


def stored_customers(spark: SparkSession, topic: Topic, columns=STORED) -> DataFrame:
    """The rows ingest stores from a topic, or some of their columns: each
    distinct message once, typed, repeated snapshots kept."""
    typed = typed_messages(read_topic(spark, topic), POSITION, columns)
    return one_per_message(typed).select(*columns)


# ------------------------------------------------------- source table

RANGES = {"age": BYTE_RANGE, "membership_years": BYTE_RANGE}


def load_source(extract: DataFrame, folder: str,
                max_records_per_file: int = 5_000_000) -> tuple[str, str]:
    """Validate delivered rows and write the keyed source table (accepted
    rows, files clustered by number) and the quarantine (rejected rows with
    their reason).  Only accepted rows, whose numbers are unique, are dealt by
    number: copies of one number and NULLs stay where they were read.
    Returns both paths."""
    checked = load_checked(extract, "number", RANGES)
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{folder}/checked")
    accepted, rejected = f"{folder}/checked/outcome=accepted", f"{folder}/checked/outcome=rejected"
    spark = extract.sparkSession
    if path_exists(spark, accepted):
        write_clustered(spark.read.parquet(accepted).drop("reason"), f"{folder}/accepted", ["number"],
                        max_records_per_file=max_records_per_file)
    return f"{folder}/accepted", rejected


def _read_part(spark: SparkSession, path: str, columns, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path).select(*columns)
    return spark.createDataFrame([], schema)


EXTRACT_SCHEMA = ("number bigint, age int, income decimal(11,5), spending_score decimal(11,6), "
                  "membership_years int, purchase_frequency decimal(11,9), "
                  "last_purchase_amount decimal(11,6)")


def customer_source_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of the validating load, read back from the source table."""
    accepted, _ = load_source(read_table(spark, tables_dir, "customer_extract"),
                              work_folder(spark, "customer-load"))
    return _read_part(spark, accepted, FIELDS, EXTRACT_SCHEMA)


def customer_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load's quarantine: rejected rows with their reason."""
    _, rejected = load_source(read_table(spark, tables_dir, "customer_extract"),
                              work_folder(spark, "customer-load"))
    return _read_part(spark, rejected, [*FIELDS, "reason"], EXTRACT_SCHEMA + ", reason string")


def customer_source_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed source table, whose files hold disjoint number ranges
    sorted by number, read back whole."""
    return customer_source_load(spark, tables_dir)


def customer_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer numbers delivered more than once, with copies and distinct row versions, to
    see what the load will refuse and why."""
    extract = read_table(spark, tables_dir, "customer_extract")
    return key_conflicts(extract, "number")


def customer_source_scan(spark: SparkSession, tables_dir: str, splits: int = 4) -> DataFrame:
    """The delivered table read as ``splits`` number ranges in parallel."""
    return scan_table(spark, f"{tables_dir.rstrip('/')}/customer_extract.parquet",
                      split_column="number", splits=splits)


def drop_incomplete_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows with both an age and an income: the only rows the mean-income
    aggregate can use."""
    return drop_incomplete(read_table(spark, tables_dir, "customer_extract"), ["age", "income"])


def income_mean_by_age_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean income per age over the delivered rows as they are, repeats counted, no
    validation: the aggregate computed at the source, for comparison with the ingested
    result."""
    rows = drop_incomplete(read_table(spark, tables_dir, "customer_extract"), ["age", "income"])
    return grouped_mean(rows, ["age"], "income", "AverageIncome").withColumnRenamed("age", "Age")


def customer_profile_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-age row count and mean of each money and activity measure over the delivered rows."""
    rows = read_table(spark, tables_dir, "customer_extract").where(F.col("age").isNotNull())
    means = [F.avg(c).cast("double").alias(f"mean_{c}") for c in
             ["income", "spending_score", "membership_years", "purchase_frequency",
              "last_purchase_amount"]]
    return rows.groupBy("age").agg(F.count(F.lit(1)).alias("customers"), *means)


def customer_rows_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row as the JSON message text that publishing sends."""
    extract = read_table(spark, tables_dir, "customer_extract")
    return extract.select(encode_json(extract, FIELDS).alias("value"))


# ------------------------------------------------------------ publish

def publish_snapshot(spark: SparkSession, source: str | DataFrame, topic: Topic,
                     at: datetime | None = None) -> int:
    """Publish every row of the source table as one JSON message.  The source
    is a Parquet path, or a table read otherwise, such as a database table
    scanned in splits (see ``scan_table``)."""
    if isinstance(source, DataFrame):
        source = source.select(*FIELDS)
    elif path_exists(spark, source):
        source = spark.read.parquet(source).select(*FIELDS)
    else:
        source = spark.createDataFrame([], EXTRACT_SCHEMA)
    return publish(source.select(encode_json(source, FIELDS).alias("value")), topic, at=at)


def _publish_run(spark: SparkSession, tables_dir: str) -> tuple[Topic, DataFrame]:
    """Publish the accepted rows; the topic and the run's stored report."""
    folder = work_folder(spark, "customer-publish")
    accepted, _ = load_source(read_table(spark, tables_dir, "customer_extract"),
                              f"{folder}/load")
    topic = Topic("customers", path=f"{folder}/topic")
    return topic, report_sent(spark, publish_snapshot(spark, accepted, topic), f"{folder}/report")


def customer_snapshot_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of one snapshot publish, read back from the topic."""
    topic, _ = _publish_run(spark, tables_dir)
    return read_topic(spark, topic).select("key", "value")


def customer_publish_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sent by one snapshot publish, and 'sent' or 'empty'."""
    return _publish_run(spark, tables_dir)[1]


def changed_customers(accepted: DataFrame, current: DataFrame) -> DataFrame:
    """Accepted rows that are new ('insert') or differ ('update') from the
    current state, with their message text: row, text, change_kind.

    Rows are compared as the ingest would store them.  A row whose number
    the ingest can't read is always new; such rows are dealt out by their
    own numbers, made negative, which no stored number is."""
    texts = accepted.select(F.struct(*FIELDS).alias("row"), encode_json(accepted, FIELDS).alias("text"))
    typed = to_stored(conform(captures(texts, ("row", "text")), ("row", "text")), ("row", "text"))
    stored = current.select(*[F.col(c).alias(f"stored_{c}") for c in STORED])
    key = F.coalesce("Number", -1 - F.abs("row.number"))
    both = typed.withColumn("key", key).join(stored, F.col("key") == F.col("stored_Number"), "left")
    changed = F.lit(False)
    for c in STORED[1:]:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"stored_{c}"))
    kind = F.when(F.col("stored_Number").isNull(), "insert").when(changed, "update")
    return both.select("row", "text", kind.alias("change_kind")).where("change_kind IS NOT NULL")


def publish_changes(accepted: DataFrame, current: DataFrame, topic: Topic, folder: str) -> DataFrame:
    """Publish the changed rows to ``topic`` and return them with their
    change_kind.  They are first kept under ``folder``, so that repeating the
    call with the same folder sends the same messages, each once; the number
    sent is reported there too."""
    spark = accepted.sparkSession
    if not path_exists(spark, f"{folder}/changes/_SUCCESS"):
        write_once(changed_customers(accepted, current), f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    report_sent(spark, publish(changes, topic, "text", run=folder.rsplit("/", 1)[-1]), f"{folder}/report")
    return changes.select("row.*", "change_kind")


def customer_publish_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted customers that are new or changed since their last message,
    published to the customers topic instead of the whole table."""
    folder = work_folder(spark, "customer-changes")
    accepted = customer_source_load(spark, tables_dir)
    current = maintain_current_customers(spark, landed_topic(tables_dir), f"{folder}/current")
    return publish_changes(accepted, current, Topic("customers", path=f"{folder}/topic"), f"{folder}/run")


# ------------------------------------------------------------- ingest

def run_ingest(spark: SparkSession, topic: Topic, store: str, checkpoint: str,
               max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Stream the topic into the stored customer table until caught up.

    The ingest keeps no streaming state (see ``land_messages``): each
    micro-batch types its messages and stores those whose position no
    earlier batch stored, keeping the position beside the seven stored
    columns, and the producer time."""
    land_messages(spark, topic, store, checkpoint,
                  lambda batch: typed_messages(batch, keep=(*POSITION, "timestamp")),
                  max_files_per_trigger=max_files_per_trigger, timeout_s=timeout_s)


def customer_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers topic streamed into a text table, each message once."""
    return stream_text(spark, landed_topic(tables_dir), work_folder(spark, "customer-text"))


def ingested_customers(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """The stored customer table under ``folder``, brought up to date with the topic."""
    run_ingest(spark, topic, f"{folder}/store", f"{folder}/checkpoint")
    return read_sink(spark, f"{folder}/store", STORED_SCHEMA + ", timestamp timestamp")


def customer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored customer table after streaming the whole topic."""
    return ingested_customers(spark, landed_topic(tables_dir), work_folder(spark, "customer-ingest")).select(*STORED)


def customer_fields_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven key-colon-number captures of each distinct customers message."""
    texts = message_text(read_topic(spark, landed_topic(tables_dir)))
    return one_per_message(captures(texts, keep=POSITION)).drop("topic")


def customer_fields_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures packed into one space-separated text and split back by slot; every field
    keeps its slot."""
    captured = customer_fields_extract(spark, tables_dir)
    packed = captured.select("partition", "offset", pack_fields(FIELDS).alias("packed"))
    return packed.select("partition", "offset", "packed", *unpack_fields(F.col("packed"), FIELDS))


def customer_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures typed as ingest types them: three 32-bit integers and four single-precision
    floats."""
    return conform(customer_fields_extract(spark, tables_dir))


def customer_message_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field: messages, empty captures and captures that do not type.
    One aggregate pass, then the seven counters are unpivoted."""
    texts = message_text(read_topic(spark, landed_topic(tables_dir)))
    both = one_per_message(captures(texts, keep=POSITION)).select(
        *FIELDS, *[((integer_from_capture(F.col(k)) if k in INTEGER_FIELDS
                     else float_from_capture(F.col(k)))).alias(f"__t_{k}") for k in FIELDS])
    aggs = [F.count(F.lit(1)).alias("messages")]
    for k in FIELDS:
        aggs.append(F.sum(F.when(F.col(k) == "", 1).otherwise(0)).alias(f"empty_{k}"))
        aggs.append(F.sum(F.when((F.col(k) != "") & F.col(f"__t_{k}").isNull(), 1)
                          .otherwise(0)).alias(f"untyped_{k}"))
    counts = both.agg(*aggs)
    stack = ", ".join(f"'{k}', `empty_{k}`, `untyped_{k}`" for k in FIELDS)
    return counts.select("messages", F.expr(f"stack({len(FIELDS)}, {stack}) AS (field, empty, untyped)")) \
        .select("field", F.col("messages").cast("long"), F.coalesce("empty", F.lit(0)).cast("long").alias("empty"),
                F.coalesce("untyped", F.lit(0)).cast("long").alias("untyped"))


NEWEST = ["timestamp", "partition", "offset"]
CURRENT_SCHEMA = STORED_SCHEMA + ", timestamp timestamp, partition int, offset bigint"


def current_state(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The current-state table, or what it was before a batch: each bucket as
    the last batch that touched it wrote it."""
    written = read_sink(spark, table, CURRENT_SCHEMA + ", bucket int")
    if before is not None:
        written = written.where(F.col("batch_id") < before)
    newest = written.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()  # a row per bucket
    chosen = F.lit(False)
    for number in {r.batch_id for r in newest}:
        own = [r.bucket for r in newest if r.batch_id == number]
        chosen = chosen | ((F.col("batch_id") == number) & F.col("bucket").isin(own))
    return written.where(chosen).drop("batch_id")


def maintain_current_customers(spark: SparkSession, topic: Topic, folder: str,
                               max_files_per_trigger: int | None = None, buckets: int = 32) -> DataFrame:
    """Bring the current-state table, one row per customer number, up to date
    with ``topic`` and return it.

    The table is cut into ``buckets`` by number.  Each micro-batch merges its
    latest message per number into the buckets it touches and writes only
    these anew, under its own batch id, so that a replayed batch merges into
    the same state as before.  Any order or batch split of the messages gives
    the same table.  Calling it again with the same ``folder`` resumes from
    the checkpoint; ``buckets`` must stay the same."""
    table = f"{folder}/current"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A landed copy equals its original, so it can't change the latest row.
        typed = typed_messages(spread(batch), keep=NEWEST).where(F.col("Number").isNotNull())
        news = latest_per_key(typed, ["Number"], NEWEST).withColumn(
            "bucket", F.pmod(F.xxhash64("Number"), F.lit(buckets)).cast("int")).persist()
        try:
            touched = [r.bucket for r in news.select("bucket").distinct().collect()]
            both = current_state(spark, table, batch_id).where(F.col("bucket").isin(touched)).unionByName(news)
            write_once(latest_per_key(both, ["bucket", "Number"], NEWEST).repartition("bucket"),
                       batch_folder(table, batch_id), partition_by=["bucket"])
        finally:
            news.unpersist()

    stream = read_topic_stream(spark, topic, dedupe="none", max_files_per_trigger=max_files_per_trigger)
    run_to_end(foreach_batch(stream, f"{folder}/checkpoint", merge))
    return current_state(spark, table).select(*STORED, F.col("timestamp").alias("last_timestamp"))


def customer_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per customer number, merged from the stream (see
    ``maintain_current_customers``)."""
    return maintain_current_customers(spark, landed_topic(tables_dir), work_folder(spark, "customer-current"))


def customer_current_as_of(spark: SparkSession, tables_dir: str,
                           at: datetime = datetime(2025, 3, 8, 9, 30, tzinfo=timezone.utc)) -> DataFrame:
    """The current-state table as it stood at producer time ``at``, for audits
    of what its readers saw then."""
    messages = read_topic(spark, landed_topic(tables_dir)).where(F.col("timestamp") <= F.lit(at))
    typed = typed_messages(messages, keep=NEWEST).where(F.col("Number").isNotNull())
    return latest_per_key(typed, ["Number"], NEWEST).select(*STORED, F.col("timestamp").alias("last_timestamp"))


def customer_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Landed copies repeat a number, so they leave the distinct count alone.
    """Approximate number of distinct customer numbers seen in the topic."""
    typed = typed_messages(read_topic(spark, landed_topic(tables_dir)), (), ["Number"])
    return typed.agg(approx_distinct("Number").cast("long").alias("numbers"))


def customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose typed values differ from the same number's previous
    message, ordered by producer time, partition and offset."""
    typed = one_per_message(typed_messages(read_topic(spark, landed_topic(tables_dir)),
                                           keep=(*POSITION, "timestamp"))) \
        .where(F.col("Number").isNotNull())
    order = ["timestamp", "partition", "offset"]
    hour = F.expr("unix_micros(timestamp) div 3600000000")
    values = STORED[1:]
    paired = with_neighbour(typed, ["Number"], order, hour, values)
    first = F.col("prev_offset").isNull()
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return (paired.where(first | changed)
            .select("partition", "offset", "timestamp", *STORED,
                    F.when(first, "insert").otherwise("update").alias("change_kind")))


# ------------------------------------------------------- mean income

def income_by_age_run(stored: DataFrame, version: int) -> DataFrame:
    """One refresh: mean income per age over stored rows, stamped with the
    run's version."""
    rows = drop_incomplete(stored, ["Age", "Income"])
    means = grouped_mean(rows, ["Age"], "Income", "AverageIncome")
    typed = conform_schema(means, {"Age": ("Age", "int"), "AverageIncome": ("AverageIncome", "double")})
    return stamp_version(typed, version)


def refresh_income_by_age(spark: SparkSession, stored: DataFrame, log: DataFrame,
                          log_path: str, version: int, stored_rows: int | None = None) -> DataFrame:
    """Append one refresh run to the versioned income log under a batch id
    above all logged ones, and return the current per-age state.
    ``stored_rows``, if known, is logged beside the run's rows."""
    tops = [log.agg(F.max("batch_id")).first()[0]]
    if path_exists(spark, log_path):
        tops.append(spark.read.parquet(log_path).agg(F.max("batch_id")).first()[0])
    tops = [int(t) for t in tops if t is not None]
    batch_id = max(tops) + 1 if tops else 0
    run = income_by_age_run(stored, version).select(
        F.col("Age").alias("age"), F.col("AverageIncome").alias("average_income"),
        F.col("UpdateVersion").alias("update_version"), F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(stored_rows).cast("long").alias("stored_rows"))
    write_once(run, batch_folder(log_path, batch_id))
    full = log.select(*LOG_COLUMNS).unionByName(
        spark.read.parquet(log_path).select(*LOG_COLUMNS))
    current = latest_per_key(full, ["age"], ["update_version", "batch_id"])
    return current.select(F.col("age").alias("Age"), F.col("average_income").alias("AverageIncome"),
                          F.col("update_version").alias("UpdateVersion"))


def income_by_age(spark: SparkSession, tables_dir: str, version: int = 1742000000) -> DataFrame:
    """Refresh mean income per age from the stored customer table, append it
    to the version log and return the latest row per age."""
    folder = work_folder(spark, "income")
    stored = ingested_customers(spark, landed_topic(tables_dir), folder)
    log = read_table(spark, tables_dir, "income_versions")
    return refresh_income_by_age(spark, stored, log, f"{folder}/log", version)


def refresh_if_grown(spark: SparkSession, store: str, log: DataFrame, log_path: str, version: int) -> bool:
    """Refresh mean income per age unless the stored customer table still has
    the rows of the last refresh.  Both numbers come from Parquet footers and
    the small log, so an idle table is not read.  Returns whether a run was added."""
    stored = read_sink(spark, store, STORED_SCHEMA)
    rows, known = stored.count(), None
    if path_exists(spark, log_path):
        known = spark.read.parquet(log_path).agg(F.max("stored_rows")).first()[0]
    if rows == (known or 0):
        return False
    refresh_income_by_age(spark, stored, log, log_path, version, rows)
    return True


def refresh_periodically(spark: SparkSession, store: str, log: DataFrame, log_path: str, checkpoint: str,
                         period: str = "60 seconds") -> StreamingQuery:
    """Refresh mean income per age from the stored customer table ``store`` on
    a fixed period, each run a new version; nothing is added while the table
    doesn't grow (see ``refresh_if_grown``).

    A processing-time trigger does the timing: every micro-batch of a rate
    source runs one refresh, versioned by the run's clock in epoch seconds,
    and the query's checkpoint records which runs completed.  Returns the
    running query; stop it to end the refreshes."""
    def refresh(_: DataFrame, batch_id: int) -> None:
        refresh_if_grown(spark, store, log, log_path, int(time.time()))

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return foreach_batch(ticks, checkpoint, refresh, processing_time=period)


def write_daily_versions(stored: DataFrame, log: str, days: int, only_grown: bool = False) -> DataFrame:
    """Append to the versioned income table ``log``, for each of ``days``, the mean
    income per age over the rows stamped before that day's end, and return the
    table.  With ``only_grown``, days on which ``stored`` gained no row are left out.

    One pass computes sums and counts per age and day; each partial is then
    added into every later day, a table of at most ages x days x days rows."""
    start = int(SPAN_START.timestamp())
    day = F.floor((F.unix_seconds("timestamp") - F.lit(start)) / 86400)
    dated = stored.select("Age", "Income", F.greatest(day, F.lit(0)).cast("int").alias("first_run")).where(
        F.col("first_run") < days)
    complete = F.col("Age").isNotNull() & F.col("Income").isNotNull()
    partial = dated.groupBy(F.col("Age").cast("int").alias("Age"), "first_run").agg(
        F.sum(F.when(complete, F.col("Income"))).alias("s"), F.sum(complete.cast("long")).alias("n"))
    runs = (partial.where("n > 0")
            .select("Age", "s", "n", F.explode(F.sequence("first_run", F.lit(days - 1))).alias("run"))
            .groupBy("Age", "run").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    if only_grown:
        runs = runs.join(partial.select(F.col("first_run").alias("run")).distinct(), "run", "left_semi")
    versions = runs.select("Age", (F.col("s") / F.col("n")).alias("AverageIncome"),
                           (F.lit(start) + (F.col("run") + 1) * 86400).cast("long").alias("UpdateVersion"))
    versions.write.mode("append").partitionBy("UpdateVersion").parquet(log)
    return stored.sparkSession.read.schema("Age int, AverageIncome double, UpdateVersion bigint").parquet(log)


def income_by_age_backfill(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Rebuild the history of mean income per age: one version for each day,
    over the messages sent by its end."""
    typed = one_per_message(typed_messages(read_topic(spark, landed_topic(tables_dir)),
                                           (*POSITION, "timestamp"), ["Age", "Income"]))
    return write_daily_versions(typed, work_folder(spark, "income-backfill"), days)


def income_refresh_on_change(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Daily refreshes of mean income per age from the stored customer table;
    a day on which the table gained no row adds no version."""
    folder = work_folder(spark, "income-on-change")
    stored = ingested_customers(spark, landed_topic(tables_dir), folder)
    return write_daily_versions(stored, f"{folder}/log", days, only_grown=True)


def maintain_income_by_age(spark: SparkSession, topic: Topic, folder: str,
                           base_version: int = 1742000000) -> DataFrame:
    """Bring the streaming mean income per age up to date with ``topic``.

    The topic is first landed into the stored customer table (each message
    once, no state); the stored table is then streamed into the aggregate,
    whose state store keeps one sum and count per age.  After each
    micro-batch the changed ages are appended to the version log with
    version ``base_version + batch_id``, so later batches never tie.  Calling
    it again with the same ``folder`` resumes both streams from their
    checkpoints.  Returns the current state read from the log."""
    run_ingest(spark, topic, f"{folder}/store", f"{folder}/ingest-checkpoint")
    stored = stream_landed(spark, f"{folder}/store", "partition int, offset bigint, " + STORED_SCHEMA)
    sums = (drop_incomplete(stored, ["Age", "Income"])
            .groupBy(F.col("Age").cast("int").alias("Age"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("Income").alias("income_sum")))

    def write_versions(batch: DataFrame, batch_id: int) -> None:
        write_once(stamp_version(batch, base_version + batch_id),
                   batch_folder(f"{folder}/log", batch_id))

    run_to_end(foreach_batch(sums, f"{folder}/checkpoint", write_versions, output_mode="update"))
    log = read_sink(spark, f"{folder}/log",
                    "Age int, rows bigint, income_sum double, UpdateVersion bigint")
    # Each batch logs a changed age once under its own version.
    current = latest_per_key(log, ["Age"], ["UpdateVersion"], unique_order=True)
    return current.select("Age", "rows", (F.col("income_sum") / F.col("rows")).alias("AverageIncome"),
                          "UpdateVersion")


def income_by_age_stream(spark: SparkSession, tables_dir: str,
                         base_version: int = 1742000000) -> DataFrame:
    """Mean income per age maintained incrementally from the customers
    topic (see ``maintain_income_by_age``)."""
    return maintain_income_by_age(spark, landed_topic(tables_dir),
                                  work_folder(spark, "income-stream"), base_version)


def income_quantiles_by_age_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and approximate income quartiles per age over the stored customer rows."""
    rows = drop_incomplete(stored_customers(spark, landed_topic(tables_dir), ["Age", "Income"]), ["Age", "Income"])
    return approx_quantiles(rows, ["Age"], "Income",
                            {"p25": 0.25, "p50": 0.5, "p75": 0.75}, "rows")


# ---------------------------------------------------------- segments

def segment_customers(customers: DataFrame, segments: int = 5, tries: int = 3) -> DataFrame:
    """Group customers by k-means over their six measures, each scaled to mean
    0 and deviation 1: number and segment, numbered by rising mean income.

    k-means can end in a poor split, so the best of several starts counts.
    Each start passes over the cached rows until no centre moves by a hundredth
    of a deviation."""
    spark, measures = customers.sparkSession, FIELDS[1:]
    stats = customers.agg(*[f(F.col(c).cast("double")).alias(f"{f.__name__}_{c}") for c in measures
                            for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    if stats[f"min_{measures[0]}"] is None:
        return spark.createDataFrame([], "number bigint, segment int")
    scaled = [(F.col(c).cast("double") - stats[f"avg_{c}"]) / stats[f"stddev_pop_{c}"]
              if stats[f"min_{c}"] < stats[f"max_{c}"] else F.lit(0.0) for c in measures]
    rows = customers.select("number", "income", array_to_vector(F.array(*scaled)).alias("features")).persist()
    try:
        models = [KMeans(k=segments, seed=seed, maxIter=200, tol=1e-2).fit(rows) for seed in range(tries)]
        best = min(models, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost))
        placed = best.transform(rows).select("number", "income", "prediction")
        incomes = placed.groupBy("prediction").agg(F.avg("income").alias("income")).orderBy("income", "prediction").collect()
    finally:
        rows.unpersist()
    number = F.element_at(F.create_map(*[F.lit(x) for i, r in enumerate(incomes, 1) for x in (r.prediction, i)]), F.col("prediction"))
    return placed.select("number", number.alias("segment"))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five segments of similar age, income, spending and loyalty among the accepted customers."""
    return segment_customers(customer_source_load(spark, tables_dir))


# ------------------------------------------------------ whole feed

def customer_feed(spark: SparkSession, tables_dir: str, version: int = 1742000000) -> DataFrame:
    """Validate and load the source table, publish it to a new customers
    topic, stream the topic into an empty store, and refresh the versioned
    mean income per age from that store."""
    folder = work_folder(spark, "customer-feed")
    accepted, _ = load_source(read_table(spark, tables_dir, "customer_extract"), f"{folder}/source")
    topic = Topic("customers", path=f"{folder}/topic")
    publish_snapshot(spark, accepted, topic)
    store = f"{folder}/store"
    if path_exists(spark, topic.path):
        run_ingest(spark, topic, store, f"{folder}/checkpoint")
    stored = read_sink(spark, store, STORED_SCHEMA)
    empty_log = spark.createDataFrame(
        [], "age int, average_income double, update_version bigint, batch_id bigint")
    return refresh_income_by_age(spark, stored, empty_log, f"{folder}/income_versions", version)


# -------------------------------------------------------- version log

def income_versions_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the version log to its latest row per age, written to a new
    location (the log is left intact) and read back."""
    log = read_table(spark, tables_dir, "income_versions").select(*LOG_COLUMNS)
    compact = latest_per_key(log, ["age"], ["update_version", "batch_id"])
    path = f"{work_folder(spark, 'income-compact')}/table"
    compact.write.parquet(path)
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def income_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned mean-income table as analysts read it: per age, the row
    with the highest version (ties to the later run), without refreshing or
    writing anything."""
    log = read_table(spark, tables_dir, "income_versions").select(*LOG_COLUMNS)
    current = latest_per_key(log, ["age"], ["update_version", "batch_id"])
    return current.select(F.col("age").alias("Age"), F.col("average_income").alias("AverageIncome"),
                          F.col("update_version").alias("UpdateVersion"))


def income_versions_as_of(spark: SparkSession, tables_dir: str,
                          version: int = 1741392000) -> DataFrame:
    """The versioned income table as it stood at ``version``: per age, its latest row at or
    before it."""
    log = read_table(spark, tables_dir, "income_versions").select(*LOG_COLUMNS)
    return as_of(log, ["age"], "update_version", "batch_id", version).select(*LOG_COLUMNS)


def income_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per age and run, the mean income, the previous run's mean and the change."""
    log = read_table(spark, tables_dir, "income_versions").select(*LOG_COLUMNS)
    return version_changes(log, "age", "update_version", "batch_id", "average_income")


# ------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# table names) that state what the jobs above return.  Tests compare each
# job with its statement.

def _capture_sql(key: str) -> str:
    return f"""coalesce(regexp_extract(text, '"{key}":\\s*([0-9.]+)', 1), '') AS {key}"""


def _integer_sql(x: str) -> str:
    return (f"CASE WHEN {x} <> '' AND length({x}) - length(replace({x}, '.', '')) <= 1 "
            f"THEN TRY_CAST('0' || split_part({x}, '.', 1) AS INTEGER) END")


def _float_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]*\\.?[0-9]*') AND regexp_matches({x}, '[0-9]') "
            f"THEN TRY_CAST({x} AS FLOAT) END")


_CAPTURED_MESSAGES_SQL = f"""
msg AS (SELECT DISTINCT * FROM customer_messages),
txt AS (SELECT topic, partition, "offset", "timestamp", decode(value) AS text FROM msg),
cap AS (SELECT partition, "offset", "timestamp",
               {', '.join(_capture_sql(k) for k in FIELDS)} FROM txt),
conformed AS (SELECT partition, "offset", "timestamp",
               {', '.join((_integer_sql(k) if k in INTEGER_FIELDS else _float_sql(k)) + ' AS ' + s
                          for k, s in zip(FIELDS, STORED))} FROM cap),
stored AS (SELECT partition, "offset", "timestamp",
               CAST(Number AS BIGINT) AS Number,
               CAST(CASE WHEN Age BETWEEN 0 AND 255 THEN Age END AS SMALLINT) AS Age,
               CAST(Income AS DOUBLE) AS Income,
               CAST(Spending_Score AS DOUBLE) AS Spending_Score,
               CAST(CASE WHEN Membership_Years BETWEEN 0 AND 255 THEN Membership_Years END
                    AS SMALLINT) AS Membership_Years,
               CAST(Purchase_Frequency AS DOUBLE) AS Purchase_Frequency,
               CAST(Last_Purchase_Amount AS DOUBLE) AS Last_Purchase_Amount
        FROM conformed)"""

_CHECKED_EXTRACT_SQL = """
dups AS (SELECT number FROM customer_extract WHERE number IS NOT NULL
         GROUP BY number HAVING count(*) > 1),
checked AS (
  SELECT e.*,
    CASE WHEN d.number IS NOT NULL THEN 'duplicate_key'
         WHEN e.number IS NULL OR e.age IS NULL OR e.income IS NULL OR e.spending_score IS NULL
           OR e.membership_years IS NULL OR e.purchase_frequency IS NULL
           OR e.last_purchase_amount IS NULL THEN 'null_value'
         WHEN e.age NOT BETWEEN 0 AND 255 OR e.membership_years NOT BETWEEN 0 AND 255
           THEN 'out_of_range' END AS reason
  FROM customer_extract e LEFT JOIN dups d ON e.number = d.number)"""

ACCEPTED_CUSTOMERS_SQL = f"""WITH {_CHECKED_EXTRACT_SQL}
SELECT {', '.join(FIELDS)} FROM checked WHERE reason IS NULL"""

REJECTED_CUSTOMERS_SQL = f"""WITH {_CHECKED_EXTRACT_SQL}
SELECT {', '.join(FIELDS)}, reason FROM checked WHERE reason IS NOT NULL"""

CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT number, sum(n)::BIGINT AS copies, count(*)::BIGINT AS variants
FROM (SELECT number, age, income, spending_score, membership_years, purchase_frequency,
             last_purchase_amount, count(*) AS n
      FROM customer_extract WHERE number IS NOT NULL
      GROUP BY ALL)
GROUP BY number HAVING sum(n) >= 2"""

ALL_CUSTOMER_ROWS_SQL = "SELECT * FROM customer_extract"

COMPLETE_CUSTOMER_ROWS_SQL = \
    "SELECT * FROM customer_extract WHERE age IS NOT NULL AND income IS NOT NULL"

MEAN_INCOME_BY_AGE_SQL = """
SELECT age AS Age, avg(income)::DOUBLE AS AverageIncome FROM customer_extract
WHERE age IS NOT NULL AND income IS NOT NULL GROUP BY age"""

CUSTOMER_PROFILE_BY_AGE_SQL = """
SELECT age, count(*)::BIGINT AS customers, avg(income)::DOUBLE AS mean_income,
       avg(spending_score)::DOUBLE AS mean_spending_score,
       avg(membership_years)::DOUBLE AS mean_membership_years,
       avg(purchase_frequency)::DOUBLE AS mean_purchase_frequency,
       avg(last_purchase_amount)::DOUBLE AS mean_last_purchase_amount
FROM customer_extract WHERE age IS NOT NULL GROUP BY age"""

MESSAGE_TEXT_SQL = """
SELECT DISTINCT topic, partition, "offset", "timestamp", decode(value) AS text
FROM {table}"""

CUSTOMER_CAPTURES_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL}
SELECT partition, "offset", {', '.join(FIELDS)} FROM cap"""

CUSTOMER_ROUNDTRIP_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL}
SELECT partition, "offset", concat_ws(' ', {', '.join(FIELDS)}) AS packed, {', '.join(FIELDS)}
FROM cap"""

CUSTOMER_CONFORM_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL}
SELECT partition, "offset", {', '.join(STORED)} FROM conformed"""

STORED_CUSTOMERS_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL}
SELECT {', '.join(STORED)} FROM stored"""

CUSTOMER_MESSAGE_DEFECTS_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL},
both_ AS (SELECT cap.*, {', '.join(f'conformed.{s} AS t_{k}' for k, s in zip(FIELDS, STORED))}
          FROM cap JOIN conformed USING (partition, "offset"))
""" + "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS field, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE {k} = '')::BIGINT AS empty,
       count(*) FILTER (WHERE {k} <> '' AND t_{k} IS NULL)::BIGINT AS untyped FROM both_"""
    for k in FIELDS)

CUSTOMER_CURRENT_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL}
SELECT {', '.join(STORED)}, "timestamp" AS last_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY Number
                               ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM stored WHERE Number IS NOT NULL) WHERE rn = 1"""

CUSTOMER_AS_OF_SQL = CUSTOMER_CURRENT_SQL.replace(
    "WHERE Number IS NOT NULL", """WHERE Number IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2025-03-08 09:30:00+00'""")

CUSTOMER_CHANGES_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL},
ordered AS (
  SELECT *, {', '.join(f'lag({s}) OVER w AS p_{s}' for s in STORED[1:])},
         row_number() OVER w AS rn
  FROM stored WHERE Number IS NOT NULL
  WINDOW w AS (PARTITION BY Number ORDER BY "timestamp", partition, "offset"))
SELECT partition, "offset", "timestamp", {', '.join(STORED)},
       CASE WHEN rn = 1 THEN 'insert' ELSE 'update' END AS change_kind
FROM ordered
WHERE rn = 1 OR {' OR '.join(f'{s} IS DISTINCT FROM p_{s}' for s in STORED[1:])}"""

INCOME_BY_AGE_BACKFILL_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL},
runs AS (SELECT range AS d FROM range(14))
SELECT CAST(Age AS INTEGER) AS Age, avg(Income) AS AverageIncome,
       (epoch(TIMESTAMPTZ '2025-03-01 00:00:00+00') + (d + 1) * 86400)::BIGINT AS UpdateVersion
FROM stored, runs
WHERE Age IS NOT NULL AND Income IS NOT NULL
  AND "timestamp" < TIMESTAMPTZ '2025-03-01 00:00:00+00' + to_days(CAST(d + 1 AS INTEGER))
GROUP BY Age, d"""

# Each day's mean, for days on which at least one message was sent.
INCOME_REFRESHED_ON_CHANGE_SQL = f"""{INCOME_BY_AGE_BACKFILL_SQL.split("GROUP BY Age, d")[0]}
  AND (EXISTS (SELECT 1 FROM stored s
               WHERE s."timestamp" >= TIMESTAMPTZ '2025-03-01 00:00:00+00' + to_days(CAST(d AS INTEGER))
                 AND s."timestamp" < TIMESTAMPTZ '2025-03-01 00:00:00+00' + to_days(CAST(d + 1 AS INTEGER)))
       OR d = 0)
GROUP BY Age, d"""

INCOME_BY_AGE_SQL = f"""WITH {_CAPTURED_MESSAGES_SQL},
run AS (SELECT CAST(Age AS INTEGER) AS age, avg(Income) AS average_income,
               1742000000::BIGINT AS update_version,
               (SELECT coalesce(max(batch_id), -1) + 1 FROM income_versions) AS batch_id
        FROM stored WHERE Age IS NOT NULL AND Income IS NOT NULL GROUP BY Age),
log AS (SELECT age, average_income, update_version, batch_id FROM income_versions
        UNION ALL SELECT * FROM run)
SELECT age AS Age, arg_max(average_income, (update_version, batch_id)) AS AverageIncome,
       max(update_version) AS UpdateVersion
FROM log GROUP BY age"""


INCOME_VERSIONS_COMPACT_SQL = """
SELECT age, average_income, update_version, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY age ORDER BY update_version DESC, batch_id DESC) AS rn
  FROM income_versions ) WHERE rn = 1"""

CURRENT_INCOME_BY_AGE_SQL = """
SELECT age AS Age, average_income AS AverageIncome, update_version AS UpdateVersion FROM (
  SELECT *, row_number() OVER (PARTITION BY age ORDER BY update_version DESC, batch_id DESC) AS rn
  FROM income_versions) WHERE rn = 1"""

INCOME_VERSIONS_AS_OF_SQL = """
SELECT age, average_income, update_version, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY age ORDER BY update_version DESC, batch_id DESC) AS rn
  FROM income_versions WHERE update_version <= 1741392000) WHERE rn = 1"""

INCOME_VERSION_CHANGES_SQL = """
SELECT age, update_version, batch_id, average_income,
       lag(average_income) OVER w AS previous_income,
       average_income - lag(average_income) OVER w AS change
FROM (SELECT DISTINCT * FROM income_versions)
WINDOW w AS (PARTITION BY age ORDER BY update_version, batch_id)"""

CUSTOMER_FEED_SQL = f"""WITH {_CHECKED_EXTRACT_SQL}
SELECT age AS Age, avg(CAST(CAST(income AS FLOAT) AS DOUBLE)) AS AverageIncome,
       1742000000::BIGINT AS UpdateVersion
FROM checked WHERE reason IS NULL AND income >= 0 GROUP BY age"""

# Accepted rows typed as stored: messages write integers plainly and drop no
# digit, and the capture rule skips a minus sign, which leaves nothing.
CUSTOMER_PUBLISHED_CHANGES_SQL = f"""WITH {_CHECKED_EXTRACT_SQL},
current AS ({CUSTOMER_CURRENT_SQL}),
typed AS (SELECT {', '.join(FIELDS)},
                 CASE WHEN number BETWEEN 0 AND 2147483647 THEN number END AS t_Number,
                 age AS t_Age, membership_years AS t_Membership_Years,
                 {', '.join(f'CASE WHEN {k} >= 0 THEN CAST(CAST({k} AS FLOAT) AS DOUBLE) END AS t_{s}'
                            for k, s in zip(FIELDS, STORED) if k not in INTEGER_FIELDS)}
          FROM checked WHERE reason IS NULL)
SELECT {', '.join(f't.{k}' for k in FIELDS)},
       CASE WHEN c.Number IS NULL THEN 'insert' ELSE 'update' END AS change_kind
FROM typed t LEFT JOIN current c ON t.t_Number = c.Number
WHERE c.Number IS NULL OR {' OR '.join(f't_{s} IS DISTINCT FROM c.{s}' for s in STORED[1:])}"""
