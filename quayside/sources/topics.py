"""Message topics with the Kafka record layout.

A topic is either a Kafka topic (Spark's Kafka connector) or a folder of
Parquet files holding records in the same layout: ``key, value, topic,
partition, offset, timestamp, timestampType``.  Both are read as batch or
as stream and published with the same calls, so every job downstream of a
topic runs unchanged on either.  (topic, partition, offset) identifies a
message; copies of a record that a landing job wrote twice are dropped by
the readers here.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import spread
from quayside.sources.files import path_exists
from quayside.sources.tables import footer_bounds, write_once

ENVELOPE = ("key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int")
POSITION = ["topic", "partition", "offset"]


# File streams skip files dated further back than this behind the newest one
# they have seen (a week unless set).  No landed file may be skipped.
ANY_AGE = "36500d"
# The most a micro-batch takes, unless a single file is larger.
BATCH_BYTES, BATCH_MESSAGES = 64 << 30, 500_000_000


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    name: the topic name.  path: folder of Parquet record files, for a
    file-backed topic.  file_glob: only read the files, or folders of files,
    whose name matches, when the folder holds other tables.  servers: Kafka
    bootstrap servers, for a Kafka topic.  partitions: partitions new
    messages are spread over.
    """

    name: str
    path: str | None = None
    file_glob: str | None = None
    servers: str | None = None
    partitions: int = 3

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    @property
    def files(self) -> str:
        """Where the records of a file topic lie.  In braces, a plain name is a
        pattern too: a stream can't read a path that names a single file."""
        return f"{self.path}/{{{self.file_glob}}}" if self.file_glob else self.path


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of a topic as a batch, landed copies included; see
    ``one_per_message``.  Records are spread over the cluster's tasks when
    the topic's files yield too few scan tasks (see ``spread``), since
    readers decode every message."""
    if topic.is_kafka:
        df = (spark.read.format("kafka").option("kafka.bootstrap.servers", topic.servers)
              .option("subscribe", topic.name).option("startingOffsets", "earliest").load()
              .select(*[c.split()[0] for c in ENVELOPE.split(", ")]))
    else:
        df = spark.read.schema(ENVELOPE).option("recursiveFileLookup", True).parquet(topic.files)
    return spread(df)


def one_per_message(df: DataFrame, block: Column | None = None) -> DataFrame:
    """Drop landed copies: one row per (topic, partition, offset).

    Copies are identical records, so any projection that keeps the position
    columns keeps them identical, and a distinct over the projected rows
    leaves one row per message.  Apply it after projecting (decoding,
    typing): the shuffle then carries the few projected columns instead of
    whole message bodies, and it stays a hash aggregate.

    With ``block``, a function of the position, the rows are shuffled and
    sorted by it instead, and come back with it as column ``block``.  A later
    window over these blocks, in order of partition and offset, then needs no
    shuffle or sort of its own."""
    missing = [c for c in POSITION if c not in df.columns]
    if missing:
        raise ValueError(f"one_per_message needs the position columns; missing {missing}")
    if block is None:
        return df.distinct()
    # Adding zero turns -0.0 into 0.0, as distinct() does.
    rows = df.select(*[(F.col(c) + F.lit(0).cast(kind)).alias(c) if kind in ("float", "double") else c
                       for c, kind in df.dtypes], block.alias("block"))
    same = Window.partitionBy("block", "partition", "offset", *[c for c in df.columns if c not in ("partition", "offset")])
    copy = F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.repartition("block").withColumn("copy", copy).where("copy = 1").drop("copy")


def read_topic_stream(spark: SparkSession, topic: Topic, dedupe: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream from the earliest offset.

    ``dedupe`` chooses how a landed copy of a record is kept out:

    - 'state': every seen (topic, partition, offset) is kept in the query's
      state store.  Exact however far apart a record and its copy land, but
      the state grows with the number of messages.
    - 'none': every record passes.  Right for Kafka, which never delivers a
      position twice to a query running from its checkpoint.

    The default is 'none' for Kafka and 'state' for file topics.  A
    micro-batch takes up to ``BATCH_BYTES`` of files (or the given number of
    files), or ``BATCH_MESSAGES`` of a Kafka topic; the rest follows in the
    next ones.
    """
    if topic.is_kafka:
        df = (spark.readStream.format("kafka").option("maxOffsetsPerTrigger", BATCH_MESSAGES)
              .option("kafka.bootstrap.servers", topic.servers)
              .option("subscribe", topic.name).option("startingOffsets", "earliest").load()
              .select(*[c.split()[0] for c in ENVELOPE.split(", ")]))
    else:
        reader = (spark.readStream.schema(ENVELOPE).option("maxFileAge", ANY_AGE)
                  .option("recursiveFileLookup", True))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        df = reader.parquet(topic.files)
    mode = dedupe or ("none" if topic.is_kafka else "state")
    if mode == "state":
        return df.dropDuplicates(POSITION)
    if mode == "none":
        return df
    raise ValueError(f"unknown dedupe mode {mode!r}")


def next_offset(spark: SparkSession, topic: Topic) -> int:
    """One above every offset of a file topic, answered from Parquet footers."""
    if not path_exists(spark, topic.path):
        return 0
    last = footer_bounds(spark, topic.path, "offset", ENVELOPE)["hi"]
    return 0 if last is None else int(last) + 1


def publish(df: DataFrame, topic: Topic, value: str | Column = "value",
            at: datetime | None = None, run: str | None = None) -> int:
    """Publish one keyless message per row and return how many were sent.

    Kafka assigns its own offsets.  In a file topic, each run's messages go
    into a folder named after the run: repeating a run that was completed
    changes nothing, and one that died on the way is replaced.  Their offsets
    are Spark's row ids, above all earlier offsets; they are unique and rise
    with the order of the rows, but have gaps.  One publisher writes a file
    topic at a time.  ``at`` fixes the producer time (default: now).
    """
    spark = df.sparkSession
    val = (F.col(value) if isinstance(value, str) else value).cast("binary").alias("value")
    if topic.is_kafka:
        sent = Observation()
        (df.select(val).observe(sent, F.count(F.lit(1)).alias("rows")).write.format("kafka")
         .option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name).save())
        return int(sent.get["rows"])
    folder = f"{topic.path}/{run or uuid.uuid4().hex}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        write_once(df.select(
            F.lit(None).cast("binary").alias("key"), val, F.lit(topic.name).alias("topic"),
            F.pmod(F.spark_partition_id(), F.lit(topic.partitions)).alias("partition"),
            (F.lit(next_offset(spark, topic)) + F.monotonically_increasing_id()).alias("offset"),
            (F.current_timestamp() if at is None else F.lit(at).cast("timestamp")).alias("timestamp"),
            F.lit(0).alias("timestampType")), folder)
    return spark.read.schema(ENVELOPE).parquet(folder).count()


def report_sent(spark: SparkSession, sent: int, path: str) -> DataFrame:
    """Write and return a publish's report: rows sent, and 'sent' or 'empty'."""
    report = spark.range(1).select(F.lit(sent).cast("bigint").alias("rows"), F.lit("sent" if sent else "empty").alias("status"))
    write_once(report, path)
    return spark.read.parquet(path)
