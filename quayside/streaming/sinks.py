"""Micro-batch sinks that survive restarts.

Each micro-batch writes its output to ``<table>/batch_id=<n>`` through
``write_once``.  The checkpoint records which batches committed; a batch
that ran but did not commit is replayed with the same input after a
restart, finds its own folder and keeps it (or replaces a half-written
attempt), so every message lands exactly once.  Readers see the table as
one Parquet folder with a ``batch_id`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.files import path_exists
from quayside.sources.tables import write_once

BatchHandler = Callable[[DataFrame, int], None]


def batch_folder(table: str, batch_id: int) -> str:
    """The folder holding one micro-batch's output of a sink table."""
    return f"{table}/batch_id={int(batch_id)}"


def foreach_batch(stream: DataFrame, checkpoint: str, handler: BatchHandler,
                  output_mode: str = "append", available_now: bool = True,
                  processing_time: str | None = None, name: str | None = None,
                  cache: bool = False) -> StreamingQuery:
    """Start a query calling ``handler(batch, batch_id)`` per micro-batch.

    With ``cache``, the batch is cached for the handler, for handlers that
    read it more than once.  Errors raised by the handler fail the query;
    nothing is swallowed.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if not cache:
            handler(batch, batch_id)
            return
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(run).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_to_table(stream: DataFrame, table: str, checkpoint: str,
                    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
                    output_mode: str = "append", **kwargs) -> StreamingQuery:
    """Append each micro-batch (optionally transformed by ``prepare``) to a
    Parquet table, exactly once per batch."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare else batch
        write_once(out, batch_folder(table, batch_id))
    return foreach_batch(stream, checkpoint, handler, output_mode=output_mode, **kwargs)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish and raise its error.  There
    is no time limit unless ``timeout_s`` sets one; past it, the query is
    stopped and an error raised."""
    if timeout_s is None:
        query.awaitTermination()
    finished = timeout_s is None or query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} ran past {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise error


def read_sink(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The rows a sink wrote, with their ``batch_id``; empty when no batch
    wrote anything yet (``schema`` then gives the columns)."""
    if path_exists(spark, table):
        return spark.read.parquet(table)
    if schema is None:
        raise FileNotFoundError(table)
    return spark.createDataFrame([], f"{schema}, batch_id int")


def unseen_messages(batch: DataFrame, batch_id: int, tables: list[str]) -> DataFrame:
    """Rows of a micro-batch whose position no earlier batch of ``tables``
    holds, for sinks that store each message once.  A position is topic (if
    the batch has that column), partition and offset.

    Only stored rows inside this batch's offset range of each partition are
    read (at most one range per topic partition is collected), and the sinks
    write their files sorted by (partition, offset), so Parquet statistics
    skip the rest of the table.  Batches from ``batch_id`` on are ignored, so
    a replayed batch does not see its own earlier attempt.  Copies within the
    batch must already be dropped (``one_per_message``).  While the tables
    hold nothing yet, the batch comes back as it is, without being read.
    """
    spark = batch.sparkSession
    stored = [t for t in tables if path_exists(spark, t)]
    if not stored:
        return batch
    source = [c for c in ("topic", "partition") if c in batch.columns]
    ranges = batch.groupBy(*source).agg(F.min("offset").alias("lo"),
                                             F.max("offset").alias("hi")).collect()
    if not ranges:
        return batch
    in_range = F.lit(False)
    for r in ranges:
        own = F.col("offset").between(r["lo"], r["hi"])
        for c in source:
            own = own & (F.col(c) == r[c])
        in_range = in_range | own
    seen = None
    for t in stored:
        got = (spark.read.parquet(t).where((F.col("batch_id") < batch_id) & in_range)
               .select(*source, "offset"))
        seen = got if seen is None else seen.unionAll(got)
    return batch.join(seen, [*source, "offset"], "left_anti")
