"""Table scans and table writers.

Scans can be split by ranges of a key column: the same predicates drive a
JDBC partitioned read and pruned Parquet reads.  Writers lay tables out
for the readers that follow: range-clustered by key, partitioned by date,
or exported as JSON documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.sequences import block_of, number_rows
from quayside.sources.files import path_exists


def range_predicates(column: str, cuts: Sequence[int], quote: str = "`") -> list[str]:
    """SQL predicates that cut an integer column into ranges at ``cuts``, each
    the first value of its range.  The first range also takes NULLs and
    everything below, so that the predicates cover every row exactly once."""
    c, cuts = f"{quote}{column}{quote}", sorted(set(cuts))
    if not cuts:
        return ["TRUE"]
    inner = [f"{c} >= {low} AND {c} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"({c} < {cuts[0]} OR {c} IS NULL)", *inner, f"{c} >= {cuts[-1]}"]


def quote_of(url: str) -> str:
    """Quote for column names in the SQL of a JDBC database."""
    return "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'


def scan_table(spark: SparkSession, source: str, split_column: str | None = None,
               splits: int = 1, fmt: str = "parquet",
               jdbc_properties: dict | None = None) -> DataFrame:
    """Read a whole table, optionally as ``splits`` key ranges read in parallel.

    ``source`` is a file path, or a table name when ``jdbc_properties``
    holds at least a ``url``.  The ranges hold about equally many rows, however
    the keys are spread: a database numbers its rows by key, and for files the
    key column is read once for approximate quantiles.
    For JDBC each range is one partition of the database read.  For files
    each range is a scan whose predicate is pushed into the Parquet reader,
    so on a table written by ``write_clustered`` a split only opens the row
    groups of its own range.
    """
    if jdbc_properties is not None:
        props = dict(jdbc_properties)
        url = props.pop("url")
        if not split_column or splits <= 1:
            return spark.read.jdbc(url, source, properties=props)
        quote = quote_of(url)
        name = f"{quote}{split_column}{quote}"
        firsts = spark.read.jdbc(url, (
            f"(SELECT MIN(k) AS cut FROM (SELECT {name} AS k, NTILE({splits}) OVER (ORDER BY {name}) AS part "
            f"FROM {source} WHERE {name} IS NOT NULL) numbered GROUP BY part) cuts"), properties=props)
        cuts = sorted(int(r[0]) for r in firsts.collect())[1:]  # a row per split
        return spark.read.jdbc(url, source, predicates=range_predicates(split_column, cuts, quote), properties=props)
    base = spark.read.format(fmt).load(source)
    if not split_column or splits <= 1:
        return base
    cuts = base.agg(F.percentile_approx(split_column, [i / splits for i in range(1, splits)], 10_000)).first()[0]
    return reduce(DataFrame.unionAll, [base.where(F.expr(p)) for p in range_predicates(split_column, cuts or [])])


def footer_bounds(spark: SparkSession, path: str, column: str, schema: str | None = None):
    """MIN and MAX of a Parquet column answered from file footers.

    The version-2 Parquet reader pushes MIN/MAX into the footers' column
    statistics, so no data page is read; it is switched on in a session of
    its own.  Files without statistics are read.  ``schema`` is needed if
    the folder may hold no file yet."""
    own = spark.newSession()
    own.conf.set("spark.sql.sources.useV1SourceList", "")
    own.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    reader = own.read.option("recursiveFileLookup", "true")
    return (reader.schema(schema) if schema else reader).parquet(path).agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()


def append_table(df: DataFrame, target: str, fmt: str = "parquet",
                 jdbc_properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a file table, or to a JDBC table in insert batches."""
    if jdbc_properties is not None:
        props = dict(jdbc_properties)
        url = props.pop("url")
        props.setdefault("batchsize", str(batch_size))
        df.write.mode("append").jdbc(url, target, properties=props)
    else:
        df.write.mode("append").format(fmt).save(target)


def append_batch(df: DataFrame, target: str, batch_id: int, keys: Sequence[str], fmt: str = "parquet",
                 jdbc_properties: dict | None = None) -> None:
    """Append a micro-batch with its number in a column ``batch_id``, each row once.

    A database commits each task's rows on its own, so an interrupted attempt
    may have stored some of them.  A repeated batch therefore first reads the
    ``keys`` that the table holds under its number and appends only the rest.
    A database table must exist and have the column."""
    spark, stored = df.sparkSession, None
    if jdbc_properties is not None:
        props = dict(jdbc_properties)
        url = props.pop("url")
        q = quote_of(url)
        stored = spark.read.jdbc(url, f"(SELECT {', '.join(q + k + q for k in keys)} FROM {target} "
                                      f"WHERE {q}batch_id{q} = {int(batch_id)}) stored", properties=props)
    elif path_exists(spark, target):
        stored = spark.read.format(fmt).load(target).where(F.col("batch_id") == batch_id).select(*keys)
    rows = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    append_table(rows if stored is None else rows.join(stored, list(keys), "left_anti").select(rows.columns),
                 target, fmt, jdbc_properties)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str],
                    partitions: int | None = None,
                    max_records_per_file: int = 5_000_000) -> None:
    """Write a table whose files cover disjoint key ranges, rows sorted by
    key within each file, so key-range filters skip whole files and row
    groups.  Range bounds come from a sample, so a hot key does not leave
    one task with all its rows; files are capped at
    ``max_records_per_file`` rows."""
    ranged = df.repartitionByRange(partitions, *keys) if partitions \
        else df.repartitionByRange(*keys)
    (ranged.sortWithinPartitions(*keys).write
     .option("maxRecordsPerFile", max_records_per_file).parquet(path))


def write_by_date(df: DataFrame, path: str, date_col: str, order: str,
                  partitions: int | None = None) -> None:
    """Write a table with one storage partition (folder) per date.

    Rows are range-partitioned by (date, order) first, so each task writes
    one or two dates and a busy date is spread over several tasks."""
    ranged = df.repartitionByRange(partitions, date_col, order) if partitions \
        else df.repartitionByRange(date_col, order)
    ranged.sortWithinPartitions(date_col, order).write.partitionBy(date_col).parquet(path)


def export_jsonl(df: DataFrame, path: str) -> None:
    """JSON Lines export, one object per row, NULLs written as null."""
    df.write.option("ignoreNullFields", "false").json(path)


def export_json_arrays(df: DataFrame, path: str, order_by: str,
                       rows_per_file: int = 100_000,
                       block_size: int = 1_000_000) -> None:
    """Export rows as JSON array documents, one array per file.

    Rows are numbered in ``order_by`` order (see ``number_rows``) and cut
    into runs of ``rows_per_file``; each run becomes one array, sorted by
    ``order_by``, written as one file in its own ``file=N`` folder.  A
    table smaller than ``rows_per_file`` gives a single document, and an
    empty table gives one file holding ``[]``.  Object keys follow the
    column order of ``df`` and NULLs are explicit.
    """
    numbered = number_rows(df, [order_by], block_of(order_by, block_size),
                           start=-1, name="__rank")
    docs = (numbered.groupBy((F.col("__rank") / rows_per_file).cast("long").alias("file"))
            .agg(F.array_sort(F.collect_list(F.struct(*df.columns))).alias("rows"))
            .select("file", F.to_json("rows", {"ignoreNullFields": "false"}).alias("value")))
    docs.write.partitionBy("file").text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.createDataFrame([("[]",)], "value string").coalesce(1) \
            .write.mode("append").text(f"{path}/file=0")


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back the documents of ``export_json_arrays``; each file is
    parsed whole by one task, which ``rows_per_file`` bounds."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write a folder unless a complete earlier attempt already did.

    Micro-batch sinks call this with a folder per batch id: a batch that a
    restart replays finds its own complete output and keeps it, and a
    half-written attempt of the same batch is replaced.  A kept batch is
    still computed (into the no-op sink), because a streaming batch must
    run its plan for the query's state stores to commit the batch."""
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        df.write.format("noop").mode("overwrite").save()
        return
    df.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(path)
