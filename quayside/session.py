"""Session helpers: building a session with the settings the operators
expect, and locating the shared folder where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library relies on: UTC wall clock for the
# timestamp columns, adaptive execution for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast conversion after a size check),
# JSON objects with a repeated key read as their last value,
# and RocksDB for streaming state that can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` or, when that is
    unset, a folder inside the session's warehouse.  The library never uses
    a machine-local temporary folder, since executors on other machines
    must see what a job writes.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        # The warehouse folder is where the session's own tables live, so
        # it is shared by the executors wherever the session runs.
        base = spark.conf.get("spark.sql.warehouse.dir") + "/_quayside_work"
    return base.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/quayside/{label}-{uuid.uuid4().hex[:12]}"


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write a Parquet table and read it back.

    What was shuffled for it is removed from the executors' disks at once.
    Spark would keep those files until the driver next collects garbage, so
    that a job of many steps held the shuffles of most of them together.
    """
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, None)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.mode(mode).option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            conf.unset(_DROP_SHUFFLES)
        else:
            conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``store`` in a fresh work folder."""
    return store(df, work_folder(df.sparkSession, label))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def task_count(scan: DataFrame) -> int:
    """Tasks that read a table, or the cluster's parallelism if that is more."""
    return max(scan.rdd.getNumPartitions(), scan.sparkSession.sparkContext.defaultParallelism)


def spread(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_tasks`` tasks (default: the
    cluster's parallelism) before expensive per-row work, when the input
    arrives in fewer partitions, as a table stored in one large file or row
    group does.  A scan that already yields enough tasks is left alone, so
    on large inputs this adds no shuffle.  Use it directly on scans: behind a
    shuffle, counting the partitions runs the stages before it."""
    try:
        target = min_tasks or df.sparkSession.sparkContext.defaultParallelism
        tasks = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the input as it is
        return df
    return df if tasks >= target else df.repartition(target)
