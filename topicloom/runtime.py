"""Spark runtime helpers for shared scratch storage, lineage truncation and parallelism."""

import math
import os
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Hashed IDs only compress with dictionary encoding, which Parquet by default abandons at
# 131,072 distinct IDs, so increase the dictionary page size.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(2**23),
}


class _TableTracker(threading.local):
    """Thread-local holder of the active ``Scratch``. Pickled empty when sent in task closures."""

    scratch: "Scratch | None" = None

    def __reduce__(self) -> tuple:
        return type(self), ()


_TABLE_TRACKER = _TableTracker()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then uses ``$TOPICLOOM_LOCAL_DIR``, or
    else its own warehouse folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir and re.fullmatch(r"local(\[.*\])?", sc.master):
        shared_dir = os.environ.get("TOPICLOOM_LOCAL_DIR") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not shared_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for use as a job's default output path."""
    return _generate_unique_path(spark, "outputs", name)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, safe to delete once the application ends."""
    return _generate_unique_path(spark, "scratch", name)


def _generate_unique_path(spark: SparkSession, kind: str, name: str) -> str:
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/topicloom-{kind}/{app_id}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory to avoid recomputation, even after executor loss."""
    if scratch := _TABLE_TRACKER.scratch:
        return scratch.store(rows, name, partition_by)
    return write_table(rows, new_scratch_path(rows.sparkSession, name), partition_by)


class Scratch(AbstractContextManager):
    """Manages temporary tables in the shared directory, deleting them on drop or context exit.

    Each table gets a new, randomly named directory, and only those directories are ever deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made = defaultdict(list)

    def store(
        self, rows: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Materialize ``rows`` as a temporary table. Multiple tables can share a name."""
        table_dir = new_scratch_path(self._spark, name)
        rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            table_dir, partitionBy=partition_by
        )
        self._made[name].append(table_dir)
        return self._spark.read.schema(rows.schema).parquet(table_dir)

    def drop(self, *names: str) -> None:
        """Delete all tables that this instance stored under the given names."""
        for name in names:
            for table_dir in self._made.pop(name, []):
                path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(table_dir)
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._made)


@contextmanager
def freeing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialize`` tables on exit. Results must be written elsewhere."""
    with Scratch(spark) as scratch:
        previous_scratch, _TABLE_TRACKER.scratch = _TABLE_TRACKER.scratch, scratch
        try:
            yield
        finally:
            _TABLE_TRACKER.scratch = previous_scratch


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk within the block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as it completes.

    Otherwise, shuffle files accumulate until the next garbage collection.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, skipping the shuffle if it is already met."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def compute_num_tasks(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return a task count that is a multiple of the core count and respects ``max_per_task``."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(total_work / (num_cores * max_per_task)))
