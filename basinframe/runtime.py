"""Spark runtime helpers for sessions, partitioning, checkpointing and concurrent actions."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from threading import RLock
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basinframe.functions import columns, named

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
TASK_BYTES_SETTING = "spark.basinframe.taskBytes"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their transformations. These settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}
# Task overhead is low in local mode, so even a few megabytes are worth processing in parallel.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
_SETTINGS_LOCK = RLock()
_SMALL_BYTES_PER_CORE = 4 << 20
# Rows take over ten times as much space in a hash table as in Parquet.
_TASK_BYTES = 4 << 20
_LARGEST_SPLIT_BYTES = 128 << 20
_UNKNOWN_BYTES = (1 << 63) - 1


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. They also run unchanged on any other session."""
    builder = SparkSession.builder.appName("basinframe").config(map=_DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="basinframe-")
    if (
        current_dir is None
        or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution (AQE) cannot choose it."""
    sc = spark.sparkContext
    shuffle_partitions = spark.conf.get(PARTITIONS_SETTING, None)
    # Spark's default of 200 partitions is meant for a cluster.
    if shuffle_partitions is None and _is_local(sc.master):
        return sc.defaultParallelism
    return max(int(spark.conf.get(PARTITIONS_SETTING)), sc.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table (a few megabytes per core) across all cores for CPU-heavy work.

    Such a table is often one row group, which only one task can read. Larger tables are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def estimate_task_count(df: DataFrame) -> int:
    """How many tasks give each ``spark.basinframe.taskBytes`` of the tables that ``df`` reads."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        size_bytes = leaf.stats().sizeInBytes()
        if size_bytes == _UNKNOWN_BYTES:
            continue
        if leaf.nodeName() == "LogicalRDD":
            # A checkpoint inherits its plan's size estimate, which is far too high after a join.
            size_bytes = min(
                size_bytes, leaf.rdd().getNumPartitions() * _LARGEST_SPLIT_BYTES
            )
        total_bytes += size_bytes
    return math.ceil(
        total_bytes
        / int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(_TASK_BYTES)))
    )


def repartition_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large table by nearly unique ``keys`` into partitions of bounded size.

    Partial aggregation on such keys saves nothing, yet holds a whole input split in memory before
    the shuffle, and each task holds a fixed fraction of the table after it. Small tables are
    unchanged.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(df)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(num_tasks, get_parallelism(spark)), *columns(keys))


def partition_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` so that tables with the same keys are co-partitioned.

    Spark skips the shuffle if ``df`` already has this partitioning.
    """
    return df.repartition(get_parallelism(df.sparkSession), *columns(keys))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that, unlike one built from a list, starts no Python workers."""
    null_columns = {field.name: F.lit(None).cast(field.dataType) for field in schema}
    return spark.range(0).select(*named(null_columns))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``df`` so that aggregations, unions and joins on ``keys`` need no shuffle.

    One task gets all rows of a key, so rows per key must be bounded, e.g. one row per month.
    ``df`` runs with AQE disabled; first ``materialize`` any upstream step that needs AQE.
    """
    # Spark removes no-op aliases, which makes the checkpoint lose its partitioning on that key.
    temp_keys = [f"_stored_key{index}" for index in range(len(keys))]
    partitioned_df = partition_by(df, keys).withColumnsRenamed(
        dict(zip(keys, temp_keys))
    )
    # Checkpointing an adaptive plan loses its partitioning, so plan up front with AQE disabled.
    # A query planned concurrently by another thread also runs without AQE, with the same result.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partitioned_df._jdf.queryExecution().executedPlan()
    return materialize(partitioned_df).withColumnsRenamed(dict(zip(temp_keys, keys)))


def materialize_with_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate aggregates over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *named(metrics)))
    return materialized_df, observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], *, exclusive: bool = True
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit.

    An ``exclusive`` block holds a lock. Pass ``exclusive=False`` if the block starts its own
    threads, to avoid a deadlock.
    """
    with _SETTINGS_LOCK if exclusive else nullcontext():
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
