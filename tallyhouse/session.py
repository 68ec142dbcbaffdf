"""Spark session configuration and helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the skew thresholds from Spark's defaults of 5x the median and 4x the target partition size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer shuffled hash join to sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Clean up shuffle files when a query finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # AQE logs the full plan again after every stage, and the verbose format is slow to generate.
    "spark.sql.ui.explainMode": "simple",
    # Register new partitions without listing the files in all existing ones.
    "spark.sql.hive.gatherFastStats": "false",
    # Streaming state is never evicted, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MIN_LISTING_TASKS = 16
_MAX_CONCURRENT_ACTIONS = 32

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One build generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` without overriding explicitly configured values."""
    cores = spark.sparkContext.defaultParallelism
    defaults = dict(RUNTIME_DEFAULTS)
    # By default, Spark lists a raw table with one task per daily partition; a single wave is several times faster.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        max(cores, _MIN_LISTING_TASKS)
    )
    if is_local(spark):
        # Each streaming partition has its own state store, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(2 * cores)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks share the driver's file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured initial shuffle partition count, which serves as a proxy for data size."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that one job's straggler tasks do not block the others."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(with_thread_context(spark, action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def with_thread_context(
    spark: SparkSession, action: Callable[[Item], Result]
) -> Callable[[Item], Result]:
    """Wrap a single call of ``action`` to propagate the caller's job group, tags and scratch scope to another thread."""
    return partial(copy_context().run, inheritable_thread_target(spark)(action))
