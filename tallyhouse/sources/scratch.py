"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_local
from tallyhouse.sources.folders import Folder, TempFolder

_scope: ContextVar[list[TempFolder]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave that unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, checkpoint_dir or _local_folder())


@cache
def _local_folder() -> str:
    temp_dir = TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is deleted when the enclosing ``scratch_scope`` exits."""
    folder = TempFolder(shared_folder(spark), label)
    _scope.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Collect or write out results before then."""
    folders: list[TempFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    rows: DataFrame,
    reader_session: SparkSession | None = None,
    *,
    partition: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, optionally in another session, to truncate lineage.

    Unlike a checkpoint, the table provides size statistics for broadcast join planning and supports column
    pruning. Passing ``partition``, which must be the last column, also enables partition pruning.
    """
    return _parquet_round_trip(
        rows,
        scratch_path(rows.sparkSession, "table"),
        reader_session or rows.sparkSession,
        partition,
    )


def materialize_with_values(rows: DataFrame, column: Column) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and collect the distinct values of a low-cardinality column in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.collect_set(column).alias("values"))),
        observation.get["values"],
    )


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` into a scratch table that is deleted when the block exits."""
    folder = TempFolder(shared_folder(rows.sparkSession), "table")
    try:
        yield _parquet_round_trip(rows, folder.path, rows.sparkSession)
    finally:
        folder.remove()


class ScratchChain:
    """Materialized state for an iterative algorithm. Each state is deleted once the next is written.

    The final state is retained until the ``scratch_scope`` in which the chain was created exits.
    """

    def __init__(self):
        self._scope = _scope.get([])
        self._folder: TempFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. ``rows`` may depend on the previous state, which cannot be read afterwards."""
        previous_folder, self._folder = self._folder, TempFolder(
            shared_folder(rows.sparkSession), "state"
        )
        self._scope.append(self._folder)
        state = _parquet_round_trip(rows, self._folder.path, rows.sparkSession)
        if previous_folder:
            previous_folder.remove()
        return state


def _parquet_round_trip(
    rows: DataFrame,
    path: str,
    reader_session: SparkSession,
    partition: str | None = None,
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition)
    return reader_session.read.schema(rows.schema).parquet(path)
