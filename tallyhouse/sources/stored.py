"""Parquet tables with crash-safe full and per-partition overwrites.

New rows are written once, to a staging folder next to the table. Only then is the target truncated and the staged files
moved in. A failure during staging leaves the table unchanged, and a later failure leaves the staged files for
``recover``. This assumes a single writer per table, and readers may miss rows during the move.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import month_label
from tallyhouse.session import run_in_parallel, shuffle_partitions
from tallyhouse.sources.folders import Folder, TempFolder
from tallyhouse.sources.scratch import scratch_table

# Marker files that record the state of a write.
OWNED_MARKER = "_OWNED"  # The folder was created as a stored table.
SUCCESS_MARKER = "_SUCCESS"  # The table has been fully written.
STAGED_MARKER = "_STAGED"  # The staging write is complete.
VACATED_MARKER = "_VACATED"  # The target has no data left to replace, so the staged files can be moved in.
PUBLISHED_MARKER = "_PUBLISHED"  # All staged files have been moved.
EMPTY_MARKER = "_EMPTY"  # The partition has no rows.

# Writes to at most this many partitions skip the rebalance shuffle.
_FEW_PARTITIONS = 2

# Compaction threshold: _SMALL_FILES files per partition, plus one file per _FULL_FILE_ROWS rows.
_SMALL_FILES = 8
_FULL_FILE_ROWS = 100_000

# IDs make up most of a table, and Spark's default codec, Snappy, does not compress them.
_COMPRESSION = "zstd"

# Takes the existing and incoming rows, and returns the rows that replace the existing ones.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class StoredTable:
    """A table that is fully overwritten on every write."""

    partition: str | None = None

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.staging = Folder(spark, f"{self.folder.path}.staging")
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return self.folder.has(SUCCESS_MARKER)

    def read(self) -> DataFrame:
        """Read the table with the columns it was written with."""
        return self.scan()

    def scan(self) -> DataFrame:
        """Read the table, including the partition column if there is one."""
        return self._scan([self.folder])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.recover()
        self._store(df)

    def absorb(self, df: DataFrame, merge_fn: MergeFunction) -> None:
        """Write ``merge_fn(existing, df)``, or just ``df`` if the table does not exist yet."""
        self.recover()
        if self.exists():
            self._absorb(df, merge_fn)
        else:
            self.replace(df)

    def recover(self) -> None:
        """Finish publishing any interrupted write. Writers call this before reading the table."""
        for name in self.staging.names():
            staged = self.staging.child(name)
            if (
                not name.startswith("_")
                and staged.has(STAGED_MARKER)
                and not staged.has(PUBLISHED_MARKER)
            ):
                self._schema = None
                self._publish(staged)
                staged.mark(PUBLISHED_MARKER)

    def _absorb(self, df: DataFrame, merge_fn: MergeFunction) -> None:
        self._store(merge_fn(self.read(), df))

    def _store(
        self, df: DataFrame, partitions: Collection[str] = (), *, adding: bool = False
    ) -> None:
        self._claim()
        if not self.exists():
            self._write(df, self.folder, partitions)
            self.folder.mark(SUCCESS_MARKER)
            return
        staged = TempFolder(self.staging, "write")
        self._write(df, staged, partitions)
        for source, target in self._moves(staged):
            if (
                (adding and not target.has(EMPTY_MARKER))
                if target.exists()
                else not source.has(EMPTY_MARKER)
            ):
                source.mark(VACATED_MARKER)
        staged.mark(STAGED_MARKER)
        self._publish(staged)
        staged.mark(PUBLISHED_MARKER)
        staged.remove()

    def _claim(self) -> None:
        """Refuse to overwrite a folder that was not created as a table. The staging folder proves ownership."""
        if not self.staging.exists():
            if self.folder.names():
                raise ValueError(
                    f"{self.folder.path} already holds files that are not a stored table's"
                )
            self.staging.mark(OWNED_MARKER)

    def _write(
        self, df: DataFrame, folder: Folder, partitions: Collection[str]
    ) -> None:
        df.write.parquet(folder.path, mode="overwrite", compression=_COMPRESSION)
        self._schema = df.schema

    def _moves(self, staged: Folder) -> list[tuple[Folder, Folder]]:
        """Return the (source, target) folder pairs for the staged files."""
        return [(staged, self.folder)]

    def _publish(self, staged: Folder) -> None:
        run_in_parallel(
            self.spark, lambda move: self._move_in(*move), self._moves(staged)
        )
        self.folder.mark(SUCCESS_MARKER)

    def _move_in(self, source: Folder, target: Folder) -> None:
        if not source.has(VACATED_MARKER):
            self._write_nothing(
                self._schema or self.spark.read.parquet(source.path).schema, target
            )
            if source.has(EMPTY_MARKER):
                target.mark(EMPTY_MARKER)
            source.mark(VACATED_MARKER)
        source.move_data_files(target)

    def _write_nothing(self, schema: StructType, folder: Folder) -> None:
        """Overwrite the folder with a single empty Parquet file that preserves the schema."""
        data_schema = StructType(
            [field for field in schema if field.name != self.partition]
        )
        self.spark.read.schema(data_schema).parquet().limit(0).write.parquet(
            folder.path, mode="overwrite"
        )

    def _scan(self, folders: Collection[Folder]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.option("basePath", self.folder.path).parquet(
            *(folder.path for folder in folders)
        )
        self._schema = df.schema
        return df


class PartitionedTable(StoredTable, ABC):
    """A table stored in ``<partition>=<value>`` folders, with the partition value derived from each row."""

    partition: str
    # Default partition, which preserves the schema when the table is empty.
    spare: str

    @abstractmethod
    def label(self) -> Column:
        """Return the expression that computes a row's partition value."""

    def labels(self) -> set[str]:
        """Return the values of the existing partitions."""
        return self._labels_in(self.folder)

    def labels_of(self, df: DataFrame) -> list[str]:
        return [value for (value,) in df.select(self.label()).distinct().collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default. Files in other partitions are not listed."""
        if partitions is None:
            return self.scan().drop(self.partition)
        existing = sorted(self.labels().intersection(partitions))
        if not existing:
            return self.read().limit(0)
        return self._scan([self._part(self.folder, value) for value in existing]).drop(
            self.partition
        )

    def read_where(self, condition: Column) -> DataFrame:
        """Read the rows matching ``condition``, which may reference the partition column."""
        return self.scan().where(condition).drop(self.partition)

    def replace(self, df: DataFrame) -> None:
        self.recover()
        self._store(self._labelled(df), self.labels())

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        keep_where: Column | None = None,
    ) -> None:
        """Overwrite only the given partitions with ``df``, whose rows must all belong to them.

        Existing rows matching ``keep_where`` are retained. They are already grouped by partition, so they are rewritten
        without a shuffle unless the partitions need compaction.
        """
        output_df = self._labelled(df, regroup=len(partitions) > _FEW_PARTITIONS)
        if keep_where is not None:
            existing_df = self.read(partitions)
            excess_files = len(existing_df.inputFiles()) - _SMALL_FILES * len(
                partitions
            )
            if (
                excess_files > 0
                and excess_files * _FULL_FILE_ROWS > existing_df.count()
            ):
                output_df = self._labelled(
                    existing_df.where(keep_where).unionByName(df)
                )
            else:
                output_df = self._labelled(
                    existing_df.where(keep_where), regroup=False
                ).unionByName(output_df)
        self._store(output_df, partitions)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, without reading or rewriting existing rows."""
        self.recover()
        self._store(self._labelled(df), adding=True)

    def _absorb(self, df: DataFrame, merge_fn: MergeFunction) -> None:
        """Merge ``df`` into the table, reading and rewriting only the affected partitions."""
        with scratch_table(df) as incoming_df:
            if partitions := self.labels_of(incoming_df):
                self.replace_partitions(
                    merge_fn(self.read(partitions), incoming_df), partitions
                )

    def _labelled(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        output_df = df.withColumn(self.partition, self.label())
        # Rebalancing avoids small files and splits large partitions across tasks.
        return output_df.hint("rebalance", self.partition) if regroup else output_df

    def _write(
        self, df: DataFrame, folder: Folder, partitions: Collection[str]
    ) -> None:
        df.write.option("partitionOverwriteMode", "static").parquet(
            folder.path,
            mode="overwrite",
            partitionBy=self.partition,
            compression=_COMPRESSION,
        )
        self._schema = df.schema
        non_empty = self._labels_in(folder)
        for value in (set(partitions) or non_empty or {self.spare}) - non_empty:
            self._write_nothing(df.schema, self._part(folder, value))
            self._part(folder, value).mark(EMPTY_MARKER)

    def _moves(self, staged: Folder) -> list[tuple[Folder, Folder]]:
        return [
            (self._part(staged, value), self._part(self.folder, value))
            for value in self._labels_in(staged)
        ]

    def _part(self, folder: Folder, value: str) -> Folder:
        return folder.child(f"{self.partition}={value}")

    def _labels_in(self, folder: Folder) -> set[str]:
        prefix = f"{self.partition}="
        return {
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        }


class MonthlyTable(PartitionedTable):
    """A table partitioned by the month (``YYYY-MM``) of column ``by``. Nulls go to the ``missing`` partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: str,
        partition: str = "month",
        missing: str = "undated",
    ):
        super().__init__(spark, path)
        self.by = by
        self.partition = partition
        self.spare = missing

    def label(self) -> Column:
        return F.coalesce(month_label(self.by), F.lit(self.spare))

    def read_newest_month(self) -> DataFrame:
        """Read the latest non-empty month."""
        months = sorted(self.labels() - {self.spare}, reverse=True)
        non_empty = (
            month
            for month in months
            if not self._part(self.folder, month).has(EMPTY_MARKER)
        )
        return self.read(list(islice(non_empty, 1)))


class BucketedTable(PartitionedTable):
    """A table hash-partitioned on ``key``, so looking up or updating a few keys touches only a few buckets.

    The bucket count is fixed on the first write: ``num_buckets`` if given, else the session's shuffle partition count.
    """

    partition = "bucket"
    spare = "keys"

    def __init__(
        self, spark: SparkSession, path: str, key: str, num_buckets: int | None = None
    ):
        super().__init__(spark, path)
        self.key = key
        self._proposed = num_buckets

    def label(self) -> Column:
        return self.bucket()

    def bucket(self) -> Column:
        """Return a row's bucket name: ``<spare>`` for bucket 0, and ``<spare>-<id>`` for the others."""
        bucket_id = F.pmod(F.xxhash64(self.key), F.lit(self._buckets))
        return F.concat_ws("-", F.lit(self.spare), F.nullif(bucket_id, F.lit(0)))

    def read_buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``keys_df`` hash to."""
        return self.read(
            [bucket for (bucket,) in keys_df.select(self.bucket()).distinct().collect()]
        )

    @cached_property
    def _buckets(self) -> int:
        self._claim()
        return self.staging.settle(
            "BUCKETS",
            1 if self.exists() else self._proposed or shuffle_partitions(self.spark),
        )
