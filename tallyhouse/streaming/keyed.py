"""Key lookups on bucketed tables that read only the buckets containing a batch's keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.bloom import might_match
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.sources.progress import Progress
from tallyhouse.sources.stored import BucketedTable

BATCHES_PER_COMPACTION = 32


def lookup_batch_keys(table: BucketedTable, batch_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in the batch. A Bloom filter drops nearly all other rows before the shuffle."""
    candidates = table.read_buckets_of(batch_df)
    return filter_by_keys(
        candidates.where(might_match(candidates, batch_df, [table.key])),
        batch_df,
        table.key,
    )


def cache_static_table(df: DataFrame, path: str, key: str) -> BucketedTable:
    """Persist static data as a bucketed lookup table, skipping the write if its source files are unchanged."""
    table = BucketedTable(df.sparkSession, path, key)
    progress = Progress(table, df)
    if not progress.is_known or progress.new or progress.rewritten:
        table.replace(df)
        progress.record()
    return table


@dataclass(frozen=True)
class KeyedLog:
    """An append-only log of rows from previous batches, bucketed by key and periodically compacted.

    ``reduce`` drops obsolete rows, including duplicates from replayed batches.
    """

    table: BucketedTable
    reduce: Callable[[DataFrame], DataFrame]

    def about(self, batch_df: DataFrame) -> DataFrame:
        """Return the reduced log rows for the keys in the batch."""
        self.table.recover()
        return (
            self.reduce(lookup_batch_keys(self.table, batch_df))
            if self.table.exists()
            else batch_df.limit(0)
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.table.replace(self.reduce(self.table.read()))
