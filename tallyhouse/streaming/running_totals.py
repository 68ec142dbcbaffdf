"""Persistent running totals, updated exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_equal
from tallyhouse.sources.stored import StoredTable

_BATCH = "last_batch_id"


@dataclass(frozen=True)
class RunningTotals:
    """Running aggregates grouped by ``keys``. Columns in ``maxima`` keep their maximum and all others are summed.

    Each row records the last batch ID applied to it, so replaying a batch does not double count.
    """

    table: StoredTable
    keys: Sequence[str]
    maxima: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self.table.read().drop(_BATCH)

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Add one batch's totals, which must have one row per group. Batch IDs must not decrease."""
        self.table.absorb(
            totals.withColumn(_BATCH, F.lit(batch_id).cast("bigint")), self._added
        )

    def _added(self, existing_df: DataFrame, totals: DataFrame) -> DataFrame:
        already_applied = F.col(f"old.{_BATCH}") >= F.col(f"new.{_BATCH}")

        def merge_column(name: str) -> Column:
            old = F.col(f"old.{name}")
            new = F.col(f"new.{name}")
            if name in (*self.keys, *self.maxima, _BATCH):
                return F.greatest(old, new)
            return F.when(already_applied, old).otherwise(
                F.coalesce(old + new, old, new)
            )

        joined_df = existing_df.alias("old").join(
            totals.alias("new"), null_safe_equal(self.keys, "old", "new"), "full"
        )
        return joined_df.select(
            *(
                merge_column(field.name).cast(field.dataType).alias(field.name)
                for field in totals.schema
            )
        )
