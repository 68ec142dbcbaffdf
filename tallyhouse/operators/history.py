"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_label, time_literal
from tallyhouse.operators.bloom import might_match
from tallyhouse.operators.joins import lookup_join, null_safe_equal
from tallyhouse.operators.merge import replace_rows
from tallyhouse.operators.picks import least_per_key
from tallyhouse.sources.scratch import materialize_with_values, scratch_scope
from tallyhouse.sources.stored import BucketedTable

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
OPEN = "open"


class HistoryTable(BucketedTable):
    """A history table that partitions open versions by key bucket and closed versions by the month they closed."""

    partition = "closed_month"
    spare = OPEN

    def label(self) -> Column:
        return F.coalesce(month_label(VALID_TO), self.bucket())

    def read_open(self) -> DataFrame:
        return self.read([label for label in self.labels() if label.startswith(OPEN)])


def current_versions(history: DataFrame) -> DataFrame:
    """Return the open version of each key."""
    return history.where(F.col(VALID_TO).isNull())


def first_versions(df: DataFrame, as_of: datetime) -> DataFrame:
    """Build an initial history in which each row is an open version starting at ``as_of``."""
    return df.withColumns(
        {VALID_FROM: time_literal(as_of), VALID_TO: F.lit(None).cast("timestamp_ntz")}
    )


def snapshot(
    table: HistoryTable, df: DataFrame, tracked_cols: Sequence[str], as_of: datetime
) -> None:
    """Merge a snapshot, which must have one row per key, into a history table, creating the table if needed.

    A new key opens a version. A change in a tracked column closes the open version and opens the next. Changes in
    other columns are ignored, and a key missing from the snapshot stays open. A version opened exactly at ``as_of``
    is updated in place, so a retry never leaves two versions with the same ``valid_from``.

    Only the buckets of the snapshot's keys are compared, and only those in which a key changed are rewritten.
    """
    table.recover()
    key = table.key
    versions = _enforce_unique_key(first_versions(df, as_of), key)
    if not table.exists():
        table.replace(versions.select("new.*"))
        return
    latest_valid_from = latest_version_time(table)
    if latest_valid_from is not None and as_of < latest_valid_from:
        raise ValueError(
            f"a snapshot as of {as_of} cannot follow a version from {latest_valid_from}"
        )
    with scratch_scope():
        incoming, buckets = materialize_with_values(versions, table.bucket())
        existing = table.read(buckets)
        existing = existing.where(might_match(existing, incoming, [key])).join(
            incoming, key, "left_semi"
        )
        changes, partitions = materialize_with_values(
            _changed_versions(existing, incoming, key, tracked_cols), table.label()
        )
        if partitions:
            replace_rows(table, changes, [key, VALID_FROM], partitions)


def latest_version_time(table: HistoryTable) -> datetime | None:
    """Return the latest ``valid_from``, or None if the history is empty or does not exist."""
    return (
        table.read_open().agg(F.max(VALID_FROM)).first()[0] if table.exists() else None
    )


def _changed_versions(
    existing: DataFrame, incoming: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the versions that a snapshot opens, updates or closes."""
    old, new = F.col("old"), F.col("new")
    open_versions = existing.select(
        key, F.struct(*incoming.schema["new"].dataType.names).alias("old")
    )
    changes = incoming.join(open_versions, key, "left").where(
        old.isNull() | ~null_safe_equal(tracked_cols, "old", "new")
    )
    closed_and_new = F.array(old.withField(VALID_TO, new[VALID_FROM]), new)
    return changes.select(
        F.inline(
            F.when(old[VALID_FROM] < new[VALID_FROM], closed_and_new).otherwise(
                F.array(new)
            )
        )
    )


def _enforce_unique_key(versions: DataFrame, key: str) -> DataFrame:
    """Return each key with its row as the struct ``new``. A null or duplicate key fails the job."""
    is_valid = F.col(key).isNotNull() & (F.count("*") == 1)
    error = F.raise_error(F.lit(f"the snapshot has a null or repeated {key}"))
    row = F.first(F.struct(*versions.columns))
    return versions.groupBy(key).agg(
        F.when(is_valid, row).otherwise(error).alias("new")
    )


def rebuild_history(
    records: DataFrame, key: str, tracked_cols: Sequence[str], prefer: str
) -> DataFrame:
    """Backfill, in one pass, the history that a series of snapshots would have produced.

    Each row of ``records`` is visible to snapshots from its ``valid_from`` onward, and each snapshot represents
    a key by its visible row with the smallest ``prefer``. Records are first deduplicated per key and snapshot,
    so no window partition holds more rows than there are snapshots.
    """
    attributes = [name for name in records.columns if name not in (key, VALID_FROM)]
    row = F.struct(prefer, *(name for name in attributes if name != prefer))
    window = Window.partitionBy(key).orderBy(VALID_FROM)
    snapshot_rows = (
        least_per_key(records, [key, VALID_FROM], [prefer])
        .select(key, VALID_FROM, F.min(row).over(window).alias("best"))
        .select(key, *(f"best.{name}" for name in attributes), VALID_FROM)
    )
    tracked_values = F.struct(*tracked_cols)
    changes = snapshot_rows.withColumn(
        "_same", tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
    ).where(~F.col("_same"))
    return changes.drop("_same").withColumn(VALID_TO, F.lead(VALID_FROM).over(window))


def join_as_of(
    events: DataFrame, history: DataFrame, key: str, as_of: Column
) -> DataFrame:
    """Point-in-time join: add the struct ``version``, the key's history row valid at ``as_of``, or null.

    Joining on the key would pair every event with every version. Instead, versions are forward-filled onto the
    distinct lookup times. Align ``as_of`` with snapshot times, so that the snapshot count bounds the window size.
    """
    events = events.withColumn("_at", as_of)
    lookups = (
        events.select(key, "_at").dropna().distinct().withColumn("_asked", F.lit(True))
    )
    versions = history.select(
        key,
        F.col(VALID_FROM).alias("_at"),
        F.lit(False).alias("_asked"),
        F.struct(*history.columns).alias("version"),
    )
    window = Window.partitionBy(key).orderBy("_at", "_asked")
    resolved_lookups = (
        versions.unionByName(lookups, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(window))
        .where(
            F.col("_asked")
            & ~(F.col(f"version.{VALID_TO}") <= F.col("_at")).eqNullSafe(True)
        )
    )
    return lookup_join(events, resolved_lookups.drop("_asked"), [key, "_at"]).drop(
        "_at"
    )
