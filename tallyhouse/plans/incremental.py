"""Incremental refresh of stored fact tables, recomputing only the purchases within a lookback window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import LOOKBACK_DAYS, PURCHASED_AT_COL
from tallyhouse.functions.times import as_date, seconds_between, time_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import merge
from tallyhouse.operators.picks import greatest_per_key
from tallyhouse.plans import staging
from tallyhouse.plans.models import FACT_KEYS
from tallyhouse.plans.star import Star
from tallyhouse.sources.schemas import INGESTION_DATE
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.stored import MonthlyTable

EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class RefreshWindow:
    """The purchases to recompute: those at or after ``cutoff``, plus the inclusive ``backfill`` date range."""

    cutoff: datetime
    backfill: tuple[date, date] | None = None

    def orders(self) -> Column:
        """Return a predicate for the staged orders in the window."""
        is_recent = F.col(PURCHASED_AT_COL) >= time_literal(self.cutoff)
        return (
            is_recent | as_date(PURCHASED_AT_COL).between(*map(str, self.backfill))
            if self.backfill
            else is_recent
        )

    def raw_orders(self) -> Column:
        """Return a predicate for raw orders on the window's dates, comparing strings to allow predicate pushdown."""
        raw_timestamp = F.col(PURCHASED_AT_COL)
        is_recent = F.col(PURCHASED_AT_COL) >= str(self.cutoff.date())
        return (
            is_recent
            | raw_timestamp.between(str(self.backfill[0]), f"{self.backfill[1]} 24")
            if self.backfill
            else is_recent
        )

    def days(self) -> Column:
        """Return a predicate for the raw partitions containing the window's orders and their related rows."""
        return self._labels(INGESTION_DATE, len("YYYY-MM-DD"))

    def months(self, partition_column: str) -> Column:
        """Return a predicate for the fact table partitions containing the window's orders."""
        return self._labels(partition_column, len("YYYY-MM"))

    def _labels(self, column: str, width: int) -> Column:
        is_recent = F.col(column) >= str(self.cutoff)[:width]
        return (
            is_recent
            | F.col(column).between(*(str(day)[:width] for day in self.backfill))
            if self.backfill
            else is_recent
        )


def lookback_start(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return an aggregate expression for the latest purchase time (or the epoch, if none) minus the lookback."""
    return F.coalesce(F.max(PURCHASED_AT_COL), time_literal(EPOCH)) - F.lit(
        timedelta(days=lookback_days)
    )


def lookback_cutoff(fact: MonthlyTable, lookback_days: int = LOOKBACK_DAYS) -> datetime:
    """Compute ``lookback_start`` for a stored fact table, reading only its latest monthly partition."""
    fact.recover()
    return fact.read_newest_month().agg(lookback_start(lookback_days)).first()[0]


def refresh_fact(
    table: MonthlyTable,
    name: str,
    star: Star,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    backfill: tuple[date, date] | None = None,
) -> None:
    """Fully load the fact table on the first run; afterwards, upsert the orders in the lookback window.

    The lookback is measured from the table's own latest purchase. Older orders are ignored, even if they have
    changed, unless they fall in the inclusive ``backfill`` date range. Raw rows are partitioned by their order's
    purchase date, so all other raw partitions are pruned.
    """
    if not table.exists():
        table.replace(star.plan(name))
        return
    with scratch_scope():
        window = RefreshWindow(lookback_cutoff(table, lookback_days), backfill)
        merge(table, _filter_to_window(window, star).plan(name), FACT_KEYS[name])


def preview_refresh(
    fact: DataFrame, name: str, star: Star, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the rows the fact table would contain after ``refresh_fact``, without modifying it."""
    window = RefreshWindow(fact.agg(lookback_start(lookback_days)).first()[0])
    delta = materialize(_filter_to_window(window, star).plan(name))
    return fact.join(delta, FACT_KEYS[name], "left_anti").unionByName(delta)


def _filter_to_window(window: RefreshWindow, star: Star) -> Star:
    star = star.of_days(window.days())
    orders = staging.orders(star["raw_orders"].where(window.raw_orders())).where(
        window.orders()
    )
    return star.of_orders(materialize(orders))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest record for each order in the update feed."""
    return greatest_per_key(updates, ["order_id"], ["update_id"])


def with_updates(star: Star, as_of: date = date.max) -> Star:
    """Return a star schema with the updates ingested on or before ``as_of`` applied to its raw orders."""
    orders = star["raw_orders"].drop(INGESTION_DATE)
    updates = star["raw_order_updates"].where(
        F.col(INGESTION_DATE) <= as_of.isoformat()
    )
    latest = latest_updates(updates).select(*orders.columns)
    return star.reading(
        raw_orders=lambda: lookup_join(
            orders, latest, "order_id", "left_anti"
        ).unionByName(latest)
    )


def missed_by_lookback(
    fact: DataFrame, updates: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find new orders (``missing``) and status changes (``stale``) in typed updates that a refresh would skip."""
    cutoff = fact.agg(lookback_start(lookback_days)).scalar()
    skipped_updates = (
        latest_updates(
            updates.select(
                "order_id",
                "update_id",
                "order_status",
                PURCHASED_AT_COL,
                INGESTION_DATE,
            )
        )
        .withColumn("seconds_before_cutoff", seconds_between(PURCHASED_AT_COL, cutoff))
        .where(F.col(PURCHASED_AT_COL).isNull() | (F.col("seconds_before_cutoff") > 0))
    )
    stored = fact.select(
        "order_id",
        F.col("order_status").alias("stored_status"),
        F.lit(True).alias("is_stored"),
    )
    effect = F.when(F.col("is_stored").isNull(), "missing").when(
        ~F.col("stored_status").eqNullSafe(F.col("order_status")), "stale"
    )
    return (
        skipped_updates.join(stored, "order_id", "left")
        .select(
            "order_id",
            effect.alias("effect"),
            "stored_status",
            F.col("order_status").alias("current_status"),
            PURCHASED_AT_COL,
            INGESTION_DATE,
            "seconds_before_cutoff",
        )
        .where(F.col("effect").isNotNull())
    )
