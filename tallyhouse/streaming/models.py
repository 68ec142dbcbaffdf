"""Incremental refresh of the warehouse models from streams.

Each job uses a streaming aggregation to track the top-ranked row per key, so a late or duplicate row never overwrites a
newer one, and each batch recomputes only the affected keys.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.rules import ADDRESS_COLS, CUSTOMER_UNIQUE_ID_COL
from tallyhouse.operators.history import HistoryTable, snapshot
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.merge import merge
from tallyhouse.plans import customers, staging
from tallyhouse.plans.facts import order_fact
from tallyhouse.plans.incremental import latest_updates
from tallyhouse.plans.star import Star
from tallyhouse.sources.stored import MonthlyTable
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.keyed import cache_static_table, lookup_batch_keys


class FactRefresh(StreamJob):
    """Upserts order updates into the order fact table. There is no lookback window, so old orders are updated too."""

    def start(
        self,
        updates: DataFrame,
        star: Star,
        fact: MonthlyTable,
        on_stored: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Start or resume the job, running an initial load from ``star`` if the fact table does not exist.

        Items, payments, reviews and customers from ``star`` are aggregated once into lookup tables for the batches.
        ``on_stored`` is called after each batch, for example to register the fact table in the catalog.
        """
        fact.recover()
        totals = cache_static_table(
            _order_rollups(star), f"{self.folder}/order_totals", "order_id"
        )
        buyers = (
            star["stg_customers"]
            .select("customer_id", CUSTOMER_UNIQUE_ID_COL, "customer_state")
            .distinct()
        )
        buyers = cache_static_table(buyers, f"{self.folder}/buyers", "customer_id")
        if not fact.exists():
            fact.replace(order_fact(star["stg_orders"], buyers.read(), totals.read()))

        def upsert_batch(orders: DataFrame, batch_id: int) -> None:
            fact_df = order_fact(
                staging.orders(orders),
                lookup_batch_keys(buyers, orders),
                lookup_batch_keys(totals, orders),
            )
            merge(fact, fact_df, ["order_id"])
            on_stored()

        return self._each_batch(latest_updates(updates), upsert_batch, "update")


def _order_rollups(star: Star) -> DataFrame:
    """Return the item, payment and review columns of the order fact, for every order that has any of them."""
    return (
        star["int_order_items_agg"]
        .drop("distinct_product_count", "distinct_seller_count")
        .join(star["int_order_payments_agg"], "order_id", "full")
        .join(
            star["int_order_reviews_dedup"].select("order_id", "review_score"),
            "order_id",
            "full",
        )
    )


def _now(batch_id: int) -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class CustomerHistory(StreamJob):
    """Snapshots the address history after each batch of customer rows."""

    def start(
        self,
        rows: DataFrame,
        history: HistoryTable,
        earlier: DataFrame | None = None,
        on_stored: Callable[[], None] = lambda: None,
        clock: Callable[[int], datetime] = _now,
    ) -> StreamingQuery:
        """Start or resume the job.

        To continue a history built by batch runs, pass their customer rows as ``earlier``, since one of them may
        still be a customer's representative record. ``clock`` maps a batch ID to its snapshot time and defaults to
        the current UTC time. ``on_stored`` is called after each batch.
        """

        def take_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            if earlier is not None:
                batch_df = customers.representatives(
                    batch_df.unionByName(
                        filter_by_keys(earlier, batch_df, CUSTOMER_UNIQUE_ID_COL)
                    )
                )
            snapshot(history, batch_df, ADDRESS_COLS, clock(batch_id))
            on_stored()

        return self._each_batch(
            customers.representatives(rows), take_snapshot, "update"
        )
