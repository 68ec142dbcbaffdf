"""Streaming aggregates of orders, GMV and sales.

Joins run per micro-batch, with each static table first filtered to the batch's keys. A stream-static join would
shuffle the entire static table for every batch and could not split a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import rules
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.rules import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from tallyhouse.functions.times import hour_start, month_label
from tallyhouse.operators.joins import lookup_join, filter_by_keys
from tallyhouse.operators.picks import deduplicate
from tallyhouse.plans import staging
from tallyhouse.plans.facts import with_customer
from tallyhouse.plans.incremental import latest_updates
from tallyhouse.plans.monthly import monthly_totals
from tallyhouse.plans.rollups import ITEM_KEY
from tallyhouse.plans.star import Star
from tallyhouse.plans.views import filter_dated
from tallyhouse.sources.stored import BucketedTable, MonthlyTable, StoredTable
from tallyhouse.streaming.copies import deduplicate_stream
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.keyed import KeyedLog, cache_static_table, lookup_batch_keys
from tallyhouse.streaming.running_totals import RunningTotals

_INITIAL_BATCH_ID = -1

# Order columns that the monthly totals depend on.
_STATE_COLUMNS = (
    "order_status",
    PURCHASED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
)


class HourlyOrders(StreamJob):
    """Counts total and canceled orders per purchase hour and customer state, for monitoring sales events.

    Orders without a purchase timestamp are excluded.
    """

    def start(self, orders: DataFrame, star: Star) -> StreamingQuery:
        """Start or resume the job, looking up customers in ``star``."""
        totals = self._totals()

        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            enriched_df = with_customer(
                batch_df, filter_by_keys(star["stg_customers"], batch_df, "customer_id")
            )
            counts = enriched_df.groupBy(
                hour_start(PURCHASED_AT_COL).alias("hour_start"), "customer_state"
            ).agg(
                F.count("*").alias("order_count"),
                F.count_if(rules.is_canceled()).alias("canceled_orders"),
            )
            totals.add(counts, batch_id)

        stream = filter_dated(staging.orders(orders)).select(
            "order_id", "customer_id", "order_status", PURCHASED_AT_COL
        )
        return self._each_batch(deduplicate_stream(stream), update_counts, "update")

    def read(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> RunningTotals:
        return RunningTotals(
            StoredTable(self.spark, f"{self.folder}/totals"),
            ["hour_start", "customer_state"],
        )


class SellerSales(StreamJob):
    """Maintains units sold, sales value and the latest sale time per seller and purchase month."""

    def start(self, items: DataFrame, star: Star) -> StreamingQuery:
        """Start or resume the job, looking up orders in ``star``."""
        totals = self._totals()

        def add_sales(batch_df: DataFrame, batch_id: int) -> None:
            orders = filter_dated(
                filter_by_keys(star["stg_orders"], batch_df, "order_id")
            ).where(rules.is_sale())
            sold_items = lookup_join(
                batch_df, orders.dropDuplicates(["order_id"]), "order_id", "inner"
            )
            sales = sold_items.groupBy(
                "seller_id", month_label(PURCHASED_AT_COL).alias("year_month")
            ).agg(
                F.count("*").alias("item_count"),
                total("value").alias("sales_value"),
                F.max(PURCHASED_AT_COL).alias("last_sale_at"),
            )
            totals.add(sales, batch_id)

        stream = staging.order_items(items).select(
            *ITEM_KEY, "seller_id", rules.item_total_value().alias("value")
        )
        return self._each_batch(deduplicate_stream(stream), add_sales, "update")

    def read(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> RunningTotals:
        # This table grows with the number of sellers, so partition it to rewrite only the months a batch affects.
        table = MonthlyTable(self.spark, f"{self.folder}/totals", by="last_sale_at")
        return RunningTotals(
            table, ["seller_id", "year_month"], maxima=["last_sale_at"]
        )


class MonthlyGmv(StreamJob):
    """Incrementally maintains ``monthly_totals`` as orders arrive, are canceled or move to another month.

    Each update adds the order's new state to the totals and retracts its previous state. Exported orders and items
    are aggregated once, and each batch's states are logged, so a batch looks up and writes only its own orders.
    """

    def start(self, updates: DataFrame, star: Star) -> StreamingQuery:
        """Start or resume the job.

        ``star`` provides the initial orders and all items. Neither may change for the lifetime of the job.
        """
        totals = self._totals()
        exported = cache_static_table(
            _exported_orders(star), f"{self.folder}/exported", "order_id"
        )
        log = KeyedLog(
            BucketedTable(self.spark, f"{self.folder}/log", "order_id"), latest_updates
        )
        totals.table.recover()
        if not totals.table.exists():
            totals.add(monthly_totals(star.plan("fct_orders")), _INITIAL_BATCH_ID)

        def apply_updates(new_states: DataFrame, batch_id: int) -> None:
            exported_df = lookup_batch_keys(exported, new_states)
            # Exported rows have no update ID, so any update supersedes them.
            initial_states = exported_df.where("is_exported").select(
                "order_id", *_STATE_COLUMNS
            )
            old_states = latest_updates(
                log.about(new_states).unionByName(
                    initial_states, allowMissingColumns=True
                )
            )
            # Write the totals before the log: they skip a replayed batch, whose delta an updated log could not provide.
            totals.add(
                _net_change(
                    new_states,
                    old_states,
                    exported_df.select("order_id", "total_order_value"),
                ),
                batch_id,
            )
            log.add(new_states, batch_id)

        stream = staging.cast_columns(updates, "orders").select(
            "order_id", "update_id", *_STATE_COLUMNS
        )
        return self._each_batch(latest_updates(stream), apply_updates, "update")

    def read(self) -> DataFrame:
        return self._totals().read().where(F.col("order_count") > 0)

    def _totals(self) -> RunningTotals:
        return RunningTotals(
            StoredTable(self.spark, f"{self.folder}/totals"), ["year_month"]
        )


def _exported_orders(star: Star) -> DataFrame:
    """Return the exported state and total value of every order that has either."""
    states = deduplicate(
        star["stg_orders"].select("order_id", *_STATE_COLUMNS), ["order_id"]
    )
    order_values = star["int_order_items_agg"].select("order_id", "total_order_value")
    return states.withColumn("is_exported", F.lit(True)).join(
        order_values, "order_id", "full"
    )


def _net_change(
    new_states: DataFrame, old_states: DataFrame, order_values: DataFrame
) -> DataFrame:
    """Compute the delta to ``monthly_totals`` when ``new_states`` replace ``old_states``."""
    sign = F.col("sign")
    signed_states = new_states.withColumn("sign", F.lit(1)).unionByName(
        old_states.withColumn("sign", F.lit(-1))
    )
    orders = signed_states.join(order_values, "order_id", "left")
    return orders.groupBy(month_label(PURCHASED_AT_COL).alias("year_month")).agg(
        total(sign * rules.gmv("total_order_value")).alias("gmv"),
        F.sum(sign).alias("order_count"),
        coalesce_zero(F.sum(F.when(rules.is_canceled(), sign))).alias(
            "canceled_orders"
        ),
        coalesce_zero(F.sum(F.when(rules.is_late_delivery(), sign))).alias(
            "late_orders"
        ),
    )
