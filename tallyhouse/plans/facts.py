"""Order and item fact tables. Export pages overlap, so order, item and customer rows are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import rules
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.rules import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    CUSTOMER_UNIQUE_ID_COL,
    PURCHASED_AT_COL,
)
from tallyhouse.functions.times import whole_days_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picks import deduplicate
from tallyhouse.plans.rollups import ITEM_KEY


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join orders to deduplicated customers on ``customer_id``."""
    return lookup_join(orders, customers.dropDuplicates(["customer_id"]), "customer_id")


def with_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join items to their orders and deduplicate the items. ``orders`` must be unique on ``order_id``.

    Deduplication runs after the join, which has already co-located duplicates, so the largest table is shuffled
    only once. If a skewed join key is split across tasks, each task deduplicates locally before a second shuffle.
    """
    return lookup_join(items, orders, "order_id", "inner").dropDuplicates(ITEM_KEY)


def order_fact(
    orders: DataFrame, customers: DataFrame, *rollups: DataFrame
) -> DataFrame:
    """Build the order fact: one row per order with its customer, value, payments, review and delivery outcome.

    ``rollups`` are the per-order item, payment and review aggregates, either separate or pre-joined. Their joins
    share one partitioning, and Spark eliminates any join whose columns are not used downstream.
    """
    enriched_orders = orders.dropDuplicates(["order_id"])
    for rollup in rollups:
        enriched_orders = enriched_orders.join(rollup, "order_id", "left")
    return with_customer(enriched_orders, customers).select(
        "order_id",
        CUSTOMER_UNIQUE_ID_COL,
        "customer_state",
        "order_status",
        PURCHASED_AT_COL,
        APPROVED_AT_COL,
        DELIVERED_AT_COL,
        ESTIMATED_DELIVERY_COL,
        rules.gmv("total_order_value").alias("gmv"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("item_count", "total_item_price", "total_freight_value")
        ),
        "total_payment_value",
        "max_installments",
        "primary_payment_type",
        "review_score",
        rules.is_late_delivery().alias("is_late_delivery"),
        whole_days_between(PURCHASED_AT_COL, DELIVERED_AT_COL).alias("delivery_days"),
    )


def item_fact(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per unit with a matching order. Canceled orders keep their values, so totals differ from GMV."""
    unique_orders = deduplicate(
        orders.select("order_id", "customer_id", "order_status", PURCHASED_AT_COL),
        ["order_id"],
    )
    return deduplicate(
        lookup_join(items, unique_orders, "order_id", "inner"), ITEM_KEY
    ).select(
        *ITEM_KEY,
        "product_id",
        "seller_id",
        "customer_id",
        "order_status",
        PURCHASED_AT_COL,
        "price",
        "freight_value",
        rules.item_total_value().alias("item_total_value"),
    )
