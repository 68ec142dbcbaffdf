"""Items, payments and reviews rolled up to one row per order, to avoid fan-out when joining them to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.picks import greatest_per_key

ITEM_KEY = ["order_id", "order_item_id"]


def items_per_order(items: DataFrame) -> DataFrame:
    """Deduplicate items and aggregate their counts and amounts per order.

    The order value is ``sum(price) + sum(freight_value)``, so an item with null freight still contributes its price.
    Distinct products and sellers are counted separately to keep their long IDs out of the deduplication shuffle.
    """
    price = F.sum("price")
    freight = F.sum("freight_value")
    sums = {
        "total_item_price": price,
        "total_freight_value": freight,
        "total_order_value": price + freight,
    }
    unique_items = items.withColumns(
        {name: to_cents(name) for name in ("price", "freight_value")}
    ).dropDuplicates(ITEM_KEY)
    totals = unique_items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        *(from_cents(cents).alias(name) for name, cents in sums.items()),
    )
    distinct_counts = items.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("distinct_product_count"),
        F.count_distinct("seller_id").alias("distinct_seller_count"),
    )
    return totals.join(distinct_counts, "order_id", "left").select(
        "order_id",
        "item_count",
        "distinct_product_count",
        "distinct_seller_count",
        *sums,
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order. The primary payment type is that of the largest single payment."""
    largest_payment = F.max(
        F.when(
            F.col("payment_value").isNotNull(),
            F.struct("payment_value", "payment_type"),
        )
    )
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.count("*").alias("payment_count"),
        largest_payment["payment_type"].alias("primary_payment_type"),
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Return the latest review per order, breaking ties deterministically by answer time, ID and score."""
    sort_columns = [
        "review_creation_date",
        "review_answer_timestamp",
        "review_id",
        "review_score",
    ]
    latest = greatest_per_key(
        reviews.select("order_id", *sort_columns), ["order_id"], sort_columns
    )
    return latest.select(
        "order_id", "review_id", "review_score", "review_creation_date"
    )
