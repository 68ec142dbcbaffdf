"""Detect well-formed but implausible rows that would distort delivery or sales metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    SHIPPED_AT_COL,
    PURCHASED_AT_COL,
)
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators import quantiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.rollups import ITEM_KEY
from tallyhouse.plans.warehouse import open_star

# Maps each fault to its timestamp columns in the expected (earlier, later) order.
TIMES_OUT_OF_ORDER = {
    "approved_before_purchase": (PURCHASED_AT_COL, APPROVED_AT_COL),
    "carrier_before_approval": (APPROVED_AT_COL, SHIPPED_AT_COL),
    "delivered_before_carrier": (SHIPPED_AT_COL, DELIVERED_AT_COL),
    "delivered_before_purchase": (PURCHASED_AT_COL, DELIVERED_AT_COL),
}


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and fault where timestamps are out of order or inconsistent with the status.

    ``gap_seconds`` is how far two timestamps are out of order; it is null for status faults.
    """
    has_delivery_time = F.col(DELIVERED_AT_COL).isNotNull()
    is_delivered = F.col("order_status").eqNullSafe("delivered")
    gaps = {
        fault: seconds_between(later, earlier)
        for fault, (earlier, later) in TIMES_OUT_OF_ORDER.items()
    }
    fault_conditions = {
        **{fault: gap > 0 for fault, gap in gaps.items()},
        "delivered_without_time": is_delivered & ~has_delivery_time,
        "time_without_delivered": has_delivery_time & ~is_delivered,
    }
    null_gap = F.lit(None).cast("bigint")
    fault_structs = (
        F.struct(
            F.lit(fault).alias("fault"),
            gaps.get(fault, null_gap).alias("gap_seconds"),
            condition.alias("found"),
        )
        for fault, condition in fault_conditions.items()
    )
    check_results = open_star(spark, data_dir)["stg_orders"].select(
        "order_id", F.inline(F.array(*fault_structs))
    )
    # Deduplicate after filtering so that only the few failing rows are shuffled.
    return check_results.where("found").drop("found").distinct()


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5, min_items: int = 5
) -> DataFrame:
    """Return items priced above ``median * factor`` or below ``median / factor``, using each product's lower median.

    Products with fewer than ``min_items`` priced items or without a positive median are skipped.
    """
    items = open_star(spark, data_dir)["stg_order_items"].dropna(
        subset=["product_id", "price"]
    )
    price = F.col("price")
    median = F.col("median_price")
    product_medians = (
        quantiles.distribution(items.dropDuplicates(ITEM_KEY), ["product_id"], "price")
        .agg(
            quantiles.percentile(50).alias("median_price"),
            quantiles.size().alias("product_items"),
        )
        .where((F.col("product_items") >= min_items) & (median > 0))
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    outliers = (
        lookup_join(items, product_medians, "product_id", "inner")
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )
    return outliers.select(
        *ITEM_KEY, "product_id", price, median, "product_items", "direction"
    ).distinct()
