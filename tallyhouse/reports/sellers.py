"""Reports on sellers. Items can be heavily skewed by seller, so no step sorts all of a seller's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.money import (
    AMOUNT,
    coalesce_zero,
    rounded_ratio,
    safe_divide,
    total,
)
from tallyhouse.functions.rules import SHIPPED_AT_COL, PURCHASED_AT_COL
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import (
    GroupSum,
    RowNumber,
    RunningSum,
    with_window_measures,
)
from tallyhouse.plans.facts import with_order
from tallyhouse.plans.rollups import ITEM_KEY
from tallyhouse.plans.views import filter_dated, sold_items, with_seller_state
from tallyhouse.plans.warehouse import open_star

# ABC thresholds: a seller qualifies if higher-ranked sellers account for less than this percentage of total sales.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def late_rate_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late delivery rate by seller state.

    An order counts once for each state it ships from. As in the monthly mart, the denominator is all orders,
    not just delivered ones.
    """
    star = open_star(spark, data_dir)
    seller_states = with_seller_state(star["stg_order_items"], star).select(
        "order_id", "seller_state"
    )
    orders = lookup_join(
        seller_states,
        star["fct_orders"].select("order_id", "is_late_delivery"),
        "order_id",
        "inner",
    ).distinct()
    counts = orders.groupBy("seller_state").agg(
        F.count("*").alias("order_count"),
        F.count("is_late_delivery").alias("delivered_orders"),
        F.count_if("is_late_delivery").alias("late_orders"),
    )
    return counts.withColumn("late_rate", rounded_ratio("late_orders", "order_count"))


def seller_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers with positive sales and assign ABC classes by cumulative sales share.

    Class A covers the first 80% of sales and class B the next 15%, showing how concentrated marketplace sales
    are among sellers.
    """
    items = sold_items(open_star(spark, data_dir)).dropna(subset="seller_id")
    seller_sales = (
        items.groupBy("seller_id")
        .agg(total("item_total_value").alias("sales_value"))
        .where("sales_value > 0")
    )
    ranked = with_window_measures(
        seller_sales,
        [],
        [-F.col("sales_value"), "seller_id"],
        sales_rank=RowNumber(),
        through=RunningSum("sales_value"),
        market=GroupSum("sales_value"),
    )
    preceding_sales = (F.col("through") - F.col("sales_value")).cast(AMOUNT)
    total_sales = F.col("market").cast(AMOUNT)
    abc_class = (
        F.when(preceding_sales * 100 < total_sales * CLASS_A_PERCENT, "A")
        .when(preceding_sales * 100 < total_sales * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        *seller_sales.columns,
        "sales_rank",
        safe_divide("through", total_sales).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def seller_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ledger line per unit sold, numbered chronologically per seller, with a running total.

    A unit with a null price or freight gets a line but does not contribute to the total.
    """
    items = filter_dated(sold_items(open_star(spark, data_dir))).dropna(
        subset="seller_id"
    )
    ledger = with_window_measures(
        items.select(*ITEM_KEY, "seller_id", PURCHASED_AT_COL, "item_total_value"),
        ["seller_id"],
        [PURCHASED_AT_COL, *ITEM_KEY],
        line_no=RowNumber(),
        running_value=RunningSum("item_total_value"),
    )
    running_value = F.col("running_value").cast(AMOUNT)
    return ledger.select(
        *ITEM_KEY,
        "seller_id",
        PURCHASED_AT_COL,
        "line_no",
        "item_total_value",
        running_value,
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, cancellation, late dispatch, late delivery and review metrics per seller.

    Sellers with no orders are included. An order counts once per seller. Its dispatch is late if the carrier
    received it after the shipping limit of any of that seller's items.
    """
    star = open_star(spark, data_dir)
    orders = (
        star["stg_orders"]
        .dropDuplicates(["order_id"])
        .join(star["int_order_reviews_dedup"], "order_id", "left")
    )
    shipments = (
        with_order(star["stg_order_items"], orders)
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("items"),
            F.sum(rules.item_total_value()).alias("value"),
            F.bool_or(rules.is_canceled()).alias("canceled"),
            F.bool_or(F.col(SHIPPED_AT_COL) > F.col("shipping_limit_date")).alias(
                "late_dispatch"
            ),
            F.bool_or(rules.is_late_delivery()).alias("late"),
            F.max(rules.valid_score()).alias("score"),
        )
    )
    agg_exprs = {
        "item_count": F.sum("items"),
        "item_value": total("value"),
        "order_count": F.count("*"),
        "canceled_orders": F.count_if("canceled"),
        "late_dispatch_orders": F.count_if("late_dispatch"),
        "late_orders": F.count_if("late"),
        "reviewed_orders": F.count("score"),
    }
    seller_metrics = shipments.groupBy("seller_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items()),
        F.avg("score").alias("avg_review_score"),
    )
    all_sellers = star["dim_sellers"].join(seller_metrics, "seller_id", "left")
    return all_sellers.select(
        "seller_id",
        *(coalesce_zero(name).alias(name) for name in agg_exprs),
        "avg_review_score",
    )
