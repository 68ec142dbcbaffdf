"""Reports on products and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, total
from tallyhouse.functions.rules import PURCHASED_AT_COL, is_sale
from tallyhouse.functions.times import month_label, month_index
from tallyhouse.operators import baskets
from tallyhouse.operators.joins import lookup_join, filter_by_keys
from tallyhouse.operators.windows import (
    GroupSize,
    Lead,
    Lag,
    RowNumber,
    with_window_measures,
)
from tallyhouse.plans.rollups import ITEM_KEY
from tallyhouse.plans.views import filter_dated, sold_items, with_category
from tallyhouse.plans.warehouse import open_star


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category, with share, rank and growth over the previous calendar month.

    Sales are price plus freight for sold items with a purchase date. Unknown products fall under the null category.
    """
    star = open_star(spark, data_dir)
    sales = (
        with_category(filter_dated(sold_items(star)), star)
        .groupBy(month_label(PURCHASED_AT_COL).alias("year_month"), "product_category")
        .agg(
            F.count("*").alias("item_count"),
            total("item_total_value").alias("sales_value"),
        )
    )
    sales_value = F.col("sales_value")
    month_window = Window.partitionBy("year_month")
    prev_month_window = (
        Window.partitionBy("product_category")
        .orderBy(month_index("year_month"))
        .rangeBetween(-1, -1)
    )
    prev_month_sales = F.max(sales_value).over(prev_month_window)
    return sales.withColumns(
        {
            "month_share": safe_divide(
                sales_value, F.sum(sales_value).over(month_window)
            ),
            "month_rank": F.rank().over(month_window.orderBy(sales_value.desc())),
            "growth": safe_divide(sales_value - prev_month_sales, prev_month_sales),
        }
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products in each category by sales value, breaking ties by product ID.

    Each task applies the ``top`` limit before the final ranking, so a large category is never sorted in one task.
    """
    star = open_star(spark, data_dir)
    product_sales = (
        sold_items(star)
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("item_total_value").alias("sales_value"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("product_category").orderBy(
            F.desc("sales_value"), "product_id"
        )
    )
    ranked = with_category(product_sales, star).select(
        "product_category", rank.alias("sales_rank"), *product_sales.columns
    )
    return ranked.where(F.col("sales_rank") <= top)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each product and seller from consecutive sales.

    Each price change starts a period that is valid until the next change. Returning to an earlier price also
    starts a new period.
    """
    partition_cols = ["product_id", "seller_id"]
    order_cols = [PURCHASED_AT_COL, *ITEM_KEY]
    items = (
        open_star(spark, data_dir)["fct_order_items"]
        .select(*partition_cols, *order_cols, "price")
        .dropna()
    )
    sales = with_window_measures(
        items,
        partition_cols,
        order_cols,
        sale_no=RowNumber(),
        sales=GroupSize(),
        earlier=Lag("price"),
    )
    price_changes = sales.where(~F.col("earlier.price").eqNullSafe(F.col("price")))
    price_changes = price_changes.select(
        *partition_cols,
        "price",
        "sale_no",
        "sales",
        F.col(PURCHASED_AT_COL).alias("valid_from"),
    )
    periods = with_window_measures(
        price_changes,
        partition_cols,
        ["sale_no"],
        period_no=RowNumber(),
        later=Lead("sale_no", "valid_from"),
    )
    return periods.select(
        *partition_cols,
        "period_no",
        "price",
        (F.coalesce("later.sale_no", F.col("sales") + 1) - F.col("sale_no")).alias(
            "item_count"
        ),
        "valid_from",
        F.col("later.valid_from").alias("valid_to"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs sold together in at least two orders, with confidence and lift.

    ``confidence`` is the share of ``product_a``'s orders that also contain ``product_b``, and ``lift`` is its ratio
    to the share expected under independence. Quantities are ignored, and there is no cap on basket size.
    """
    star = open_star(spark, data_dir)
    items = filter_by_keys(
        star["stg_order_items"], star["stg_orders"].where(is_sale()), "order_id"
    )
    memberships = baskets.basket_memberships(items, "order_id", "product_id")
    total_orders = memberships.agg(F.count_distinct("basket")).scalar()
    order_counts = memberships.groupBy("item").count()
    pairs = baskets.count_cooccurrences(memberships).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    confidence = safe_divide("pair_orders", "orders_a")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        (confidence * safe_divide(total_orders, "orders_b")).alias("lift"),
    )


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph using weighted PageRank.

    Edges connect products that share an order and are weighted by the number of shared orders. Isolated products
    are excluded, and the remaining scores sum to 1.
    """
    encoded_items, id_mapping = baskets.encode_ids(
        open_star(spark, data_dir)["stg_order_items"], "order_id", "product_id"
    )
    memberships = baskets.basket_memberships(encoded_items, "basket", "item")
    ranked = (
        baskets.neighbour_counts(memberships)
        .join(baskets.pagerank(memberships), "item")
        .join(id_mapping, "item")
    )
    return ranked.select("name", "neighbours", "score").toDF(
        "product_id", "neighbour_count", "affinity_score"
    )
