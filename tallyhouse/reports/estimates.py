"""Approximate reports built on fixed-size sketches, for cases where an exact result is too costly to shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL
from tallyhouse.functions.times import month_label, month_index
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.facts import with_customer
from tallyhouse.plans.rollups import ITEM_KEY
from tallyhouse.plans.views import filter_dated, with_category
from tallyhouse.plans.warehouse import open_star
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.stored import StoredTable

# 2**14 HyperLogLog registers: 16 kB per month and a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def extend_buyer_sketches(table: StoredTable, orders: DataFrame) -> None:
    """Merge the buyers in ``orders`` into the stored monthly HyperLogLog sketches. The update is idempotent."""
    orders_by_month = (
        filter_dated(orders)
        .dropna(subset=CUSTOMER_UNIQUE_ID_COL)
        .groupBy(month_label(PURCHASED_AT_COL).alias("year_month"))
    )
    table.absorb(
        orders_by_month.agg(
            F.hll_sketch_agg(F.xxhash64(CUSTOMER_UNIQUE_ID_COL), SKETCH_BITS).alias(
                "sketch"
            )
        ),
        _merge_sketches,
    )


def _merge_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("year_month")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing three-month and cumulative distinct buyers using only the sketches."""
    month_window = Window.orderBy(month_index("year_month"))

    def estimate_distinct_since(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(month_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        "year_month",
        estimate_distinct_since(0).alias("month_customers"),
        estimate_distinct_since(-2).alias("trailing_customers"),
        estimate_distinct_since(Window.unboundedPreceding).alias("customers_to_date"),
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Update the monthly buyer sketches in ``sketch_dir`` from ``data_dir`` and return ``active_customers``."""
    star = open_star(spark, data_dir)
    sketch_table = StoredTable(spark, sketch_dir or scratch_path(spark, "sketches"))
    extend_buyer_sketches(
        sketch_table, with_customer(star["stg_orders"], star["stg_customers"])
    )
    return active_customers(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 item price per category. Results are observed prices, never interpolated."""
    star = open_star(spark, data_dir)
    items = with_category(
        star["stg_order_items"].dropna(subset="price").dropDuplicates(ITEM_KEY), star
    )
    percentiles = (50, 90, 99)
    price_quantiles = F.percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return items.groupBy("product_category").agg(
        F.count("*").alias("item_count"),
        *(
            price_quantiles[index].alias(f"p{percentile}_price")
            for index, percentile in enumerate(percentiles)
        ),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows, with their row counts.

    A fixed-size frequent-items sketch finds the candidates and a second scan counts only those, so the
    long tail of values is never shuffled.
    """
    values = df.select(F.col(column).alias("key_value")).dropna()
    candidates = values.freqItems(["key_value"], min_share / 2).first()[0]
    candidate_or_null = F.when(
        F.col("key_value").isin(candidates), F.col("key_value")
    ).alias("key_value")
    counts = values.groupBy(candidate_or_null).agg(F.count("*").alias("estimated_rows"))
    # The unpartitioned window is safe: there is one row per candidate plus one for all other values.
    shares = counts.withColumn(
        "share",
        F.col("estimated_rows") / F.sum("estimated_rows").over(Window.partitionBy()),
    )
    return shares.where(F.col("share") >= min_share).dropna().drop("share")


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the most frequent sellers and products in the raw order items."""
    items = open_star(spark, data_dir)["raw_order_items"]
    results_by_column = run_in_parallel(
        spark,
        lambda column: heavy_hitters(items, column, min_share),
        ["seller_id", "product_id"],
    )
    return union_all(
        df.select(F.lit(column).alias("column_name"), "*")
        for column, df in results_by_column.items()
    )
