"""Groups of orders linked by shared reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import component_roots
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize

_SALT_BUCKETS = 4096


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders into connected components, linked directly or transitively by shared reviews.

    Each review links its orders only to its lowest order ID, so the edge count is linear in the rows rather than
    quadratic. The review is also attributed to that order when counting the group's reviews.
    """
    reviews = open_star(spark, data_dir)["stg_order_reviews"].select(
        "review_id", "order_id"
    )
    review_orders = reviews.dropna(subset="order_id").distinct()
    first_orders = review_orders.groupBy("review_id").agg(
        F.min("order_id").alias("first_order")
    )
    edges = materialize(
        lookup_join(review_orders, first_orders, "review_id").select(
            "order_id", "first_order"
        )
    )

    roots = component_roots(edges).toDF("order_id", "root")
    orders = edges.groupBy("order_id").agg(
        F.count_if(F.col("order_id") == F.col("first_order")).alias("reviews")
    )
    orders_with_group = orders.join(roots, "order_id", "left").withColumn(
        "group_id", F.coalesce("root", "order_id")
    )
    return _with_group_sizes(orders_with_group)


def _with_group_sizes(orders: DataFrame) -> DataFrame:
    """Add each group's order and review counts. The join is salted because one group may contain nearly all orders."""
    salted = orders.withColumn(
        "salt", F.pmod(F.xxhash64("order_id"), F.lit(_SALT_BUCKETS))
    )
    # Each window partition has at most one row per salt bucket.
    group_window = Window.partitionBy("group_id")
    group_sizes = salted.groupBy("group_id", "salt").agg(
        F.sum(F.count("*")).over(group_window).alias("group_orders"),
        F.sum(F.sum("reviews")).over(group_window).alias("group_reviews"),
    )
    return salted.join(group_sizes, ["group_id", "salt"]).select(
        "order_id", "group_id", "group_orders", "group_reviews"
    )
