"""Referentially consistent samples of the source tables, for development and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.joins import lookup_join, filter_by_keys
from tallyhouse.plans.warehouse import open_star
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schemas import DAILY_TABLES, RELATED_KEYS
from tallyhouse.sources.scratch import scratch_path

_NUM_HASH_BUCKETS = 1_000_000
_COUNT_COLUMNS = {
    "order_items": "item_rows",
    "order_payments": "payment_rows",
    "order_reviews": "review_rows",
    "customers": "customer_rows",
}


def is_sampled(fraction: float) -> Column:
    """Build a sampling predicate that hashes only the order ID, so membership is stable as the tables grow."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, got {fraction}")
    return (
        F.pmod(F.xxhash64("order_id"), F.lit(_NUM_HASH_BUCKETS))
        < fraction * _NUM_HASH_BUCKETS
    )


def sample_orders(
    tables: Mapping[str, DataFrame], fraction: float
) -> dict[str, DataFrame]:
    """Filter the raw tables to the sampled orders and all their related rows."""
    orders_df = tables["orders"].where(is_sampled(fraction))

    def filter_related_rows(df: DataFrame, join_key: str) -> DataFrame:
        candidates_df = df.where(is_sampled(fraction)) if join_key == "order_id" else df
        return filter_by_keys(candidates_df, orders_df, join_key).select(*df.columns)

    return {
        "orders": orders_df,
        **{
            table: filter_related_rows(tables[table], join_key)
            for table, join_key in RELATED_KEYS.items()
        },
    }


def order_sample_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write a sample of orders to a new export directory and return each order's row counts per table."""
    star = open_star(spark, data_dir)
    exports = Exports(spark, output_dir or scratch_path(spark, "sample"))
    sampled_tables = sample_orders(
        {table: star[f"raw_{table}"] for table in DAILY_TABLES}, fraction
    )
    run_in_parallel(
        spark,
        lambda table: exports.create(table, sampled_tables[table]),
        sampled_tables,
    )

    counts_df = (
        exports.read("orders")
        .groupBy("order_id", "customer_id")
        .agg(F.count("*").alias("order_rows"))
    )
    for table, join_key in RELATED_KEYS.items():
        counts_df = lookup_join(
            counts_df,
            exports.read(table)
            .groupBy(join_key)
            .agg(F.count("*").alias(_COUNT_COLUMNS[table])),
            join_key,
        )
    return counts_df.select(
        "order_id",
        "order_rows",
        *(coalesce_zero(name).alias(name) for name in _COUNT_COLUMNS.values()),
    )
