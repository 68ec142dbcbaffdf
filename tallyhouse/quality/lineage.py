"""Trace orders through the published layers, as a SQL client would, to see where rows were merged or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.publishing import publish
from tallyhouse.plans.warehouse import Warehouse, is_warehouse
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schemas import SEED

_STAGING_MODELS = {
    "staged_orders": "stg_orders",
    "staged_items": "stg_order_items",
    "staged_payments": "stg_order_payments",
    "staged_reviews": "stg_order_reviews",
}
_ROLLUP_COLUMNS = {
    "int_order_items_agg": ["item_count", "total_item_price"],
    "int_order_payments_agg": ["total_payment_value"],
    "int_order_reviews_dedup": ["review_id"],
    "fct_orders": ["gmv"],
}


def trace_orders(warehouse: Warehouse) -> DataFrame:
    """Return each staged order ID with its staging row counts and its values in the rollups and the fact table."""
    staged_rows = warehouse.by_name("stg_order_items").select(
        "order_id", F.lit("stg_order_items").alias("model"), "price"
    )
    for model in sorted({*_STAGING_MODELS.values()} - {"stg_order_items"}):
        staged_rows = staged_rows.union(
            warehouse.by_name(model).select("order_id", F.lit(model), F.lit(None))
        )
    counts = (
        F.count_if(F.col("model") == model).alias(name)
        for name, model in _STAGING_MODELS.items()
    )
    lineage = (
        staged_rows.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(*counts, F.sum("price").alias("staged_item_price"))
    )
    for model, columns in _ROLLUP_COLUMNS.items():
        lineage = lineage.join(
            warehouse.by_name(model).select("order_id", *columns), "order_id", "left"
        )
    return lineage


def order_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's staging row counts, rollup values and GMV, reading all models by catalog name.

    Staged items in excess of ``item_count`` were removed as duplicates. A null ``gmv`` marks orphaned rows, which have
    no matching order and reach no fact table. For an export directory, the order fact is first written to scratch space.
    """
    if is_warehouse(spark, data_dir):
        warehouse = Warehouse(spark, data_dir, prefix=None)
    else:
        warehouse = Warehouse(spark, exports=data_dir, prefix=None)
        warehouse.table(SEED).replace(Exports(spark, data_dir).seed())
        publish(warehouse, warehouse.star(), "fct_orders")
    warehouse.expose_models()
    return trace_orders(warehouse)
