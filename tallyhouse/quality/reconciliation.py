"""Reconcile totals: sources against the raw zone, items against GMV, and payments against items."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.money import AMOUNT, coalesce_zero, total
from tallyhouse.functions.rules import PURCHASED_AT_COL
from tallyhouse.functions.times import month_label
from tallyhouse.jobs.landing import landing_day
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.schemas import RELATED_KEYS

PAYMENT_TOLERANCE = Decimal("0.01")


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each daily source that a full backfill would land, skip and duplicate.

    Rows without a dated order never land, and a customer row lands once for each day on which an order references it.
    """
    star = open_star(spark, data_dir)
    orders = star["raw_orders"].withColumn("day", landing_day())

    def count_rows_and_days(table: str, join_key: str) -> DataFrame:
        day_counts = orders.groupBy(join_key).agg(F.count_distinct("day").alias("days"))
        row_counts = (
            star[f"raw_{table}"].groupBy(join_key).agg(F.count("*").alias("rows"))
        )
        return row_counts.join(day_counts, join_key, "left").fillna({"days": 0})

    counts_by_table = {
        "orders": orders.select(
            F.lit(1).alias("rows"), F.col("day").isNotNull().cast("int").alias("days")
        ),
        **{
            table: count_rows_and_days(table, join_key)
            for table, join_key in RELATED_KEYS.items()
        },
    }
    row_count = F.col("rows")
    day_count = F.col("days")
    return union_all(
        counts.agg(
            F.lit(table).alias("source_table"),
            coalesce_zero(F.sum(row_count)).alias("source_rows"),
            coalesce_zero(F.sum(row_count * day_count)).alias("landed_rows"),
            coalesce_zero(F.sum(F.when(day_count == 0, row_count))).alias(
                "unlanded_rows"
            ),
            coalesce_zero(
                F.sum(F.when(day_count > 1, row_count * (day_count - 1)))
            ).alias("extra_rows"),
        )
        for table, counts in counts_by_table.items()
    )


def gmv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the item fact's total value with the order fact's GMV by month.

    ``excluded_value`` comes from orders that do not count as sales. ``residual`` is the remaining difference, caused
    by items that are missing either a price or a freight value.
    """
    star = open_star(spark, data_dir)
    month = month_label(PURCHASED_AT_COL).alias("year_month")
    item_value = F.col("item_total_value")
    items = star["fct_order_items"].select(
        month,
        item_value.alias("item_value"),
        F.when(~rules.is_sale(), item_value).alias("excluded_value"),
    )
    combined = items.unionByName(
        star["fct_orders"].select(month, "gmv"), allowMissingColumns=True
    )
    amount_cols = ("item_value", "excluded_value", "gmv")
    monthly_totals = combined.groupBy("year_month").agg(
        *(total(name).alias(name) for name in amount_cols)
    )
    return monthly_totals.withColumn(
        "residual",
        (F.col("gmv") - F.col("item_value") + F.col("excluded_value")).cast(AMOUNT),
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no value, no payment, or payments that differ from the item total by more than a cent.

    Orders of every status are compared. ``finding`` is the first of ``no_order_value``, ``no_payment``,
    ``overpaid`` and ``underpaid`` that applies.
    """
    star = open_star(spark, data_dir)
    order_value = F.col("total_order_value")
    paid_value = F.col("total_payment_value")
    finding = (
        F.when(order_value.isNull(), "no_order_value")
        .when(paid_value.isNull(), "no_payment")
        .when(paid_value - order_value > PAYMENT_TOLERANCE, "overpaid")
        .when(order_value - paid_value > PAYMENT_TOLERANCE, "underpaid")
    )
    return (
        star["stg_orders"]
        .dropDuplicates(["order_id"])
        .join(star["int_order_items_agg"], "order_id", "left")
        .join(star["int_order_payments_agg"], "order_id", "left")
        .where(finding.isNotNull())
        .select(
            "order_id",
            "order_status",
            order_value.alias("order_value"),
            paid_value.alias("paid_value"),
            (paid_value - order_value).cast(AMOUNT).alias("difference"),
            finding.alias("finding"),
        )
    )
