"""Measure the accuracy cost of the incremental lookback window: order fact drift and update arrival delays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, total
from tallyhouse.functions.rules import PURCHASED_AT_COL
from tallyhouse.functions.times import as_date, month_label
from tallyhouse.plans.incremental import preview_refresh, with_updates
from tallyhouse.plans.queries import REFRESH_DAYS
from tallyhouse.plans.staging import cast_columns
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.schemas import INGESTION_DATE


def compute_drift(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two versions of the order fact table by purchase month.

    ``missing_orders`` are absent from ``stored`` and ``stale_orders`` differ from it in any column. Both are
    attributed to their purchase month in ``current``.
    """

    def pack_as_struct(fact: DataFrame, struct_name: str) -> DataFrame:
        return fact.select("order_id", F.struct(*current.columns).alias(struct_name))

    def build_diff_entry(struct_name: str, finding: Column) -> Column:
        month = month_label(f"{struct_name}.{PURCHASED_AT_COL}").alias("year_month")
        return F.when(
            F.col(struct_name).isNotNull(),
            F.struct(month, f"{struct_name}.gmv", finding.alias("finding")),
        )

    old, new = F.col("old"), F.col("new")
    diff_status = (
        F.when(old.isNull(), "missing").when(old != new, "stale").otherwise("same")
    )
    diff_entries = (
        pack_as_struct(stored, "old")
        .join(pack_as_struct(current, "new"), "order_id", "full")
        .select(
            F.inline(
                F.array(
                    build_diff_entry("old", F.lit("stored")),
                    build_diff_entry("new", diff_status),
                )
            )
        )
        .dropna(subset="finding")
    )
    finding = F.col("finding")
    return diff_entries.groupBy("year_month").agg(
        F.count_if(finding == "stored").alias("stored_orders"),
        F.count_if(finding != "stored").alias("current_orders"),
        F.count_if(finding == "missing").alias("missing_orders"),
        F.count_if(finding == "stale").alias("stale_orders"),
        total(F.when(finding == "stored", F.col("gmv"))).alias("stored_gmv"),
        total(F.when(finding != "stored", F.col("gmv"))).alias("current_gmv"),
    )


def order_fact_drift(
    spark: SparkSession, data_dir: str, days: Sequence[date] = REFRESH_DAYS
) -> DataFrame:
    """Return the monthly drift between the incremental order fact and a full rebuild from all orders and updates.

    An incremental refresh is simulated with the update feed as of each of ``days``, so changes within the lookback
    window do not count as drift. Changes outside it are never applied. The result shows which months they affect
    and by how much GMV.
    """
    star = open_star(spark, data_dir)
    fact = star["fct_orders"]
    for day in days:
        fact = preview_refresh(fact, "fct_orders", with_updates(star, day))
    return compute_drift(fact, with_updates(star).plan("fct_orders"))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from purchase to update arrival, to help size the lookback window.

    ``covered_share`` is the cumulative share of updates with a delay of at most ``delay_days``. Updates without
    a purchase timestamp fall outside any lookback window and sort last with a null delay.
    """
    updates = cast_columns(open_star(spark, data_dir)["raw_order_updates"], "orders")
    delay = F.datediff(as_date(INGESTION_DATE), as_date(PURCHASED_AT_COL)).alias(
        "delay_days"
    )
    counts = updates.groupBy(delay).agg(
        F.count_distinct("update_id").alias("update_count")
    )
    # These unpartitioned windows process only one row per day of delay.
    cumulative_window = Window.orderBy(F.asc_nulls_last("delay_days"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    update_sum = F.sum("update_count")
    return counts.withColumn(
        "covered_share",
        safe_divide(update_sum.over(cumulative_window), update_sum.over(total_window)),
    )
