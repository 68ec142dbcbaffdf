"""The monthly GMV mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT, rounded_ratio, total
from tallyhouse.functions.rules import PURCHASED_AT_COL, is_canceled
from tallyhouse.functions.times import month_label


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Aggregate GMV and order counts by purchase month. Orders with no purchase time fall under a null month."""
    return orders.groupBy(month_label(PURCHASED_AT_COL).alias("year_month")).agg(
        total("gmv").alias("gmv"),
        F.count("*").alias("order_count"),
        F.count_if(is_canceled()).alias("canceled_orders"),
        F.count_if("is_late_delivery").alias("late_orders"),
    )


def monthly_gmv(orders: DataFrame) -> DataFrame:
    """Build the monthly GMV mart from the full order fact table."""
    return with_trend_metrics(monthly_totals(orders))


def with_trend_metrics(totals: DataFrame) -> DataFrame:
    """Add cancellation and late rates (over all orders), cumulative GMV and GMV growth to ``monthly_totals``.

    Growth is relative to the previous row. Months without orders are absent, so it may span a gap. The
    unpartitioned window processes only one row per month.
    """
    month_window = Window.orderBy(F.asc_nulls_last("year_month"))
    previous_gmv = F.lag("gmv").over(month_window)
    return totals.withColumns(
        {
            "cancel_rate": rounded_ratio("canceled_orders", "order_count"),
            "late_rate": rounded_ratio("late_orders", "order_count"),
            "gmv_cumulative": F.sum("gmv").over(month_window).cast(AMOUNT),
            "gmv_prev_month": previous_gmv,
            "gmv_mom_growth": rounded_ratio(F.col("gmv") - previous_gmv, previous_gmv),
        }
    )


def sort_by_month(mart: DataFrame) -> DataFrame:
    """Sort the mart by month, nulls last. Use this on read, since stored tables do not preserve row order."""
    return mart.orderBy(F.asc_nulls_last("year_month"))
