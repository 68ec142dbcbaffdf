"""Reports on GMV and payments over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT, coalesce_zero, safe_divide, total
from tallyhouse.functions.rules import (
    CUSTOMER_UNIQUE_ID_COL,
    PURCHASED_AT_COL,
    is_canceled,
)
from tallyhouse.functions.times import as_date, month_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.views import filter_dated
from tallyhouse.plans.warehouse import open_star


def daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and GMV, with rolling 7-day, month-to-date and 7-day lagged GMV.

    Days without orders are zero-filled so that they appear in charts and the row-based windows span calendar days.
    """
    star = open_star(spark, data_dir)
    daily_sales = star["fct_orders"].groupBy(
        as_date(PURCHASED_AT_COL).alias("date_day")
    )
    daily_sales = daily_sales.agg(
        F.count("*").alias("order_count"), total("gmv").alias("gmv")
    )
    gmv = coalesce_zero("gmv")
    # The unpartitioned window is safe: there is only one row per day.
    day_window = Window.orderBy("date_day")
    return (
        star["dim_dates"]
        .join(daily_sales, "date_day", "left")
        .select(
            "date_day",
            coalesce_zero("order_count").alias("order_count"),
            gmv.alias("gmv"),
            F.sum(gmv).over(day_window.rowsBetween(-6, 0)).cast(AMOUNT).alias("gmv_7d"),
            F.sum(gmv)
            .over(day_window.partitionBy("year_month"))
            .cast(AMOUNT)
            .alias("gmv_month_to_date"),
            F.lag(gmv, 7).over(day_window).alias("gmv_week_before"),
        )
    )


def gmv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders over a cube of month, customer state and primary payment type.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values. Its bits are 4 for month,
    2 for state and 1 for payment type.
    """
    orders = open_star(spark, data_dir)["fct_orders"].withColumn(
        "year_month", month_label(PURCHASED_AT_COL)
    )
    cube = orders.cube("year_month", "customer_state", "primary_payment_type").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("order_count"),
        F.count_distinct(CUSTOMER_UNIQUE_ID_COL).alias("customer_count"),
        F.count_if(is_canceled()).alias("canceled_orders"),
        F.count_if("is_late_delivery").alias("late_orders"),
        total("gmv").alias("gmv"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment totals and installment usage by purchase month and payment type.

    Includes every payment row for orders with a purchase date, regardless of order status.
    """
    star = open_star(spark, data_dir)
    order_months = filter_dated(star["fct_orders"]).select(
        "order_id", month_label(PURCHASED_AT_COL).alias("year_month")
    )
    payments = lookup_join(
        star["stg_order_payments"], order_months, "order_id", "inner"
    )
    paid_value = total("payment_value")
    return payments.groupBy("year_month", "payment_type").agg(
        F.count("*").alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        paid_value.alias("paid_value"),
        safe_divide(
            paid_value, F.sum(paid_value).over(Window.partitionBy("year_month"))
        ).alias("month_share"),
        F.count_if(F.col("payment_installments") > 1).alias("installment_payments"),
        F.avg("payment_installments").alias("avg_installments"),
    )
