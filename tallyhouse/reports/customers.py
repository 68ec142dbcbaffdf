"""Customer reports. Resellers can cause heavy skew, so no step sorts all of a customer's orders in a single task."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT, safe_divide, total
from tallyhouse.functions.rules import (
    ADDRESS_COLS,
    CUSTOMER_UNIQUE_ID_COL,
    PURCHASED_AT_COL,
    is_sale,
)
from tallyhouse.functions.times import (
    as_date,
    month_label,
    month_index,
    whole_days_between,
)
from tallyhouse.operators.windows import (
    GroupSize,
    GroupSum,
    Lag,
    RowNumber,
    RunningSum,
    with_window_measures,
    tile,
)
from tallyhouse.plans.customers import purchases
from tallyhouse.plans.star import Star
from tallyhouse.plans.views import filter_dated, orders_with_known_buyer
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.exports import EXPORTED_AT
from tallyhouse.sources.scratch import materialize

RFM_GRADES = 5


def customer_gmv_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Split all customers into equal-sized segments by total GMV; segment 1 contains the top spenders.

    This is an exact ``ntile`` over all customers, with ties broken by ID, so customers with equal GMV can fall into
    different segments.
    """
    orders = orders_with_known_buyer(open_star(spark, data_dir))
    customers = orders.groupBy(CUSTOMER_UNIQUE_ID_COL).agg(
        F.count("*").alias("order_count"), total("gmv").alias("gmv")
    )
    ranked = with_window_measures(
        customers,
        [],
        [-F.col("gmv"), CUSTOMER_UNIQUE_ID_COL],
        position=RowNumber(),
        people=GroupSize(),
    )
    return ranked.select(
        *customers.columns,
        tile(F.col("position"), F.col("people"), segments).alias("segment"),
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's dated orders and add the gap since the previous order and the cumulative GMV.

    Orders of every status are included, sequenced by purchase time and then ID. The gap is in whole 24-hour periods.
    """
    orders = filter_dated(orders_with_known_buyer(open_star(spark, data_dir))).select(
        "order_id", CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL, "gmv"
    )
    sequenced_orders = with_window_measures(
        orders,
        [CUSTOMER_UNIQUE_ID_COL],
        [PURCHASED_AT_COL, "order_id"],
        order_no=RowNumber(),
        previous=Lag("order_id", PURCHASED_AT_COL),
        lifetime_gmv=RunningSum("gmv"),
    )
    return sequenced_orders.select(
        "order_id",
        CUSTOMER_UNIQUE_ID_COL,
        "order_no",
        F.col("previous.order_id").alias("previous_order_id"),
        whole_days_between(f"previous.{PURCHASED_AT_COL}", PURCHASED_AT_COL).alias(
            "days_since_previous"
        ),
        "gmv",
        F.col("lifetime_gmv").cast(AMOUNT),
    )


def customer_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address change between a customer's consecutive orders, including those no snapshot captures.

    One row per order whose zip prefix, city or state differs from the previous order. Moving back also counts.
    """
    star = open_star(spark, data_dir)
    orders = purchases(star["stg_orders"], star["stg_customers"]).select(
        "order_id", CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL, *ADDRESS_COLS
    )
    sequenced_orders = with_window_measures(
        orders,
        [CUSTOMER_UNIQUE_ID_COL],
        [PURCHASED_AT_COL, "order_id"],
        previous=Lag(*ADDRESS_COLS),
    )
    address_fields = dict(zip(("zip", "city", "state"), ADDRESS_COLS))
    return sequenced_orders.where(F.col("previous") != F.struct(*ADDRESS_COLS)).select(
        "order_id",
        CUSTOMER_UNIQUE_ID_COL,
        F.col(PURCHASED_AT_COL).alias("changed_at"),
        *(
            F.col(f"previous.{column}").alias(f"from_{field}")
            for field, column in address_fields.items()
        ),
        *(
            F.col(column).alias(f"to_{field}")
            for field, column in address_fields.items()
        ),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's first-time customers who purchase in each later month.

    Only sales count. One row per cohort and month in which any member purchased; ``months_since`` starts at 0.
    """
    sales = _dated_sales(open_star(spark, data_dir))
    monthly_activity = sales.groupBy(
        CUSTOMER_UNIQUE_ID_COL, month_label(PURCHASED_AT_COL).alias("month")
    ).agg(F.count("*").alias("orders"))
    # In both windows, each partition has at most one row per month.
    cohort_activity = monthly_activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID_COL))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts = cohort_activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("order_count")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": safe_divide("active_customers", cohort_size),
        }
    )


def compute_rfm_metrics(star: Star, today: date) -> DataFrame:
    """Compute each customer's days since the last sale, number of sales and total GMV."""
    return (
        _dated_sales(star)
        .groupBy(CUSTOMER_UNIQUE_ID_COL)
        .agg(
            F.datediff(F.lit(today), as_date(F.max(PURCHASED_AT_COL))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            total("gmv").alias("monetary"),
        )
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, today: date = EXPORTED_AT.date()
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend, by the share who rank strictly lower.

    Only distinct values are ranked. That yields four thresholds per score, which are applied without a join.
    """
    customers = materialize(compute_rfm_metrics(open_star(spark, data_dir), today))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metric_values = customers.unpivot(
        [], [metric.alias(score) for score, metric in metrics.items()], "score", "merit"
    )
    value_counts = metric_values.groupBy("score", "merit").count()
    ranked = with_window_measures(
        value_counts,
        ["score"],
        ["merit"],
        through=RunningSum("count"),
        people=GroupSum("count"),
    )
    count_below = F.col("through") - F.col("count")
    threshold_exprs = (
        F.min(
            F.when(count_below * RFM_GRADES >= F.col("people") * grade, F.col("merit"))
        )
        for grade in range(1, RFM_GRADES)
    )
    thresholds = dict(
        ranked.groupBy("score")
        .agg(F.array_compact(F.array(*threshold_exprs)))
        .collect()
    )
    return customers.withColumns(
        {
            score: sum(
                (
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def _dated_sales(star: Star) -> DataFrame:
    return filter_dated(orders_with_known_buyer(star)).where(is_sale())
