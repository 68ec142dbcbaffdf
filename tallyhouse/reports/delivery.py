"""Fulfilment reports: delivery times, order backlog, freight costs and the effect of delays on review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.money import total
from tallyhouse.functions.rules import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    SHIPPED_AT_COL,
    PURCHASED_AT_COL,
)
from tallyhouse.functions.times import SECONDS_PER_DAY, as_date, seconds_between
from tallyhouse.operators import quantiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import address_points, with_position, zip_positions
from tallyhouse.plans.facts import with_customer, with_order
from tallyhouse.plans.views import filter_dated, with_seller_state
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize

# Maps each fulfilment stage to its (start, end) timestamp columns.
DELIVERY_STAGES = {
    "approval": (PURCHASED_AT_COL, APPROVED_AT_COL),
    "handover": (APPROVED_AT_COL, SHIPPED_AT_COL),
    "transit": (SHIPPED_AT_COL, DELIVERED_AT_COL),
    "total": (PURCHASED_AT_COL, DELIVERED_AT_COL),
}


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact percentiles of each stage's duration by customer state, excluding negative values."""
    star = open_star(spark, data_dir)
    orders = with_customer(
        star["stg_orders"].dropDuplicates(["order_id"]), star["stg_customers"]
    )
    duration_cols = [
        seconds_between(start, end).alias(stage)
        for stage, (start, end) in DELIVERY_STAGES.items()
    ]
    stage_durations = orders.unpivot(
        "customer_state", duration_cols, "leg", "seconds"
    ).where("seconds >= 0")
    return quantiles.distribution(
        stage_durations, ["customer_state", "leg"], "seconds"
    ).agg(
        quantiles.size().alias("order_count"),
        quantiles.mean().alias("mean_seconds"),
        *(
            quantiles.percentile(percent).alias(f"p{percent}_seconds")
            for percent in (50, 90, 99)
        ),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting delivery and those already overdue, by day and customer state.

    To avoid exploding orders into one row per open day, each order emits +1 on the day it opens or becomes overdue
    and -1 on the day it is delivered. The backlog is the running sum over one row per state and day.
    """
    star = open_star(spark, data_dir)
    purchase_date = as_date(PURCHASED_AT_COL)
    delivery_date = as_date(DELIVERED_AT_COL)
    overdue_date = F.when(
        F.col(ESTIMATED_DELIVERY_COL).isNotNull(),
        F.greatest(purchase_date, as_date(ESTIMATED_DELIVERY_COL)),
    )
    event_structs = [
        F.struct(
            F.when(delivery_date.isNull() | (delivery_date > start), day).alias("day"),
            F.lit(name),
            F.lit(delta),
        )
        for name, start in (
            ("open_orders", purchase_date),
            ("overdue_orders", overdue_date),
        )
        for day, delta in ((start, 1), (delivery_date, -1))
    ]
    sales = filter_dated(star["fct_orders"]).where(rules.is_sale())
    events = sales.select(
        "customer_state",
        F.inline(F.array(*event_structs)).alias("day", "count", "step"),
    )
    count_cols = ["open_orders", "overdue_orders"]
    daily_deltas = (
        events.dropna(subset="day")
        .groupBy("customer_state", "day")
        .agg(
            *(
                F.sum(F.when(F.col("count") == name, F.col("step")).otherwise(0)).alias(
                    name
                )
                for name in count_cols
            )
        )
    )

    state_window = Window.partitionBy("customer_state").orderBy("day")
    last_day = star["stg_orders"].agg(as_date(F.max(PURCHASED_AT_COL))).scalar()
    backlog_intervals = daily_deltas.select(
        "customer_state",
        "day",
        F.least(F.lead("day").over(state_window) - 1, last_day).alias("until"),
        *(F.sum(name).over(state_window).alias(name) for name in count_cols),
    )
    active_intervals = backlog_intervals.where("open_orders > 0 AND day <= until")
    return active_intervals.select(
        F.explode(F.sequence("day", "until")).alias("date_day"),
        "customer_state",
        *count_cols,
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, freight and delivery time for each shipping lane (seller state to customer state).

    An order counts once on each lane that it uses. An unknown state appears as a null origin or destination.
    """
    star = open_star(spark, data_dir)
    lane_cols = ["seller_state", "customer_state"]
    shipments = (
        with_order(with_seller_state(star["stg_order_items"], star), star["fct_orders"])
        .groupBy(*lane_cols, "order_id", "is_late_delivery", "delivery_days")
        .agg(F.count("*").alias("items"), F.sum("freight_value").alias("freight"))
    )
    return shipments.groupBy(*lane_cols).agg(
        F.sum("items").alias("item_count"),
        total("freight").alias("freight_value"),
        F.count("*").alias("order_count"),
        F.count_if("is_late_delivery").alias("late_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 100
) -> DataFrame:
    """Aggregate item freight and late deliveries by seller-to-customer distance, in bands of ``band_km``.

    Uses the great-circle distance between the two zip prefixes' coordinates. Unknown distances fall in the null band.
    """
    star = open_star(spark, data_dir)
    zip_coordinates = materialize(
        zip_positions(address_points(star["raw_geolocation"]))
    )
    sellers = with_position(
        star["dim_sellers"], zip_coordinates, "seller_zip_code_prefix", "origin"
    )
    customers = with_position(
        star["stg_customers"],
        zip_coordinates,
        "customer_zip_code_prefix",
        "destination",
    )
    orders = with_customer(star["stg_orders"].dropDuplicates(["order_id"]), customers)
    items = with_order(
        lookup_join(star["stg_order_items"], sellers, "seller_id"), orders
    )
    return (
        items.withColumn("km", great_circle_km(F.col("origin"), F.col("destination")))
        .groupBy(
            (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_km")
        )
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(rules.is_late_delivery()).alias("late_items"),
            F.avg("km").alias("avg_km"),
            F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        )
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay relative to the estimated date.

    Only each order's latest review is used, and only if its score is valid.
    """
    delay = seconds_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL)
    delay_group = (
        F.when(F.col(DELIVERED_AT_COL).isNull(), "undelivered")
        .when(F.col(ESTIMATED_DELIVERY_COL).isNull(), "no_estimate")
        .when(delay <= 0, "on_time")
        .when(delay <= 3 * SECONDS_PER_DAY, "late_3d")
        .when(delay <= 7 * SECONDS_PER_DAY, "late_7d")
        .otherwise("late_more")
    )
    orders = open_star(spark, data_dir)["fct_orders"]
    score = rules.valid_score()
    return orders.groupBy(delay_group.alias("delay_group")).agg(
        F.count("*").alias("order_count"),
        F.count(score).alias("reviewed_orders"),
        F.count_if(rules.is_low_score()).alias("low_score_orders"),
        F.avg(score).alias("avg_review_score"),
    )
