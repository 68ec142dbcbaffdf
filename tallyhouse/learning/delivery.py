"""Predict delivery duration and late-delivery probability at purchase time.

Delivery has three stages, each driven by one factor: approval by the payment method, carrier handover by the
slowest seller, and transit by the destination. Training target-encodes each payment method, seller and state by
stage duration, then fits a linear model on those encodings, the distance and the estimated delivery time. The
duration statistics are stored as a table and joined, so the model scales to any number of sellers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.rules import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    SHIPPED_AT_COL,
    PURCHASED_AT_COL,
)
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    time_literal,
    whole_days_between,
)
from tallyhouse.learning import linear
from tallyhouse.learning.evaluation import (
    area_under_roc,
    mean_absolute_error,
    save_metrics,
)
from tallyhouse.learning.linear import TRAINING_CUTOFF, LinearModel, log_size
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.plans.dimensions import address_points, with_position, zip_positions
from tallyhouse.plans.facts import with_customer, with_order
from tallyhouse.plans.staging import cast_columns
from tallyhouse.plans.star import Star
from tallyhouse.plans.views import filter_dated
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize, scratch_path

# Maps each delay factor to the start and end timestamp columns of the stage it affects.
DELAY_FACTORS = {
    "primary_payment_type": (PURCHASED_AT_COL, APPROVED_AT_COL),
    "seller_id": (APPROVED_AT_COL, SHIPPED_AT_COL),
    "customer_state": (SHIPPED_AT_COL, DELIVERED_AT_COL),
}

# Smoothing pseudo-count: each mean duration is shrunk toward the global mean by this many average orders.
PRIOR_ORDERS = 5

# Durations are scaled roughly linearly well below this value and logarithmically above it.
SPAN_SCALE_DAYS = 30


@dataclass(frozen=True)
class Shipments:
    """Delivery model inputs: one row per order in ``orders``, one per order and seller in ``parcels``."""

    orders: DataFrame
    parcels: DataFrame

    @classmethod
    def of(cls, star: Star, staged_orders: DataFrame) -> Shipments:
        """Enrich the given orders with locations, payment method, sellers and product weights."""
        positions = materialize(zip_positions(address_points(star["raw_geolocation"])))
        customers = with_position(
            star["stg_customers"], positions, "customer_zip_code_prefix", "destination"
        )
        orders_with_payments = staged_orders.dropDuplicates(["order_id"]).join(
            star["int_order_payments_agg"], "order_id", "left"
        )
        timestamp_cols = (
            PURCHASED_AT_COL,
            APPROVED_AT_COL,
            SHIPPED_AT_COL,
            DELIVERED_AT_COL,
            ESTIMATED_DELIVERY_COL,
        )
        orders = materialize(
            with_customer(orders_with_payments, customers).select(
                "order_id",
                *timestamp_cols,
                "primary_payment_type",
                "customer_state",
                "destination",
            )
        )
        sellers = with_position(
            star["stg_sellers"], positions, "seller_zip_code_prefix", "origin"
        )
        products = cast_columns(star["raw_products"], "products")
        items = lookup_join(
            lookup_join(star["stg_order_items"], sellers, "seller_id"),
            products,
            "product_id",
        )
        parcels = (
            with_order(items, orders)
            .groupBy("order_id", *timestamp_cols, "seller_id")
            .agg(
                F.count("*").alias("items"),
                F.sum("product_weight_g").alias("grams"),
                F.max(great_circle_km(F.col("origin"), F.col("destination"))).alias(
                    "km"
                ),
            )
        )
        return cls(orders, materialize(parcels))

    def where(self, condition: Column) -> Shipments:
        """Filter orders and parcels by a condition on their timestamp columns."""
        return Shipments(self.orders.where(condition), self.parcels.where(condition))


@dataclass(frozen=True)
class DeliveryModel:
    """Stage duration statistics (``paces``) and the linear model fitted on them."""

    paces: DataFrame
    fitted: LinearModel

    @classmethod
    def train(
        cls, history: Shipments, label: Column, family: str, folder: str
    ) -> DeliveryModel:
        """Train on delivered orders and save the model to ``folder``, which must not already contain one."""
        _compute_duration_stats(history).write.parquet(f"{folder}/paces")
        duration_stats = history.orders.sparkSession.read.parquet(f"{folder}/paces")
        linear_model = linear.fit(
            _build_delay_features(history, duration_stats, in_training=True),
            _features(),
            label,
            family,
        )
        linear_model.save(f"{folder}/linear")
        return cls(duration_stats, linear_model)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DeliveryModel:
        """Load a model saved by ``train``."""
        return cls(
            spark.read.parquet(f"{folder}/paces"), LinearModel.load(f"{folder}/linear")
        )

    def score(self, shipments: Shipments) -> DataFrame:
        """Add a ``prediction`` to each order. The only timestamps used are purchase and estimated delivery."""
        scored = linear.predict(
            self.fitted,
            _build_delay_features(shipments, self.paces, in_training=False),
            _features(),
        )
        if self.fitted.getFamily() == "gaussian":
            scored = scored.withColumn(
                "prediction", F.expm1(F.greatest("prediction", F.lit(0)))
            )
        return scored


def _log_scaled_days(start_col: str, end_col: str) -> Column:
    """Return the duration in days, log-scaled so that a mistyped year cannot dominate a mean. Preserves nulls."""
    days = seconds_between(start_col, end_col) / SECONDS_PER_DAY
    return SPAN_SCALE_DAYS * F.log1p(
        F.when(days < 0, 0).otherwise(days) / SPAN_SCALE_DAYS
    )


def _compute_duration_stats(history: Shipments) -> DataFrame:
    """Count ``orders`` and sum ``days`` per factor (``cause``) and ``key``, adding the stage mean (``usual``)."""

    def aggregate_factor(factor: str) -> DataFrame:
        df = history.parcels if factor == "seller_id" else history.orders
        days = _log_scaled_days(*DELAY_FACTORS[factor])
        totals = df.groupBy(F.col(factor).alias("key")).agg(
            F.count(days).alias("orders"), F.sum(days).alias("days")
        )
        return totals.withColumns(
            {"usual": df.agg(F.avg(days)).scalar(), "cause": F.lit(factor)}
        )

    return union_all(map(aggregate_factor, DELAY_FACTORS))


def _build_delay_features(
    shipments: Shipments, duration_stats: DataFrame, in_training: bool
) -> DataFrame:
    """Return one row per order with each factor's expected delay in days, relative to the stage mean."""

    def with_delay(df: DataFrame, factor: str, output_col: str) -> DataFrame:
        factor_stats = duration_stats.where(F.col("cause") == factor).select(
            F.col("key").alias(factor), "orders", "days", "usual"
        )
        # Leave-one-out encoding: exclude a training order's own duration to avoid target leakage.
        own_days = (
            _log_scaled_days(*DELAY_FACTORS[factor]) if in_training else F.lit(None)
        )
        other_count = F.col("orders") - own_days.isNotNull().cast("int")
        delay = (
            F.col("days") - coalesce_zero(own_days) - other_count * F.col("usual")
        ) / (other_count + PRIOR_ORDERS)
        return (
            lookup_join(df, factor_stats, factor)
            .withColumn(output_col, coalesce_zero(delay))
            .drop("orders", "days", "usual")
        )

    parcel_features = (
        with_delay(shipments.parcels, "seller_id", "delay")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("sellers"),
            F.sum("items").alias("items"),
            F.sum("grams").alias("grams"),
            F.max("km").alias("km"),
            F.max("delay").alias("handover_delay"),
        )
    )
    orders = with_delay(shipments.orders, "primary_payment_type", "approval_delay")
    return with_delay(orders, "customer_state", "transit_delay").join(
        parcel_features, "order_id", "left"
    )


def _features() -> list[Column]:
    estimated_days = (
        seconds_between(PURCHASED_AT_COL, ESTIMATED_DELIVERY_COL) / SECONDS_PER_DAY
    )
    log_estimated_days = F.when(estimated_days.isNotNull(), log_size(estimated_days))
    log_distance = F.log1p(F.col("km") / 1000)
    distance_missing = F.col("km").isNull().cast("int")
    delays = [
        F.col(name) for name in ("approval_delay", "handover_delay", "transit_delay")
    ]
    return [
        *delays,
        *(delay * log_distance for delay in delays),
        log_distance,
        log_estimated_days,
        log_estimated_days.isNull(),
        # Use the estimated delivery time as a proxy when the distance is missing.
        distance_missing,
        distance_missing * log_estimated_days,
        F.col("sellers").isNull(),
        *map(log_size, ("sellers", "items", F.col("grams") / 1000)),
    ]


def _train_and_score(
    star: Star,
    is_eligible: Column,
    label: Column,
    family: str,
    folder: str,
    cutoff: datetime,
) -> DataFrame:
    """Train on eligible orders delivered before ``cutoff`` and score eligible orders placed at or after it."""
    shipments = Shipments.of(star, filter_dated(star["stg_orders"]).where(is_eligible))
    is_holdout = F.col(PURCHASED_AT_COL) >= time_literal(cutoff)
    history = shipments.where(
        ~is_holdout & (F.col(DELIVERED_AT_COL) < time_literal(cutoff))
    )
    model = DeliveryModel.train(history, label, family, folder)
    return model.score(shipments.where(is_holdout))


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a late-delivery classifier on deliveries before ``cutoff`` and score orders placed at or after it."""
    model_dir = model_dir or scratch_path(spark, "model")
    is_late = rules.is_late_delivery().alias("is_late_delivery")
    is_eligible = (
        F.col(DELIVERED_AT_COL).isNotNull() & F.col(ESTIMATED_DELIVERY_COL).isNotNull()
    )
    scored = _train_and_score(
        open_star(spark, data_dir), is_eligible, is_late, "binomial", model_dir, cutoff
    )
    result = materialize(
        scored.select(
            "order_id", is_late, F.col("prediction").alias("late_probability")
        )
    )
    save_metrics(
        spark,
        model_dir,
        area_under_roc=area_under_roc(result, "is_late_delivery", "late_probability"),
    )
    return result


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on deliveries before ``cutoff`` and predict delivery days for orders placed at or after it.

    The label is log-transformed to predict the typical duration rather than a mean skewed by lost parcels.
    """
    model_dir = model_dir or scratch_path(spark, "model")
    days = whole_days_between(PURCHASED_AT_COL, DELIVERED_AT_COL).alias("delivery_days")
    is_eligible = F.col(DELIVERED_AT_COL) >= F.col(PURCHASED_AT_COL)
    label = F.log1p(days)
    scored = _train_and_score(
        open_star(spark, data_dir), is_eligible, label, "gaussian", model_dir, cutoff
    )
    result = materialize(
        scored.select("order_id", days, F.col("prediction").alias("predicted_days"))
    )
    save_metrics(
        spark,
        model_dir,
        mean_absolute_error=mean_absolute_error(
            result, "delivery_days", "predicted_days"
        ),
    )
    return result


def score_deliveries(
    spark: SparkSession, data_dir: str, model_dir: str, since: datetime
) -> DataFrame:
    """Score every order placed at or after ``since`` with either saved delivery model, without retraining."""
    star = open_star(spark, data_dir)
    orders = star["stg_orders"].where(F.col(PURCHASED_AT_COL) >= time_literal(since))
    shipments = Shipments.of(star.of_orders(orders), orders)
    return (
        DeliveryModel.load(spark, model_dir)
        .score(shipments)
        .select("order_id", "prediction")
    )
