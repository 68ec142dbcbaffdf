"""Predict low review scores from an order's pricing and delivery, so that support can follow up proactively."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.rules import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from tallyhouse.functions.times import SECONDS_PER_DAY, seconds_between, time_literal
from tallyhouse.learning import linear
from tallyhouse.learning.evaluation import area_under_roc, save_metrics
from tallyhouse.learning.linear import TRAINING_CUTOFF, LinearModel, log_size
from tallyhouse.plans.views import filter_dated
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize, scratch_path


def _features() -> list[Column]:
    return [
        ~rules.is_sale(),
        F.col(DELIVERED_AT_COL).isNull(),
        F.col("is_late_delivery"),
        log_size(
            seconds_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL) / SECONDS_PER_DAY
        ),
        *map(
            log_size,
            ("delivery_days", "item_count", "total_item_price", "max_installments"),
        ),
        log_size(safe_divide("total_freight_value", "total_item_price")),
    ]


def with_low_score_probability(model: LinearModel, orders: DataFrame) -> DataFrame:
    """Add ``low_score_probability`` to rows of the order fact table. The features use no review data."""
    return linear.predict(model, orders, _features()).withColumnRenamed(
        "prediction", "low_score_probability"
    )


def low_review_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a classifier for 1-2 star reviews on orders before ``cutoff`` and score the remaining reviewed orders.

    The model is saved to ``model_dir`` for use by ``score_reviews``.
    """
    model_dir = model_dir or scratch_path(spark, "model")
    labelled = open_star(spark, data_dir)["fct_orders"].withColumn(
        "is_low_score", rules.is_low_score()
    )
    orders = materialize(
        filter_dated(labelled)
        .dropna(subset="is_low_score")
        .drop(rules.CUSTOMER_UNIQUE_ID_COL, "customer_state")
    )
    is_holdout = F.col(PURCHASED_AT_COL) >= time_literal(cutoff)
    model = linear.fit(
        orders.where(~is_holdout), _features(), F.col("is_low_score"), "binomial"
    )
    model.save(f"{model_dir}/linear")
    scored = with_low_score_probability(model, orders.where(is_holdout))
    result = scored.select("order_id", "is_low_score", "low_score_probability")
    save_metrics(
        spark,
        model_dir,
        area_under_roc=area_under_roc(result, "is_low_score", "low_score_probability"),
    )
    return result


def score_reviews(
    spark: SparkSession, data_dir: str, model_dir: str, since: datetime
) -> DataFrame:
    """Score every order placed at or after ``since``, reviewed or not, with the saved low-review model."""
    orders = open_star(spark, data_dir)["fct_orders"].where(
        F.col(PURCHASED_AT_COL) >= time_literal(since)
    )
    model = LinearModel.load(f"{model_dir}/linear")
    return with_low_score_probability(model, orders).select(
        "order_id", "low_score_probability"
    )
