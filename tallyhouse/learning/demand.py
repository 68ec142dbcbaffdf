"""Forecast daily unit sales per category.

A single category's daily sales are too noisy to estimate weekly seasonality or a trend. Only the recent level is
estimated per category; seasonality and trend are estimated across the whole marketplace.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, safe_divide
from tallyhouse.functions.rules import PURCHASED_AT_COL
from tallyhouse.functions.times import as_date
from tallyhouse.learning.linear import clip
from tallyhouse.operators.joins import null_safe_equal
from tallyhouse.plans.views import filter_dated, sold_items, with_category
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SmoothingConfig:
    """Settings for recency weighting, trend estimation and outlier capping."""

    # Half-life of the exponential weights used to estimate the level.
    half_life_days: float = 28
    # Lookback window for the linear trend fit.
    trend_days: int = 182
    # Maximum factor by which the trend can scale a level up or down.
    strongest_trend: float = 2.0
    # Promotional spikes are capped at this multiple of the centered 15-day rolling median.
    sale_day_factor: float = 2.0


def forecast(
    history: DataFrame,
    start: date,
    days: int,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Predict ``forecast_items`` from ``start``, given earlier ``items`` per ``product_category`` and ``date_day``."""
    daily_sales = materialize(_aggregate_daily_sales(history, start, smoothing))
    horizon = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days - 1))))
    forecast_items = (
        F.col("level")
        * _trend_factor(daily_sales, start, smoothing)
        * F.coalesce("rhythm", F.lit(1))
    )
    return (
        _compute_category_levels(history, daily_sales)
        .withColumn("date_day", horizon)
        .join(
            _compute_weekly_seasonality(daily_sales),
            F.weekday("date_day") == F.col("weekday"),
            "left",
        )
        .select("product_category", "date_day", forecast_items.alias("forecast_items"))
    )


def _days_since(start: date) -> Column:
    return F.datediff("date_day", F.lit(start))


def _aggregate_daily_sales(
    history: DataFrame, start: date, smoothing: SmoothingConfig
) -> DataFrame:
    """Return each calendar day's total ``items``, outlier-capped total (``usual``) and recency ``weight``."""
    first_date = history.agg(F.min("date_day").alias("first"))
    calendar = first_date.select(
        F.explode(F.sequence("first", F.lit(start - timedelta(1)))).alias("date_day")
    )
    daily_totals = history.groupBy("date_day").agg(F.sum("items").alias("items"))
    rolling_median = F.percentile("items", 0.5).over(
        Window.orderBy("date_day").rowsBetween(-7, 7)
    )
    capped_items = F.least(
        coalesce_zero("items"), smoothing.sale_day_factor * rolling_median
    )
    weight = F.pow(2, _days_since(start) / smoothing.half_life_days)
    return calendar.join(daily_totals, "date_day", "left").withColumns(
        {"usual": capped_items, "weight": weight}
    )


def _compute_category_levels(history: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Compute each category's weighted mean daily units, scaling spikes down by the marketplace-wide capping ratio."""
    weight = safe_divide(
        F.col("weight") * safe_divide("usual", "items"),
        _global_aggregate(F.sum("weight")),
    )
    weighted = history.join(
        daily_sales.select("date_day", weight.alias("weight")), "date_day"
    )
    return weighted.groupBy("product_category").agg(
        coalesce_zero(F.sum(F.col("items") * F.col("weight"))).alias("level")
    )


def _trend_factor(
    daily_sales: DataFrame, start: date, smoothing: SmoothingConfig
) -> Column:
    """Return the multiplier that extrapolates a level from the history's weighted mean date to ``date_day``."""
    day_offset = _days_since(start)
    weight = F.col("weight")
    level = safe_divide(F.sum(F.col("usual") * weight), F.sum(weight))
    slope = F.regr_slope(
        F.when(day_offset >= -smoothing.trend_days, F.col("usual")), day_offset
    )
    weighted_mean_offset = safe_divide(F.sum(day_offset * weight), F.sum(weight))
    growth_per_day, center_offset = daily_sales.agg(
        coalesce_zero(safe_divide(slope, level)), coalesce_zero(weighted_mean_offset)
    ).first()
    return clip(
        1 + growth_per_day * (day_offset - center_offset),
        1 / smoothing.strongest_trend,
        smoothing.strongest_trend,
    )


def _compute_weekly_seasonality(daily_sales: DataFrame) -> DataFrame:
    """Compute each weekday's seasonal index: its mean capped sales relative to an average day."""
    seasonal_index = safe_divide(
        F.avg("usual"), _global_aggregate(F.avg(F.avg("usual")))
    )
    return daily_sales.groupBy(F.weekday("date_day").alias("weekday")).agg(
        seasonal_index.alias("rhythm")
    )


def _global_aggregate(aggregate: Column) -> Column:
    """Evaluate the aggregate over an unpartitioned window, which is safe with at most one row per day."""
    return aggregate.over(Window.partitionBy())


def backtest(
    sales: DataFrame,
    start: date,
    days: int,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Return the forecast with ``actual_items`` and seasonal naive ``baseline_items`` (last training week repeated)."""
    result = forecast(sales.where(F.col("date_day") < start), start, days, smoothing)
    baseline_date = F.date_add(F.lit(start), _days_since(start) % 7 - 7)
    result = _with_sales(result, sales, F.col("date_day"), "actual_items")
    return _with_sales(result, sales, baseline_date, "baseline_items")


def _with_sales(
    df: DataFrame, sales: DataFrame, day: Column, output_col: str
) -> DataFrame:
    """Add the units sold in each row's category on ``day`` as ``output_col``."""
    left = df.withColumn("day", day).alias("asked")
    right = sales.withColumnRenamed("date_day", "day").alias("sold")
    joined = left.join(
        right, null_safe_equal(["product_category", "day"], "asked", "sold"), "left"
    )
    return joined.select(
        *(f"asked.{column}" for column in df.columns),
        coalesce_zero("items").alias(output_col),
    )


def compute_rmse(backtest_results: DataFrame) -> Row:
    """Return the root mean squared errors of a ``backtest`` as the fields ``forecast`` and ``baseline``."""
    errors = {
        name: F.col(f"{name}_items") - F.col("actual_items")
        for name in ("forecast", "baseline")
    }
    return backtest_results.agg(
        *(F.sqrt(F.avg(error**2)).alias(name) for name, error in errors.items())
    ).first()


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2018, 3, 1),
    days: int = 28,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Return forecast and actual daily units per category from ``start``, fitting only on earlier sales."""
    star = open_star(spark, data_dir)
    items = with_category(filter_dated(sold_items(star)), star)
    sales = items.groupBy(
        "product_category", as_date(PURCHASED_AT_COL).alias("date_day")
    ).agg(F.count("*").alias("items"))
    backtest_results = materialize(backtest(materialize(sales), start, days, smoothing))
    log.info(
        "demand: root mean squared error %s, against %s for repeating the last week",
        *compute_rmse(backtest_results),
    )
    return backtest_results.select(
        "product_category", "date_day", "actual_items", "forecast_items"
    )
