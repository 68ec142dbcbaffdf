"""Product, seller, date and geolocation dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import PURCHASED_AT_COL
from tallyhouse.functions.times import as_date, month_label
from tallyhouse.operators import quantiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import cast_columns
from tallyhouse.sources.schemas import COLUMNS

ZIP = "zip_code_prefix"


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension, using the English category name as ``product_category``."""
    return products.withColumnRenamed(
        "product_category_name_english", "product_category"
    )


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension as a pass-through of the staged sellers."""
    return sellers.select(*COLUMNS["sellers"])


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per date from the first purchase to the last, with ISO weekdays (Monday = 1, Sunday = 7)."""
    bounds = orders.agg(
        as_date(F.min(PURCHASED_AT_COL)).alias("first"),
        as_date(F.max(PURCHASED_AT_COL)).alias("last"),
    )
    day = F.col("date_day")
    return bounds.select(
        F.explode(F.sequence("first", "last")).alias("date_day")
    ).select(
        day,
        (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).alias(
            "date_key"
        ),
        F.year(day).cast("bigint").alias("year"),
        F.month(day).cast("bigint").alias("month"),
        F.dayofmonth(day).cast("bigint").alias("day"),
        (F.weekday(day) + 1).cast("bigint").alias("day_of_week"),
        month_label(day).alias("year_month"),
        F.quarter(day).cast("bigint").alias("quarter"),
    )


def address_points(raw: DataFrame) -> DataFrame:
    """Deduplicate and cast raw geolocation rows, keeping those with a zip prefix and in-range coordinates."""
    deduplicated = raw.select(*COLUMNS["geolocation"]).distinct()
    points = cast_columns(deduplicated, "geolocation").toDF(
        ZIP, "latitude", "longitude", "city", "state"
    )
    return points.where(
        F.col(ZIP).isNotNull() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )


def zip_positions(points: DataFrame) -> DataFrame:
    """Compute the median latitude and longitude per zip prefix. The median is robust to flipped or zeroed points."""
    axes = ["latitude", "longitude"]
    medians = quantiles.distribution(
        points.unpivot(ZIP, axes, "field", "degrees"), [ZIP, "field"], "degrees"
    ).agg(quantiles.size().alias("point_count"), quantiles.median().alias("value"))
    return medians.groupBy(ZIP).agg(
        F.max("point_count").alias("point_count"),
        *(_min_field_value(axis, F.col("value")).alias(axis) for axis in axes),
    )


def with_position(
    df: DataFrame, positions: DataFrame, zip_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, a struct of the zip prefix's latitude and longitude, or null for an unknown prefix."""
    lookup = positions.select(
        F.col(ZIP).alias(zip_column),
        F.struct("latitude", "longitude").alias(output_column),
    )
    return lookup_join(df, lookup, zip_column)


def geolocation_dimension(points: DataFrame) -> DataFrame:
    """Join ``zip_positions`` to the most frequent city and state spelling for each zip prefix."""
    fields = ["city", "state"]
    unpivoted = points.unpivot(ZIP, fields, "field", "value").where("value != ''")
    value_counts = unpivoted.groupBy(ZIP, "field", "value").count()
    sort_key = F.struct(-F.col("count"), "value")
    modes = value_counts.groupBy(ZIP).agg(
        *(_min_field_value(field, sort_key)["value"].alias(field) for field in fields)
    )
    return zip_positions(points).join(modes, ZIP, "left")


def _min_field_value(field: str, value: Column) -> Column:
    """Return an aggregate expression for the minimum ``value`` over the unpivoted rows of ``field``."""
    return F.min(F.when(F.col("field") == field, value))
