"""Staging: cast raw strings to typed columns. No rows are dropped or merged, and malformed values fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.casts import (
    DEGREES,
    INTEGER,
    MONEY,
    OPTIONAL_INTEGER,
    TIME,
    TextFormat,
)
from tallyhouse.functions.rules import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    SHIPPED_AT_COL,
    PURCHASED_AT_COL,
)
from tallyhouse.sources.schemas import COLUMNS

PRODUCT_SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
COMMENTS = ("review_comment_title", "review_comment_message")

# Columns to cast in each source table. All others remain strings, so zip prefixes keep their leading zeros.
TEXT_FORMS: dict[str, dict[str, TextFormat]] = {
    "orders": dict.fromkeys(
        (
            PURCHASED_AT_COL,
            APPROVED_AT_COL,
            SHIPPED_AT_COL,
            DELIVERED_AT_COL,
            ESTIMATED_DELIVERY_COL,
        ),
        TIME,
    ),
    "order_items": {
        "order_item_id": INTEGER,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "order_payments": {
        "payment_sequential": INTEGER,
        "payment_installments": INTEGER,
        "payment_value": MONEY,
    },
    "order_reviews": {
        "review_score": INTEGER,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    "products": dict.fromkeys(PRODUCT_SIZES, OPTIONAL_INTEGER),
    "geolocation": {"geolocation_lat": DEGREES, "geolocation_lng": DEGREES},
}


def cast_columns(raw: DataFrame, table: str) -> DataFrame:
    """Cast the table's columns listed in ``TEXT_FORMS``. Other columns pass through unchanged."""
    return raw.withColumns(
        {
            name: text_format.cast(name)
            for name, text_format in TEXT_FORMS[table].items()
        }
    )


def staging_expression(table: str, column: str) -> str:
    """Return the SQL expression that stages a column. Empty comments become null; other strings are unchanged."""
    if text_format := TEXT_FORMS.get(table, {}).get(column):
        return f"{text_format.sql(column)} AS {column}"
    return f"nullif({column}, '') AS {column}" if column in COMMENTS else column


def staging_expressions(table: str) -> list[str]:
    return [staging_expression(table, column) for column in COLUMNS[table]]


def orders(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*staging_expressions("orders"))


def order_items(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*staging_expressions("order_items"))


def order_payments(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*staging_expressions("order_payments"))


def order_reviews(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*staging_expressions("order_reviews"))


def customers(raw: DataFrame) -> DataFrame:
    return raw.select(*COLUMNS["customers"])


def sellers(raw: DataFrame) -> DataFrame:
    return raw.select(*COLUMNS["sellers"])


def products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Stage products and add the English category, falling back to the original name if there is no translation."""
    english_column = "product_category_name_english"
    return (
        cast_columns(raw, "products")
        .join(translation, "product_category_name", "left")
        .withColumn(english_column, F.coalesce(english_column, "product_category_name"))
        .select("product_id", "product_category_name", english_column, *PRODUCT_SIZES)
    )
