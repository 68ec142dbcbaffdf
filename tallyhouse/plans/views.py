"""Star schema filters and dimension lookups shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL, is_sale
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.star import Star


def filter_dated(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null purchase time."""
    return df.where(F.col(PURCHASED_AT_COL).isNotNull())


def orders_with_known_buyer(star: Star) -> DataFrame:
    """Return the order fact rows with a non-null unique customer ID."""
    return star["fct_orders"].where(F.col(CUSTOMER_UNIQUE_ID_COL).isNotNull())


def sold_items(star: Star) -> DataFrame:
    """Return the item fact rows whose order counts as a sale."""
    return star["fct_order_items"].where(is_sale())


def with_category(df: DataFrame, star: Star) -> DataFrame:
    """Add ``product_category``, null for an unknown product."""
    return lookup_join(
        df, star["dim_products"].select("product_id", "product_category"), "product_id"
    )


def with_seller_state(df: DataFrame, star: Star) -> DataFrame:
    """Add ``seller_state``, null for an unknown seller."""
    return lookup_join(
        df, star["dim_sellers"].select("seller_id", "seller_state"), "seller_id"
    )
