"""Registry of warehouse models, with their inputs and data quality checks.

To add a model, write a function that takes DataFrames and returns a DataFrame, then register it here after its
inputs and after the parent tables of its relationship checks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.rules import (
    ORDER_STATUSES,
    PAYMENT_TYPES,
    CUSTOMER_UNIQUE_ID_COL,
    REVIEW_SCORES,
)
from tallyhouse.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)
from tallyhouse.plans import customers, dimensions, facts, monthly, rollups, staging
from tallyhouse.sources.schemas import SEED

HISTORY = "scd_customers"

# Merge keys for each incremental model.
FACT_KEYS = {"fct_orders": ["order_id"], "fct_order_items": rollups.ITEM_KEY}

_LAYERS = {"stg": "staging", "int": "intermediate", "scd": "snapshots"}


@dataclass(frozen=True)
class Model:
    """A model definition. ``plan`` takes the tables named in ``inputs``; the seed is loaded and has no plan."""

    name: str
    plan: Callable[..., DataFrame] | None
    inputs: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()

    @property
    def layer(self) -> str:
        return (
            "seed"
            if self.plan is None
            else _LAYERS.get(self.name.split("_")[0], "marts")
        )

    @property
    def is_stored(self) -> bool:
        """Whether the model is stored. Staging and rollups stay lazy to allow partition and column pruning."""
        return self.layer not in ("staging", "intermediate")


def _key(column: str) -> tuple[Check, ...]:
    return Unique(column), NotNull(column)


_IN_BUILD_ORDER = (
    Model(SEED, None),
    Model(
        "stg_customers",
        staging.customers,
        ("raw_customers",),
        (*_key("customer_id"), NotNull(CUSTOMER_UNIQUE_ID_COL)),
    ),
    Model("stg_products", staging.products, ("raw_products", SEED), _key("product_id")),
    Model("stg_sellers", staging.sellers, ("raw_sellers",), _key("seller_id")),
    Model(
        "stg_orders",
        staging.orders,
        ("raw_orders",),
        (
            *_key("order_id"),
            NotNull("customer_id"),
            Relationship("customer_id", "stg_customers"),
            AcceptedValues("order_status", ORDER_STATUSES),
        ),
    ),
    Model(
        "stg_order_items",
        staging.order_items,
        ("raw_order_items",),
        (
            UniqueCombination(rollups.ITEM_KEY),
            NotNull("order_id"),
            Relationship("order_id", "stg_orders"),
            AcceptedRange("price", 0),
        ),
    ),
    Model(
        "stg_order_payments",
        staging.order_payments,
        ("raw_order_payments",),
        (NotNull("order_id"), AcceptedValues("payment_type", PAYMENT_TYPES)),
    ),
    Model(
        "stg_order_reviews",
        staging.order_reviews,
        ("raw_order_reviews",),
        (AcceptedValues("review_score", REVIEW_SCORES),),
    ),
    Model("int_order_items_agg", rollups.items_per_order, ("stg_order_items",)),
    Model(
        "int_order_payments_agg", rollups.payments_per_order, ("stg_order_payments",)
    ),
    Model(
        "int_order_reviews_dedup",
        rollups.latest_review_per_order,
        ("stg_order_reviews",),
    ),
    Model(HISTORY, customers.representatives, ("stg_customers",)),
    Model(
        "dim_customers",
        customers.customer_dimension,
        (HISTORY,),
        _key(CUSTOMER_UNIQUE_ID_COL),
    ),
    Model(
        "dim_products",
        dimensions.product_dimension,
        ("stg_products",),
        _key("product_id"),
    ),
    Model(
        "dim_sellers", dimensions.seller_dimension, ("stg_sellers",), _key("seller_id")
    ),
    Model("dim_dates", dimensions.date_dimension, ("stg_orders",), _key("date_day")),
    Model(
        "fct_orders",
        facts.order_fact,
        (
            "stg_orders",
            "stg_customers",
            "int_order_items_agg",
            "int_order_payments_agg",
            "int_order_reviews_dedup",
        ),
        (
            *_key("order_id"),
            NotNull(CUSTOMER_UNIQUE_ID_COL),
            NotNull("order_status"),
            AcceptedRange("gmv", 0),
        ),
    ),
    Model(
        "fct_order_items",
        facts.item_fact,
        ("stg_order_items", "stg_orders"),
        (
            UniqueCombination(rollups.ITEM_KEY),
            Relationship("product_id", "dim_products"),
            Relationship("seller_id", "dim_sellers"),
        ),
    ),
    Model("mart_monthly_gmv", monthly.monthly_gmv, ("fct_orders",), _key("year_month")),
)

MODELS = {model.name: model for model in _IN_BUILD_ORDER}
