"""Reports on the declared data quality checks: failure counts and the failing rows or values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT
from tallyhouse.functions.rules import CUSTOMER_UNIQUE_ID_COL
from tallyhouse.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    count_failures,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.models import MODELS
from tallyhouse.plans.rollups import ITEM_KEY
from tallyhouse.plans.star import Star
from tallyhouse.plans.warehouse import open_star


def layer_report(star: Star, layer: str) -> DataFrame:
    """Return one row per check on the layer's models, with its failure count. All checks run even if some fail."""
    failure_counts = union_all(
        count_failures(star[name], model.checks, star).select(
            F.lit(name).alias("model_name"), "*"
        )
        for name, model in MODELS.items()
        if model.layer == layer and model.checks
    )
    return failure_counts.withColumn("passed", F.col("failures") == 0)


def dq_staging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each check on the staging models.

    ``failures`` counts failing rows for ``not_null``, ``accepted_range`` and ``relationships``, and failing
    values for the other checks.
    """
    return layer_report(open_star(spark, data_dir), "staging")


def dq_marts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each check on the fact tables, the dimensions and the monthly mart.

    The fact tables are deduplicated, so any failure here has propagated past staging and affects published metrics.
    """
    return layer_report(open_star(spark, data_dir), "marts")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of orders and customers with a null customer ID, unique customer ID or order status.

    One row per check and failing row, to trace a failed check back to the source.
    """
    checks = [
        ("stg_orders", NotNull("customer_id")),
        ("stg_customers", NotNull(CUSTOMER_UNIQUE_ID_COL)),
        ("fct_orders", NotNull(CUSTOMER_UNIQUE_ID_COL)),
        ("fct_orders", NotNull("order_status")),
    ]

    def get_detail_columns(model: str, check: Check) -> list[Column]:
        return [
            F.col("customer_id" if model == "stg_customers" else "order_id").alias(
                "row_id"
            )
        ]

    return _violations(open_star(spark, data_dir), checks, get_detail_columns)


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the staging models with their row counts, including exact duplicate rows."""

    def get_detail_columns(model: str, check: Check) -> list[Column]:
        return [F.col(check.column).alias("key_value"), F.col("row_count")]

    return _violations(
        open_star(spark, data_dir),
        _get_declared_checks(Unique, layers=["staging"]),
        get_detail_columns,
    )


def dq_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item and payment sequence numbers that are duplicated within an order."""
    checks = [
        ("stg_order_items", UniqueCombination(ITEM_KEY)),
        ("stg_order_payments", UniqueCombination(["order_id", "payment_sequential"])),
    ]

    def get_detail_columns(model: str, check: UniqueCombination) -> list[Column]:
        return [
            F.col("order_id"),
            F.col(check.columns[1]).alias("sequence_no"),
            F.col("row_count"),
        ]

    return _violations(open_star(spark, data_dir), checks, get_detail_columns).drop(
        "column_name"
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses, payment types and review scores that are not among the accepted values."""

    def get_detail_columns(model: str, check: Check) -> list[Column]:
        return [
            F.col(check.column).cast("string").alias("bad_value"),
            F.col("row_count"),
        ]

    return _violations(
        open_star(spark, data_dir),
        _get_declared_checks(AcceptedValues),
        get_detail_columns,
    )


def dq_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with a negative price and orders with a negative GMV."""

    def get_detail_columns(model: str, check: Check) -> list[Column]:
        item_id = (
            F.col("order_item_id")
            if model == "stg_order_items"
            else F.lit(None).cast("int")
        )
        return [
            F.col("order_id"),
            item_id.alias("order_item_id"),
            F.col(check.column).cast(AMOUNT).alias("bad_value"),
        ]

    return _violations(
        open_star(spark, data_dir),
        _get_declared_checks(AcceptedRange),
        get_detail_columns,
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned customer, order, product and seller foreign keys with their row counts."""

    def get_detail_columns(model: str, check: Check) -> list[Column]:
        return [F.col(check.column).alias("missing_value"), F.col("row_count")]

    return _violations(
        open_star(spark, data_dir),
        _get_declared_checks(Relationship),
        get_detail_columns,
    )


def _get_declared_checks(
    check_type: type[Check], layers: Sequence[str] = ("staging", "marts")
) -> list[tuple[str, Check]]:
    models = (model for model in MODELS.values() if model.layer in layers)
    return [
        (model.name, check)
        for model in models
        for check in model.checks
        if isinstance(check, check_type)
    ]


def _violations(
    star: Star,
    checks: Iterable[tuple[str, Check]],
    get_detail_columns: Callable[..., list[Column]],
) -> DataFrame:
    return union_all(
        check.violations(star[model], star).select(
            F.lit(model).alias("model_name"),
            F.lit(check.column).alias("column_name"),
            *get_detail_columns(model, check),
        )
        for model, check in checks
    )
