"""The customer dimension and customer address history.

The source has one customer row per order and no timestamp. A snapshot therefore represents each unique customer
by the row with the smallest ``customer_id``: an arbitrary but deterministic choice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import (
    ADDRESS_COLS,
    CUSTOMER_UNIQUE_ID_COL,
    PURCHASED_AT_COL,
)
from tallyhouse.functions.times import next_midnight, time_literal
from tallyhouse.operators.history import (
    VALID_FROM,
    VALID_TO,
    current_versions,
    join_as_of,
    rebuild_history,
)
from tallyhouse.operators.joins import null_safe_equal
from tallyhouse.operators.picks import least_per_key
from tallyhouse.plans.facts import with_customer

PERSON_COLUMNS = (CUSTOMER_UNIQUE_ID_COL, "customer_id", *ADDRESS_COLS)


def representatives(customers: DataFrame) -> DataFrame:
    """Return the row with the smallest ``customer_id`` for each unique customer."""
    return least_per_key(
        customers.select(*PERSON_COLUMNS).where(
            F.col(CUSTOMER_UNIQUE_ID_COL).isNotNull()
        ),
        [CUSTOMER_UNIQUE_ID_COL],
        ["customer_id"],
    )


def customer_dimension(history: DataFrame) -> DataFrame:
    """Return each customer's current address and the time it became effective."""
    return current_versions(history).select(
        *PERSON_COLUMNS, F.col(VALID_FROM).alias("effective_from")
    )


def with_version_counts(history: DataFrame) -> DataFrame:
    """Return each customer's current address and number of address versions."""
    version_counts = history.groupBy(CUSTOMER_UNIQUE_ID_COL).agg(
        F.count("*").alias("version_count")
    )
    return (
        current_versions(history)
        .select(*PERSON_COLUMNS)
        .join(version_counts, CUSTOMER_UNIQUE_ID_COL)
    )


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return deduplicated orders that have a purchase time and a known customer, with their shipping address."""
    dated_orders = orders.where(F.col(PURCHASED_AT_COL).isNotNull()).dropDuplicates(
        ["order_id"]
    )
    matched_orders = with_customer(dated_orders, customers).where(
        F.col(CUSTOMER_UNIQUE_ID_COL).isNotNull()
    )
    return matched_orders.select("order_id", PURCHASED_AT_COL, *PERSON_COLUMNS)


def daily_history(purchases: DataFrame) -> DataFrame:
    """Rebuild the address history as if a snapshot had been taken every midnight."""
    return _rebuild_address_history(purchases, next_midnight(PURCHASED_AT_COL))


def history_at(purchases: DataFrame, snapshot_times: Sequence[datetime]) -> DataFrame:
    """Rebuild the address history for snapshots at the given times, each including only earlier purchases."""
    cutoffs = [time_literal(snapshot_time) for snapshot_time in sorted(snapshot_times)]
    return _rebuild_address_history(
        purchases,
        F.coalesce(
            *(F.when(F.col(PURCHASED_AT_COL) < cutoff, cutoff) for cutoff in cutoffs)
        ),
    )


def _rebuild_address_history(purchases: DataFrame, first_seen: Column) -> DataFrame:
    address_records = purchases.select(
        *PERSON_COLUMNS, first_seen.alias(VALID_FROM)
    ).where(F.col(VALID_FROM).isNotNull())
    return rebuild_history(
        address_records, CUSTOMER_UNIQUE_ID_COL, ADDRESS_COLS, prefer="customer_id"
    )


def join_address_history(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Join each purchase to the address version valid at the next midnight, flagging shipping address mismatches."""
    orders = purchases.select(
        "order_id",
        CUSTOMER_UNIQUE_ID_COL,
        PURCHASED_AT_COL,
        F.struct(*ADDRESS_COLS).alias("own"),
    )
    return join_as_of(
        orders, history, CUSTOMER_UNIQUE_ID_COL, next_midnight(PURCHASED_AT_COL)
    ).select(
        "order_id",
        CUSTOMER_UNIQUE_ID_COL,
        *(f"version.{name}" for name in (VALID_FROM, *ADDRESS_COLS)),
        F.col(f"version.{VALID_TO}").isNull().alias("is_current"),
        (~null_safe_equal(ADDRESS_COLS, "own", "version")).alias("address_differs"),
    )
