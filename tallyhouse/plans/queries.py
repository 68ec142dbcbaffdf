"""Standalone queries that compute each model from a data directory.

Queries that store their model write it to ``warehouse_dir`` (a new scratch warehouse by default) and return the
stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import ADDRESS_COLS, PURCHASED_AT_COL
from tallyhouse.functions.times import month_label, time_literal
from tallyhouse.operators.history import snapshot
from tallyhouse.plans import customers, dimensions, incremental, monthly, staging
from tallyhouse.plans.models import HISTORY
from tallyhouse.plans.warehouse import Warehouse, by_purchase_month, open_star
from tallyhouse.sources.exports import EXPORTED_AT
from tallyhouse.sources.schemas import COLUMNS
from tallyhouse.sources.scratch import materialize, scratch_path, scratch_table

# Default customer snapshot times: every six months, plus the export time.
SNAPSHOT_TIMES = (datetime(2017, 7, 1), datetime(2018, 1, 1), EXPORTED_AT)

# Default inclusive ingestion date cutoff for each fact refresh: the feed's first three days, then the whole feed.
REFRESH_DAYS = (date(2018, 4, 3), date.max)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order rows with their five timestamp columns parsed.

    Rows are not filtered or deduplicated, so the checks see the source as is. Date-only values parse as midnight,
    empty strings become null, and any other invalid timestamp fails the job.
    """
    return open_star(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw item rows with the item number, shipping limit and amounts parsed.

    Amounts are rounded to cents. An empty or malformed numeric value fails the job instead of becoming a null that
    would silently lower GMV.
    """
    return open_star(spark, data_dir)["stg_order_items"]


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw payment rows with the sequence number, installments and amount parsed.

    Payments have no unique key, so all rows are kept. An empty or malformed numeric value fails the job.
    """
    return open_star(spark, data_dir)["stg_order_payments"]


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw review rows with the score and timestamps parsed and empty comments set to null.

    Out-of-range scores are kept for the checks to report, and comment text is not trimmed or normalized.
    """
    return open_star(spark, data_dir)["stg_order_reviews"]


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw customer rows with the per-order customer ID, unique customer ID and address."""
    return open_star(spark, data_dir)["stg_customers"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with their English category and parsed weight and dimensions."""
    return open_star(spark, data_dir)["stg_products"]


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sellers with their addresses."""
    return open_star(spark, data_dir)["stg_sellers"]


def int_order_items_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item counts, price, freight and value by ``order_id``, including IDs with no matching order.

    Duplicate items count once. If the price or freight is null for every item, its sum and the order value are null.
    """
    return open_star(spark, data_dir)["int_order_items_agg"]


def int_order_payments_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by ``order_id`` into total paid, maximum installments and primary payment type.

    Rows are not deduplicated, since two identical payments may both be valid. The primary type is that of the
    largest single payment; ties go to the type that sorts last.
    """
    return open_star(spark, data_dir)["int_order_payments_agg"]


def int_order_reviews_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order, so that an order with multiple reviews has one score."""
    return open_star(spark, data_dir)["int_order_reviews_dedup"]


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate noisy address points into one position, city and state per zip prefix.

    The position is the median of the distinct points with in-range coordinates. City and state use the most
    frequent spelling; ties go to the one that sorts first.
    """
    points = dimensions.address_points(open_star(spark, data_dir)["raw_geolocation"])
    return dimensions.geolocation_dimension(materialize(points))


def customer_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unique customer, as used for history snapshots.

    The row with the smallest ``customer_id`` is selected, which is not necessarily the latest.
    """
    return customers.representatives(open_star(spark, data_dir)["stg_customers"])


def scd_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: Sequence[datetime] = SNAPSHOT_TIMES,
) -> DataFrame:
    """Merge a snapshot into the SCD Type 2 address history at each of ``times``, using only earlier purchases.

    Returns one row per version. A change in zip prefix, city or state closes the customer's current version and
    opens a new one, so that past orders can still be reported under the address in effect at the time.
    """
    table = Warehouse(spark, warehouse_dir).table(HISTORY)
    with scratch_table(_load_purchases(spark, data_dir)) as purchases:
        for as_of in times:
            prior_purchases = purchases.where(
                F.col(PURCHASED_AT_COL) < time_literal(as_of)
            )
            snapshot(
                table, customers.representatives(prior_purchases), ADDRESS_COLS, as_of
            )
    return table.read()


def customer_history_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and store the address history that daily snapshots would have recorded.

    A backfill takes only one snapshot, so it misses intermediate address changes. This recovers them in one pass,
    and later snapshots continue from the result.
    """
    table = Warehouse(spark, warehouse_dir).table(HISTORY)
    table.replace(customers.daily_history(_load_purchases(spark, data_dir)))
    return table.read()


def orders_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's address in the daily history as of the purchase time.

    Returns one row per order with a purchase time and a known customer. ``address_differs`` flags orders shipped
    to a different address, such as gifts.
    """
    purchases = materialize(_load_purchases(spark, data_dir))
    return customers.join_address_history(purchases, customers.daily_history(purchases))


def fct_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = REFRESH_DAYS,
) -> DataFrame:
    """Build the order fact from the export, then refresh it from the update feed as of each date in ``days``.

    Each refresh recomputes and upserts the orders in the lookback window, measured from the latest stored purchase.
    Changes to older orders are skipped; ``lookback_missed_orders`` lists them.
    """
    return _refresh_from_feed(
        Warehouse(spark, warehouse_dir), data_dir, "fct_orders", days
    )


def fct_order_items_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = REFRESH_DAYS,
) -> DataFrame:
    """Build the item fact from the export, then refresh it from the update feed as of each date in ``days``.

    The lookback is measured from this table's own latest purchase, so it catches up automatically if a run stopped
    after writing the order fact. Items are never deleted.
    """
    return _refresh_from_feed(
        Warehouse(spark, warehouse_dir), data_dir, "fct_order_items", days
    )


def lookback_missed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's late-arriving orders and status changes that fall outside the order fact's lookback window.

    ``effect`` is ``missing`` for an order that would never be inserted, and ``stale`` for one whose status would
    remain out of date.
    """
    star = open_star(spark, data_dir)
    return incremental.missed_by_lookback(
        star["fct_orders"], staging.cast_columns(star["raw_order_updates"], "orders")
    )


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    star = open_star(spark, data_dir)
    return customers.purchases(star["stg_orders"], star["stg_customers"])


def _refresh_from_feed(
    warehouse: Warehouse, data_dir: str, fact_name: str, days: Sequence[date]
) -> DataFrame:
    star = open_star(warehouse.spark, data_dir)
    table = warehouse.table(fact_name)
    table.recover()
    if not table.exists():
        incremental.refresh_fact(table, fact_name, star)
    for day in days:
        incremental.refresh_fact(table, fact_name, incremental.with_updates(star, day))
    return table.read()
