"""Single source of truth for business rules. Expressions use the warehouse's standard column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT, coalesce_zero

# Accepted values from the source system.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# Orders in these statuses generate no revenue.
NON_SALE_STATUSES = ("canceled", "unavailable")
LOW_SCORES = (1, 2)

# Number of days before a fact table's latest purchase that an incremental refresh recomputes.
LOOKBACK_DAYS = 3

# Order lifecycle timestamp columns.
PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
SHIPPED_AT_COL = "order_delivered_carrier_date"
DELIVERED_AT_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

# ``customer_id`` is issued per order; this column identifies the customer across orders.
CUSTOMER_UNIQUE_ID_COL = "customer_unique_id"
ADDRESS_COLS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def is_sale() -> Column:
    """Return whether the order status is non-null and not in ``NON_SALE_STATUSES``."""
    return F.col("order_status").isNotNull() & ~F.col("order_status").isin(
        *NON_SALE_STATUSES
    )


def is_canceled() -> Column:
    """Return whether the order is canceled. Unavailable orders are excluded, though they also generate no revenue."""
    return F.col("order_status").eqNullSafe("canceled")


def gmv(order_value: Column | str) -> Column:
    """Return gross merchandise value (items plus freight), or 0 if the order is not a sale or its value is null."""
    return coalesce_zero(F.when(is_sale(), coalesce_zero(order_value))).cast(AMOUNT)


def is_late_delivery() -> Column:
    """Return whether delivery was after the estimate: null if undelivered, false if delivered with no estimate."""
    delivered_at = F.col(DELIVERED_AT_COL)
    return F.when(
        delivered_at.isNotNull(),
        (delivered_at > F.col(ESTIMATED_DELIVERY_COL)).eqNullSafe(True),
    )


def item_total_value() -> Column:
    """Return price plus freight for one unit, or null if either is null."""
    return F.col("price") + F.col("freight_value")


def valid_score() -> Column:
    """Return the review score, or null if it is out of range."""
    return F.when(F.col("review_score").isin(*REVIEW_SCORES), F.col("review_score"))


def is_low_score() -> Column:
    """Return whether the review score is low, or null if it is missing or out of range."""
    return valid_score().isin(*LOW_SCORES)
