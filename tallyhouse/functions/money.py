"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.times import as_column

AMOUNT = "decimal(20,2)"
RATE = "decimal(20,4)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def to_cents(amount: Column | str) -> Column:
    """Convert to integer cents. Spark sums these in place, whereas a decimal sum allocates an object per row."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents back to a decimal amount."""
    return (cents.cast("decimal(20,0)") * Decimal("0.01")).cast(AMOUNT)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(AMOUNT)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide to four decimal places, rounding half away from zero. Return null if ``denominator`` is 0.

    Decimal division already rounds its result, so double rounding can incorrectly round up a value just below the
    midpoint. Integer division of the scaled operands rounds only once.
    """
    numerator = as_column(numerator).cast(AMOUNT)
    denominator = as_column(denominator).cast(AMOUNT)
    rounding_offset = F.when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    scaled_ratio = F.when(
        denominator != 0,
        F.call_function("div", numerator * 20_000 + rounding_offset, denominator * 2),
    )
    return (scaled_ratio.cast("decimal(20,0)") / 10_000).cast(RATE)
