"""Exact quantiles per group.

Spark's ``percentile`` and ``median`` hold all values of a group in one task's memory. These functions compute
value frequencies first and then locate the target ranks using ``with_window_measures``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.operators.windows import GroupSum, RunningSum, with_window_measures


def distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> GroupedData:
    """Build each key's frequency distribution of non-null values, for ``.agg`` with this module's aggregates."""
    non_null_rows = df.where(F.col(value_col).isNotNull())
    counts = non_null_rows.groupBy(*keys, F.col(value_col).alias("_value")).agg(
        F.count("*").alias("_copies")
    )
    cumulative_counts = with_window_measures(
        counts,
        keys,
        ["_value"],
        _through=RunningSum("_copies"),
        _size=GroupSum("_copies"),
    )
    return cumulative_counts.groupBy(*keys)


def size() -> Column:
    """Return the number of values."""
    return F.sum("_copies")


def mean() -> Column:
    """Return the mean as a double."""
    return F.sum(F.col("_value").cast("double") * F.col("_copies")) / size()


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: the value at position ``ceil(n * percent / 100)`` in ascending order."""
    return F.min(
        F.when(F.col("_through") * 100 >= F.col("_size") * percent, F.col("_value"))
    )


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        F.when(F.col("_through") * 2 > F.col("_size"), F.col("_value"))
    )
    return (percentile(50) + upper_median) / 2
