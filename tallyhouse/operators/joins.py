"""Joins and unions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 2**31 - 1


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one row per join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A table just
    grouped by the join key does not: Spark reuses that partitioning, and the hot key stays in one task. This
    ``coalesce`` merges no partitions, but discards the known partitioning. A small table is still broadcast based
    on its runtime size, and the join is still eliminated when none of its columns are used.
    """
    return df.join(lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), on, how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``keys_df``. Duplicates on either side cause neither fan-out nor skew."""
    return lookup_join(df, keys_df.select(key).distinct(), key, "left_semi")


def null_safe_equal(columns: Sequence[str], left: str, right: str) -> Column:
    """Return a null-safe equality predicate on ``columns`` of two aliased tables or two struct columns."""
    conditions = (
        F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}")) for name in columns
    )
    return reduce(operator.and_, conditions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
