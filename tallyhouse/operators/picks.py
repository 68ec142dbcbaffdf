"""Select one row per key. Partial aggregation before the shuffle prevents hot keys from causing skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's row with the largest ``order_cols``. Nulls sort lowest; the remaining columns break ties."""
    return _select_row_per_key(F.max, df, keys, order_cols)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's row with the smallest ``order_cols``. Nulls sort lowest; the remaining columns break ties."""
    return _select_row_per_key(F.min, df, keys, order_cols)


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with equal keys are exact duplicates.

    Also grouping by the string columns gives the same result but leaves only fixed-width values to aggregate, so Spark
    uses hash rather than sort aggregation. String columns then cannot be pruned, so pass only those that are needed.
    """
    return df.dropDuplicates(
        [name for name, dtype in df.dtypes if name in keys or dtype == "string"]
    )


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    columns = df.columns
    other_cols = [name for name in columns if name not in (*keys, *order_cols)]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_cols, *other_cols)).alias("picked")
    )
    return selected.select(
        *(name if name in keys else f"picked.{name}" for name in columns)
    )
