"""Freshness checks for the order source. They are reported separately from the build and never block it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import PURCHASED_AT_COL
from tallyhouse.functions.times import seconds_between, time_literal
from tallyhouse.plans.warehouse import open_star

WARN_AFTER = timedelta(hours=36)
ERROR_AFTER = timedelta(hours=72)

# Default evaluation times: the morning after the export, and both sides of each threshold.
EVALUATION_TIMES = (
    datetime(2018, 4, 1, 6, 0, 0),
    datetime(2018, 4, 2, 11, 59, 59),
    datetime(2018, 4, 2, 12, 0, 0),
    datetime(2018, 4, 3, 23, 59, 59),
    datetime(2018, 4, 4, 0, 0, 0),
)


def check_freshness(
    df: DataFrame,
    loaded_at_col: str,
    evaluation_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the latest row's age and a ``pass``, ``warn`` or ``error`` status at each evaluation time.

    The status is ``error`` if no row has a timestamp.
    """
    latest_load = df.agg(F.max(loaded_at_col).alias("max_loaded_at"))
    age = seconds_between("max_loaded_at", "as_of")
    status = (
        F.when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    evaluations = latest_load.select(
        F.explode(F.array(*map(time_literal, evaluation_times))).alias("as_of"),
        "max_loaded_at",
    )
    return evaluations.withColumns({"age_seconds": age, "status": status})


def dq_source_freshness(
    spark: SparkSession,
    data_dir: str,
    evaluation_times: Sequence[datetime] = EVALUATION_TIMES,
) -> DataFrame:
    """Check the age of the order source's latest purchase at each evaluation time to detect a stalled export."""
    return check_freshness(
        open_star(spark, data_dir)["stg_orders"], PURCHASED_AT_COL, evaluation_times
    )
