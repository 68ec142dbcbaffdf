"""Deduplication of redelivered rows in a stream.

Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a producer that keeps resending one row
would overload a single task. Using an aggregation avoids this skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, however far apart its duplicates arrive. Requires ``update`` output mode.

    Partial aggregation combines duplicates before the shuffle. Each batch has its own timestamp, which is stable across
    retries, so a row is new if all its occurrences share the same batch timestamp.
    """
    batch_time = F.col("_batch_time")
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
