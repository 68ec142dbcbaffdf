"""Structured Streaming file sources for incoming Parquet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import FEED_TABLE, ORDER_UPDATES, text_schema

FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a source table or ``order_updates`` as a stream from ``path`` and its subfolders."""
    schema = ORDER_UPDATES if table == FEED_TABLE else text_schema(table)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)
