"""A flat folder of Parquet exports that can be used in place of the raw zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import apply_defaults
from tallyhouse.sources.schemas import (
    COLUMNS,
    CSV_RECORDS,
    ORDER_UPDATES,
    SEED,
    text_schema,
)

# Cutover from the historical export to the order feed, and the default as-of time for reports.
EXPORTED_AT = datetime(2018, 4, 1)


class Exports:
    """Access to the ``raw_<table>.parquet`` source tables, the seed, the order feed and manually submitted records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder

    def read(self, table: str) -> DataFrame:
        """Read a source table with all columns as strings."""
        return self._read(f"raw_{table}", text_schema(table))

    def create(self, table: str, df: DataFrame) -> None:
        """Write a source table, failing if it already exists."""
        df.select(*COLUMNS[table]).write.parquet(self.path(table))

    def path(self, table: str) -> str:
        return f"{self.folder}/raw_{table}.parquet"

    def seed(self) -> DataFrame:
        """Read the category translation seed table."""
        return self._read(SEED, text_schema(SEED))

    def order_updates(self) -> DataFrame:
        """Read the order update feed."""
        return self._read("order_updates", ORDER_UPDATES)

    def csv_records(self, table: str) -> DataFrame:
        """Return ``record_id`` and ``record_text`` of the manually submitted CSV records for ``table``."""
        return (
            self._read("csv_records", CSV_RECORDS)
            .where(F.col("source_table") == table)
            .drop("source_table")
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
