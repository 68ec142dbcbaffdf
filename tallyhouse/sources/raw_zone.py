"""The raw zone: all-string Parquet under ``<root>/<table>/ingestion_date=<day>``, and its catalog tables."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import apply_defaults, run_in_parallel
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.schemas import (
    DAILY_TABLES,
    FEED_TABLE,
    INGESTION_DATE,
    ORDER_UPDATES,
    RAW_TABLES,
    text_schema,
)

# Sentinel partition date for static tables, which are loaded only once.
BOOTSTRAP_DATE = "1900-01-01"


class RawZone:
    """Ingested source data. Jobs read it by path; ``declare`` and ``sync`` register it as ``<database>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "raw"):
        self.spark = apply_defaults(spark)
        self.root = Folder(spark, root)
        self.database = Database(self.root, database)

    def write(self, table: str, df: DataFrame) -> int:
        """Overwrite only the date partitions present in ``df`` and return the number of rows written."""
        observation = Observation()
        (
            df.select(*_cast_to_schema(table))
            .observe(observation, F.count("*").alias("rows"))
            .write.options(partitionOverwriteMode="dynamic", compression="snappy")
            .parquet(self.path(table), mode="overwrite", partitionBy=INGESTION_DATE)
        )
        return observation.get["rows"]

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to their ingestion date partitions."""
        # Use a random attempt ID: with a shared one, the commit would also publish task output from an earlier failed job.
        (
            df.select(*_cast_to_schema(table))
            .write.option("mapreduce.job.application.attempt.id", secrets.randbits(30))
            .parquet(
                self.path(table),
                mode="append",
                partitionBy=INGESTION_DATE,
                compression="snappy",
            )
        )

    def read(self, table: str) -> DataFrame:
        """Read all ingested rows with their ``ingestion_date``. The result is empty if the table does not exist yet."""
        paths = [self.path(table)] if self.root.has(table) else []
        return self.spark.read.schema(_schema(table)).parquet(*paths)

    def order_updates(self) -> DataFrame:
        """Read the ingested order update feed."""
        return self.read(FEED_TABLE)

    def path(self, table: str) -> str:
        return f"{self.root.path}/{table}"

    def declare(self, tables: Iterable[str] = RAW_TABLES) -> list[str]:
        """Create the database and its external tables if they do not exist, and return the names of the new tables."""
        self.database.create()
        return [
            table
            for table in tables
            if self.database.declare(table, _schema(table), partition=INGESTION_DATE)
        ]

    def sync(self, tables: Iterable[str] = DAILY_TABLES) -> None:
        """Add newly ingested partitions to the registered tables. Existing partitions are never dropped."""
        run_in_parallel(self.spark, self.database.add_partitions, tables)

    def expose(self, tables: Iterable[str]) -> None:
        """Register ``tables`` and their partitions in the catalog so that they can be queried by name."""
        tables = list(tables)
        self.declare(tables)
        self.sync(tables)


def _cast_to_schema(table: str) -> list[Column]:
    return [F.col(field.name).cast(field.dataType) for field in _schema(table)]


def _schema(table: str) -> StructType:
    return (
        ORDER_UPDATES
        if table == FEED_TABLE
        else text_schema(table).add(INGESTION_DATE, "string")
    )
