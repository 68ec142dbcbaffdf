"""Register Parquet folders as external tables so that SQL clients can query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.stored import StoredTable


class Database:
    """A database of external tables backed by the subfolders of ``folder``.

    The catalog holds only metadata. All methods are idempotent, and none drops anything.
    """

    def __init__(self, folder: Folder, name: str):
        if not name.isidentifier():
            raise ValueError(f"not a plain database name: {name!r}")
        self.spark = folder.spark
        self.folder = folder
        self.name = name

    def create(self) -> None:
        """Create the database if it does not exist. Raise ``ValueError`` if it exists at a different location."""
        location = self.folder.uri()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :location",
            {"location": location},
        )
        registered_location = Folder(
            self.spark, self.spark.catalog.getDatabase(self.name).locationUri
        ).uri()
        if registered_location != location:
            raise ValueError(
                f"database {self.name} already stands for {registered_location}; choose another name"
            )

    def declare(
        self,
        table: str,
        schema: StructType,
        partition: str | None = None,
        path: str | None = None,
    ) -> bool:
        """Create the external table if it does not exist, and return whether it was created.

        ``schema`` must include the ``partition`` column. ``path`` defaults to the subfolder named after the table.
        """
        if self.spark.catalog.tableExists(f"{self.name}.{table}"):
            return False
        folder = Folder(self.spark, path) if path else self.folder.child(table)
        if not path:
            folder.create()
        partition_clause = f"PARTITIONED BY ({partition})" if partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}.{table} ({schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION :location",
            {"location": folder.uri()},
        )
        return True

    def expose(self, name: str, table: StoredTable) -> None:
        """Register the stored table and its partitions, then refresh it so that queries see the current data."""
        self.declare(name, table.scan().schema, table.partition)
        if table.partition:
            self.add_partitions(name)
        self.spark.catalog.refreshTable(f"{self.name}.{name}")

    def define_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")

    def add_partitions(self, table: str) -> None:
        """Register partitions that exist in storage but are missing from the catalog."""
        self.spark.sql(f"MSCK REPAIR TABLE {self.name}.{table} ADD PARTITIONS")

    def read(self, table: str) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(f"{self.name}.{table}")
