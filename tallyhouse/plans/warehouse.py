"""Warehouse storage layout, catalog registration and helpers for opening a data directory."""

from __future__ import annotations

import uuid
from functools import partial
from string import Template

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.rules import CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL
from tallyhouse.operators.history import HistoryTable, first_versions
from tallyhouse.plans.models import FACT_KEYS, HISTORY, MODELS
from tallyhouse.plans.sql_views import VIEWS
from tallyhouse.plans.star import Reader, Star
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.exports import EXPORTED_AT, Exports
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.raw_zone import RawZone
from tallyhouse.sources.schemas import RAW_TABLES, SEED, text_schema
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.stored import MonthlyTable, StoredTable


class Warehouse:
    """A root directory with the raw zone under ``raw/`` and each stored model under ``<layer>/<model>``.

    ``root`` defaults to a new directory in the cluster's shared scratch space. If ``exports`` is set, models are
    built from that directory instead of the raw zone. Each layer is a catalog database whose name starts with
    ``prefix``, so that several warehouses can share one catalog. Pass ``prefix=None`` to derive it from the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        prefix: str | None = "",
        exports: str | None = None,
    ):
        self.spark = spark
        self.root = root or scratch_path(spark, "warehouse")
        self.prefix = (
            f"w{uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex}_"
            if prefix is None
            else prefix
        )
        self.raw = RawZone(spark, f"{self.root}/raw", f"{self.prefix}raw")
        self._sources = Exports(spark, exports) if exports else self.raw
        self._tables: dict[str, StoredTable] = {}
        self._databases: dict[str, Database] = {}

    def table(self, name: str) -> StoredTable:
        """Return the stored table for a model."""
        if name not in self._tables:
            factories = {
                HISTORY: partial(HistoryTable, key=CUSTOMER_UNIQUE_ID_COL),
                **dict.fromkeys(FACT_KEYS, by_purchase_month),
            }
            self._tables[name] = factories.get(name, StoredTable)(
                self.spark, f"{self.root}/{MODELS[name].layer}/{name}"
            )
        return self._tables[name]

    def star(self) -> Star:
        """Return a star schema of stored models and lazy staging over the raw zone. Files are listed on first use."""
        stored_readers = {
            name: self.table(name).read
            for name, model in MODELS.items()
            if model.is_stored
        }
        return Star({**_raw_readers(self._sources), **stored_readers})

    def catalog_name(self, name: str) -> str:
        """Return a table's qualified name, e.g. ``raw.orders``, ``staging.stg_orders`` or ``marts.fct_orders``."""
        return self.prefix + (
            f"{MODELS[name].layer}.{name}"
            if name in MODELS
            else name.replace("_", ".", 1)
        )

    def by_name(self, name: str) -> DataFrame:
        """Read a table through the catalog, as SQL clients do."""
        return self.spark.table(self.catalog_name(name))

    def database(self, layer: str) -> Database:
        """Return the layer's database, creating it if it does not exist."""
        if layer not in self._databases:
            database = Database(
                Folder(self.spark, f"{self.root}/{layer}"), self.prefix + layer
            )
            database.create()
            self._databases[layer] = database
        return self._databases[layer]

    def expose_sources(self) -> None:
        """Register the raw tables missing from the catalog, including all data ingested into them so far."""
        if self._sources is self.raw:
            self.raw.sync(self.raw.declare())
            return
        for table in RAW_TABLES:
            self.database("raw").declare(
                table, text_schema(table), path=self._sources.path(table)
            )

    def expose(self, name: str) -> None:
        """Register or refresh a model in the catalog: as a table if stored, otherwise as a view over its inputs."""
        model = MODELS[name]
        if model.is_stored:
            self.database(model.layer).expose(name, self.table(name))
        else:
            inputs = {source: self.catalog_name(source) for source in model.inputs}
            self.database(model.layer).define_view(
                name, Template(VIEWS[name]).substitute(inputs)
            )

    def expose_models(self) -> None:
        """Register all sources and built models. Jobs do this themselves; use it for a catalog they did not run in."""
        self.expose_sources()
        missing = {
            name
            for name, model in MODELS.items()
            if model.is_stored and not self.table(name).exists()
        }
        for name, model in MODELS.items():
            if name not in missing and (
                model.is_stored or missing.isdisjoint(model.inputs)
            ):
                self.expose(name)


def by_purchase_month(spark: SparkSession, path: str) -> MonthlyTable:
    """Return a table partitioned by purchase month, the layout used for fact tables."""
    return MonthlyTable(spark, path, by=PURCHASED_AT_COL, partition="purchase_month")


def is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    return Folder(spark, data_dir).has("raw")


def open_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the star schema of a built warehouse, or plan all models lazily from an ``Exports`` directory."""
    if is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).star()
    exports = Exports(spark, data_dir)
    star = Star({**_raw_readers(exports), SEED: exports.seed})
    return star.reading(
        **{HISTORY: lambda: first_versions(star.plan(HISTORY), EXPORTED_AT)}
    )


def _raw_readers(sources: RawZone | Exports) -> dict[str, Reader]:
    readers = {f"raw_{table}": partial(sources.read, table) for table in RAW_TABLES}
    return {**readers, "raw_order_updates": sources.order_updates}
