"""The star schema as a lazy mapping from table name to DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.plans.models import MODELS
from tallyhouse.sources.schemas import DAILY_TABLES, INGESTION_DATE, RELATED_KEYS

Reader = Callable[[], DataFrame]


class Star(Mapping[str, DataFrame]):
    """A lazy table mapping. Each table is loaded by its reader if it has one, and otherwise built from its inputs."""

    def __init__(self, readers: Mapping[str, Reader]):
        self._readers = dict(readers)
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = (
                self._readers[name]() if name in self._readers else self.plan(name)
            )
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._readers or name in MODELS

    def __iter__(self) -> Iterator[str]:
        return iter({**self._readers, **MODELS})

    def __len__(self) -> int:
        return len({**self._readers, **MODELS})

    def plan(self, name: str) -> DataFrame:
        """Compute a model from its inputs, whether or not it is stored."""
        model = MODELS[name]
        return model.plan(*(self[source] for source in model.inputs))

    def reading(self, **readers: Reader) -> Star:
        """Return a copy with the given reader overrides. Tables from the other readers are reused, not reopened."""
        return Star(
            {
                **{name: partial(self.__getitem__, name) for name in self._readers},
                **readers,
            }
        )

    def of_days(self, partition_filter: Column) -> Star:
        """Return a star schema limited to the raw ``ingestion_date`` partitions matching ``partition_filter``.

        Related rows are partitioned by their order's ingestion date. Flat exports and orders with feed updates
        applied have no such column, so in those cases the star schema is returned unfiltered.
        """
        if INGESTION_DATE not in self["raw_orders"].columns:
            return self

        def prune_partitions(name: str) -> DataFrame:
            return self[name].where(partition_filter)

        return self.reading(
            **{
                f"raw_{table}": partial(prune_partitions, f"raw_{table}")
                for table in DAILY_TABLES
            }
        )

    def of_orders(self, orders: DataFrame) -> Star:
        """Return a star schema limited to the given staged orders, filtering related rows before aggregation."""

        def filter_related(table: str, key: str) -> DataFrame:
            return filter_by_keys(self[table], orders, key)

        readers = {
            f"stg_{table}": partial(filter_related, f"stg_{table}", key)
            for table, key in RELATED_KEYS.items()
        }
        return self.reading(stg_orders=lambda: orders, **readers)
