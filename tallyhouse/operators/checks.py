"""Data-quality checks on any table. A check lists its violations and passes if there are none.

Nulls violate only ``NotNull``, though ``UniqueCombination`` groups them like any other value.

Every check follows the same steps: filter the relevant rows, count them per group, and evaluate each group. That lets
``count_failures`` run all checks of a table in one scan and one shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero

Tables = Mapping[str, DataFrame]

ROW_COUNT = "row_count"
_CHECK = "_check"
_IS_PARENT = "_is_parent"
_HAS_PARENT = "_has_parent"


class Check(ABC):
    """A data-quality rule for a DataFrame. Rules that involve another table look it up by name in ``tables``."""

    name: ClassVar[str]
    column: str

    @property
    def groups_by(self) -> Sequence[str]:
        return [self.column]

    def concerns(self) -> Column:
        """Return a predicate selecting the rows this check evaluates."""
        return F.col(self.column).isNotNull()

    @abstractmethod
    def failures(self) -> Column:
        """Return the failure count for one group of selected rows."""

    def violations(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        """Return the failing values with their ``row_count``."""
        return self._groups(df).where(self.failures() > 0)

    def _groups(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self.concerns())
            .groupBy(*self.groups_by)
            .agg(F.count("*").alias(ROW_COUNT))
        )


class RowCheck(Check):
    """A row-level rule. Its ``concerns`` predicate selects only the failing rows."""

    groups_by = ()

    def failures(self) -> Column:
        return F.col(ROW_COUNT)

    def violations(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        """Return the failing rows."""
        return df.where(self.concerns())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Values must not be null."""

    name = "not_null"
    column: str

    def concerns(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Values must be at least ``minimum``."""

    name = "accepted_range"
    column: str
    minimum: int | Decimal

    def concerns(self) -> Column:
        return F.col(self.column) < self.minimum


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Values must be in ``values``. Each distinct invalid value is one failure, regardless of its row count."""

    name = "accepted_values"
    column: str
    values: Sequence[str] | Sequence[int]

    def concerns(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failures(self) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Unique(Check):
    """Values must be unique. Each duplicated value is one failure."""

    name = "unique"
    column: str

    def failures(self) -> Column:
        return _duplicate_flag()


@dataclass(frozen=True)
class UniqueCombination(Check):
    """The combination of ``columns`` must be unique. Each duplicated combination is one failure."""

    name = "unique_combination"
    columns: Sequence[str]

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    @property
    def groups_by(self) -> Sequence[str]:
        return self.columns

    def concerns(self) -> Column:
        return F.lit(True)

    def failures(self) -> Column:
        return _duplicate_flag()


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity: values must exist in column ``field`` (default: ``column``) of the table ``parent``.

    Each orphan row is one failure.
    """

    name = "relationships"
    column: str
    parent: str
    field: str | None = None

    def failures(self) -> Column:
        return F.when(~F.col(_HAS_PARENT), F.col(ROW_COUNT))

    def violations(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return self._groups(df).join(
            self.parent_keys(tables).distinct(), self.column, "left_anti"
        )

    def parent_keys(self, tables: Tables) -> DataFrame:
        return tables[self.parent].select(
            F.col(self.field or self.column).alias(self.column)
        )


def count_failures(
    df: DataFrame, checks: Sequence[Check], tables: Tables | None = None
) -> DataFrame:
    """Return one row per check with ``column_name``, ``check_name`` and ``failures``.

    Parent keys are unioned into the same aggregation to avoid a join. Partial aggregation before the shuffle
    prevents hot keys from causing skew.
    """
    check_rows = _explode_by_check(df, checks)
    group_keys = check_rows.columns
    check_rows = check_rows.withColumn(_IS_PARENT, F.lit(False))
    for index, check in enumerate(checks):
        if isinstance(check, Relationship):
            parent_rows = check.parent_keys(tables).withColumns(
                {_CHECK: F.lit(index), _IS_PARENT: F.lit(True)}
            )
            check_rows = check_rows.unionByName(parent_rows, allowMissingColumns=True)
    groups = check_rows.groupBy(*group_keys).agg(
        F.count_if(~F.col(_IS_PARENT)).alias(ROW_COUNT),
        F.bool_or(_IS_PARENT).alias(_HAS_PARENT),
    )
    results = (
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            coalesce_zero(
                F.sum(F.when(F.col(_CHECK) == index, check.failures()))
            ).alias("failures"),
        )
        for index, check in enumerate(checks)
    )
    return groups.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _explode_by_check(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Emit each row once per applicable check, with the check's index and nulls in columns it does not group by."""
    checks_by_column: dict[str, list[int]] = {}
    for index, check in enumerate(checks):
        for column in check.groups_by:
            checks_by_column.setdefault(column, []).append(index)
    applicable_checks = F.array(
        *(F.when(check.concerns(), index) for index, check in enumerate(checks))
    )
    group_keys = (
        F.when(F.col(_CHECK).isin(indices), F.col(column)).alias(column)
        for column, indices in checks_by_column.items()
    )
    return (
        df.withColumn(_CHECK, F.explode(applicable_checks))
        .dropna(subset=_CHECK)
        .select(_CHECK, *group_keys)
    )


def _duplicate_flag() -> Column:
    return (F.col(ROW_COUNT) > 1).cast("int")
