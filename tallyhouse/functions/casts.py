"""Strict casts for source string columns.

Spark's built-in casts are too permissive (``'2017'`` as a timestamp, ``' 1e3'`` as a decimal), and whether they fail
depends on ANSI mode. Each format here enforces an explicit pattern and behaves the same in every session.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TextFormat:
    """The source system's string format for a data type. Methods take the name of a string column."""

    sql_type: str
    pattern: str
    empty_is_null: bool = False

    def is_malformed(self, column: str) -> Column:
        """Return true for exactly the values on which ``cast`` would fail."""
        return F.expr(
            f"NOT ({self._missing(column)}) AND {self._parsed(column)} IS NULL"
        )

    def cast(self, column: str) -> Column:
        """Cast to ``sql_type``. Malformed input fails the job with the column name and value in the error."""
        return F.expr(self.sql(column))

    def sql(self, column: str) -> str:
        """Return the ``cast`` expression as a SQL string."""
        error_expr = f"raise_error(concat('{column} is not a valid {self.sql_type}: <', `{column}`, '>'))"
        return f"if({self._missing(column)}, NULL, coalesce({self._parsed(column)}, {error_expr}))"

    def _parsed(self, column: str) -> str:
        return rf"if(`{column}` RLIKE r'\A{self.pattern}\z', try_cast(`{column}` AS {self.sql_type}), NULL)"

    def _missing(self, column: str) -> str:
        return f"`{column}` IS NULL" + (
            f" OR `{column}` = ''" if self.empty_is_null else ""
        )


TIME = TextFormat(
    "timestamp_ntz", r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?", empty_is_null=True
)
INTEGER = TextFormat("int", r"-?\d+")
OPTIONAL_INTEGER = replace(INTEGER, empty_is_null=True)
MONEY = TextFormat("decimal(10,2)", r"-?\d+(?:\.\d+)?")
DEGREES = replace(MONEY, sql_type="double", empty_is_null=True)
