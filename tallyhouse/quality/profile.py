"""Column profiles of the untyped sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.schemas import COLUMNS, DAILY_TABLES


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute missing value counts, exact cardinality, top value frequency and maximum length per string column.

    Every table is scanned once and all columns share one shuffle, to which each task writes each distinct value once.
    """
    value, row_count = F.col("cell"), F.col("rows")
    unpivoted = union_all(
        _unpivot_string_columns(table_name, df) for table_name, df in tables.items()
    )
    value_counts = unpivoted.groupBy("source_table", "column_name", value).agg(
        F.sum(row_count).alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, row_count)))

    return value_counts.groupBy("source_table", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        coalesce_zero(F.max(F.when(value.isNotNull(), row_count))).alias("top_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def _unpivot_string_columns(table_name: str, df: DataFrame) -> DataFrame:
    unpivoted = df.unpivot([], df.columns, "column_name", "cell").withColumn(
        "rows", F.lit(1)
    )
    # Add a zero-count placeholder row per column so that an empty table's columns still appear in the profile.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("rows")
    )
    return unpivoted.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "source_table", F.lit(table_name)
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five daily sources.

    Values are read as raw strings, so a change in the export format shows up here before it fails a cast.
    """
    star = open_star(spark, data_dir)
    return profile_tables(
        {table: star[f"raw_{table}"].select(*COLUMNS[table]) for table in DAILY_TABLES}
    )
