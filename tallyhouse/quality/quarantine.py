"""Validate manually submitted CSV records and quarantine malformed ones so they do not fail the staging casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import cell, fits
from tallyhouse.plans.staging import TEXT_FORMS, cast_columns
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.csv_files import with_fields
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schemas import COLUMNS
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.stored import StoredTable


def validate_records(records: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split ``(record_id, record_text)`` rows into typed rows of ``table`` and invalid raw records with ``faults``.

    A record that cannot be parsed into the table's columns gets a single ``record`` fault. Otherwise each typed
    column is validated against the same text format that staging uses to cast it.
    """
    record_text = F.col("record_text")
    columns = COLUMNS[table]
    fields = F.col("fields")
    tokenized = with_fields(records, "record_text").withColumn(
        "fields", F.when(fits(fields, len(columns)), fields)
    )
    parsed = tokenized.withColumns(
        {name: cell(fields, index) for index, name in enumerate(columns)}
    )
    errors = [
        F.when(fields.isNull(), _error_struct("record", record_text)),
        *(
            F.when(text_format.is_malformed(name), _error_struct(name, F.col(name)))
            for name, text_format in TEXT_FORMS[table].items()
        ),
    ]
    is_valid = F.coalesce(*errors).isNull()
    accepted = cast_columns(parsed.where(is_valid), table).select("record_id", *columns)
    return accepted, parsed.where(~is_valid).select(
        "record_id", record_text, F.array_compact(F.array(*errors)).alias("faults")
    )


def _error_struct(column: str, value: Column) -> Column:
    return F.struct(F.lit(column).alias("column_name"), value.alias("bad_value"))


def cast_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "order_items",
) -> DataFrame:
    """Write a table's manually submitted records to ``accepted`` and ``quarantined``, and return the errors found."""
    output_dir = output_dir or scratch_path(spark, "quarantine")
    outputs = dict(
        zip(
            ("accepted", "quarantined"),
            validate_records(Exports(spark, data_dir).csv_records(table), table),
        )
    )
    output_tables = {
        name: StoredTable(spark, f"{output_dir}/{name}") for name in outputs
    }
    run_in_parallel(
        spark, lambda name: output_tables[name].replace(outputs[name]), outputs
    )
    return output_tables["quarantined"].read().select("record_id", F.inline("faults"))
