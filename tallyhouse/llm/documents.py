"""Document keys, and helpers for joining operator results back to the input rows.

Ids may be null or duplicated, so documents are identified by the composite key ``doc``: the id plus a hash of the
text. Rows with the same key are treated as the same document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join

DOC_KEY_SCHEMA = "doc struct<id: long, text_hash: long>"


def doc_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )


def text_bytes() -> Column:
    return F.col("text").cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and ``text`` cast to binary."""
    return docs.select(doc_key().alias("doc"), text_bytes().alias("text"))


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` (at most one row per ``doc``), adding or replacing columns. Unmatched rows get nulls."""
    return join_lookup(docs, doc_key(), results, "doc")


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Add or replace the non-key columns from the single ``lookup_df`` row whose ``lookup_key`` equals ``key``."""
    join_key = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "found")
    value_cols = [name for name in lookup_df.columns if name != lookup_key]
    packed = lookup_df.select(
        F.col(lookup_key).alias(join_key), F.struct(*value_cols).alias(struct_col)
    )
    joined = lookup_join(df.withColumn(join_key, key), packed, join_key)
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in value_cols}
    ).drop(join_key, struct_col)


def nest_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest the input columns in a ``row`` struct so results cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def restore_columns(docs: DataFrame) -> DataFrame:
    """Restore the columns nested by ``nest_columns``, keeping the current ``text``."""
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
