"""Complaint analysis: terms in review comments that are associated with low scores."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import NULL_TOKENS
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.rules import is_low_score
from tallyhouse.plans.staging import COMMENTS, cast_columns
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize
from tallyhouse.workers import ship_package

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, low-score review count and lift of each word in the review comments.

    Lift is the word's low-score rate divided by that of all reviews with a valid score and at least one word. A review
    of several orders counts once. Case and Unicode composition are normalized, but accents are preserved.
    """
    reviews = cast_columns(
        open_star(spark, data_dir)["raw_order_reviews"], "order_reviews"
    )
    reviews = reviews.select("review_id", "review_score", *COMMENTS)
    text = F.concat_ws(
        " ",
        *(F.when(~F.col(name).isin(*NULL_TOKENS), F.col(name)) for name in COMMENTS),
    )
    scored_reviews = reviews.where(is_low_score().isNotNull() & (text != "")).distinct()
    ship_package(spark)
    words = F.array_distinct(
        F.regexp_extract_all(_normalize_text(text), F.lit(_WORD_PATTERN), 0)
    )
    tokenized = materialize(
        scored_reviews.select(is_low_score().alias("is_poor"), words.alias("words"))
    ).where("size(words) > 0")
    low_score_rate = safe_divide(F.count_if("is_poor"), F.count("*"))
    terms = tokenized.select("is_poor", F.explode("words").alias("word")).groupBy(
        "word"
    )
    counts = terms.agg(
        F.count("*").alias("review_count"), F.count_if("is_poor").alias("poor_reviews")
    )
    return counts.withColumn(
        "lift",
        safe_divide(
            safe_divide("poor_reviews", "review_count"),
            tokenized.agg(low_score_rate).scalar(),
        ),
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase and NFC-normalize text. Spark has no built-in NFC normalization, so non-ASCII text uses a Python UDF."""
    non_ascii_text = F.when(F.octet_length(text) > F.length(text), text)
    return F.coalesce(
        F.arrow_udf(_normalize_unicode, "string")(non_ascii_text), F.lower(text)
    )


def _normalize_unicode(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            text and unicodedata.normalize("NFC", text.lower())
            for text in texts.to_pylist()
        ],
        pa.string(),
    )
