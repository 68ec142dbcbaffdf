"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query returns one row per input row, usually with digests instead of texts and token ids, so that runs or
implementations can be compared cheaply. Vocabulary files are read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.byte_bpe import with_bpe_ids, with_decoded_bytes
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.embeddings import find_similar_vectors
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.warc import WarcArchive
from tallyhouse.session import apply_defaults
from tallyhouse.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

# Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.7

# Remove all duplicate lines, plus any blank lines inside duplicate runs of three or more lines.
LINE_SETTINGS = {"min_lines": 3, "single_lines": True}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the evaluation fold, one of ``n_folds``. Rows with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train the classifier on 75% of the labels, holding out the rest for evaluation."""
    return QualityClassifier.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out(4))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word runs seen in earlier documents; return total and removed word counts and a digest of the rest."""
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r" \s+|[\t-\r]\s*", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    stored = TokenStore.write(
        docs, output_dir, vocabulary_path(WORD_TOKENIZER), end_id=1
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle SimHash and its connected component's min id (Hamming distance <= 4)."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines; return each document's total and removed line counts and remaining text."""
    deduped = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), **LINE_SETTINGS
    )
    return deduped.select("doc_id", "n_lines", "n_removed_lines", "text")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label neighbour count (cosine >= 0.98), connected component and ``kept`` flag."""
    components = find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and self-attention models trained on 6 of 7 folds."""
    held_out = is_held_out(7)
    scored = score_documents(
        read_table(spark, data_dir, "documents"),
        ~held_out,
        vocabulary_path(WORD_TOKENIZER),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks_path = vocabulary_path(BYTE_RANKS)
    decoded = with_decoded_bytes(
        with_bpe_ids(read_table(spark, data_dir, "documents"), ranks_path), ranks_path
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted class and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_classifier(docs, data_dir).with_scores(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read back each payload's size and digest, plus the original response for revisits."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = scratch_path(spark, "warc")
    records = WarcArchive.write(
        pages, output_dir, datetime.now(UTC), min_revisit_bytes=1000
    ).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10-gram benchmark overlap per document: total and matched word counts, matched item count and digest."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )
