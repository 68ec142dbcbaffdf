"""Convert raw documents to token IDs: filter by quality, deduplicate lines and documents, decontaminate, tokenize.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage processes
the full output of the previous stage, and all but the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.byte_bpe import with_bpe_ids, with_decoded_bytes
from tallyhouse.llm.decontamination import without_contaminated
from tallyhouse.llm.documents import restore_columns, nest_columns, text_bytes
from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.queries import (
    BYTE_RANKS,
    LINE_SETTINGS,
    MIN_QUALITY,
    fit_quality_classifier,
    read_table,
    vocabulary_path,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import apply_defaults
from tallyhouse.sources.scratch import ScratchChain, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null text is scored as an empty string.

    If there are no labelled documents to train on, all documents are dropped.
    """
    scored_df = fit_quality_classifier(docs, sf_dir).with_scores(nest_columns(docs))
    return restore_columns(scored_df.where(F.col("score") >= MIN_QUALITY))


def remove_repeated_runs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and sequences of lines, keeping the first occurrence, and update ``n_chars``.

    Documents left blank are dropped. Those that were already blank or null, or have a null ID, pass through unchanged.
    """
    apply_defaults(spark)
    has_removed_lines = F.col("n_removed_lines") > 0
    deduped_df = remove_repeated_lines(nest_columns(docs), **LINE_SETTINGS).where(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return restore_columns(deduped_df)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per SimHash cluster. Texts without words form one cluster."""
    apply_defaults(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with packed byte-level BPE ``ids`` and their count, ``n_tokens``. Null text has no tokens.

    The ``round_trips`` column indicates whether decoding the IDs reproduces the original bytes.
    """
    ranks_path = vocabulary_path(BYTE_RANKS)
    decoded_df = with_decoded_bytes(with_bpe_ids(docs, ranks_path), ranks_path)
    round_trips = F.col("decoded") == F.coalesce(text_bytes(), F.lit(b""))
    return decoded_df.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_runs),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet and then freeing earlier scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    stage_outputs = ScratchChain()
    for _, stage in STAGES:
        with scratch_scope():
            docs = stage_outputs.advance(stage(spark, docs, sf_dir))
    return docs
