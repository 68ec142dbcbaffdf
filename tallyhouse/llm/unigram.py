"""A word-level unigram model with add-one smoothing, used as a baseline for learned language models."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import row_indices
from tallyhouse.llm.documents import DOC_KEY_SCHEMA
from tallyhouse.llm.tasks import BatchIterator, iter_chunks, map_batches
from tallyhouse.llm.words import TokenizedWords, hash_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_CHUNK_BYTES = 4 * 2**20
_MAX_PENDING_COUNTS = 2**20

# The empty word represents the EOS token.
_EOS_HASH = hash_values([b""]).view(np.int64).item()


def unigram_scores(
    texts: DataFrame, train_texts: DataFrame, max_broadcast_words: int = 2**21
) -> DataFrame:
    """Score keyed ``texts`` using the word counts in ``train_texts``.

    Returns ``doc, n_tokens, n_known, train_tokens, base_score``. Tokens are whitespace-separated, ASCII-lowercased
    words, plus one EOS token per text. ``base_score`` sums ``log10((c + 1) / (N + V + 1))``, where ``c`` is the token's
    training count, ``N`` the total number of training tokens and ``V`` the vocabulary size.

    All words are counted, keyed by their 64-bit hashes. Words with a relative frequency above
    ``1 / max_broadcast_words`` are broadcast, which limits the broadcast to ``max_broadcast_words`` entries. The
    remaining words are joined, and none of them is a hot key in the training set.
    """
    partial_counts = map_batches(
        train_texts.select("text"), _count_words, "word long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    totals = counts.agg(
        F.sum("count"),
        F.count("*"),
        F.sum(F.when(F.col("word") == _EOS_HASH, F.col("count"))),
    ).first()
    n_train_tokens, vocab_size, eos_count = (total or 0 for total in totals)

    is_common = F.col("count") > n_train_tokens // max_broadcast_words
    common = texts.sparkSession.sparkContext.broadcast(
        counts.where(is_common).toArrow().combine_chunks()
    )
    schema = (
        f"{DOC_KEY_SCHEMA}, n_tokens long, known long, logs double, rare array<long>"
    )
    scored = map_batches(
        texts, partial(_score_common_words, common=common, ends=eos_count), schema
    )
    # Key rare words by a row id, which is smaller to shuffle than ``doc`` and much faster to group by.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Use an outer join so that Spark never broadcasts the left side: its size estimate ignores the explode.
    rare = lookup_join(
        scored.select("row", F.explode("rare").alias("word")),
        counts.where(~is_common),
        "word",
    )
    rare = rare.groupBy("row").agg(
        F.count("count").alias("rare_known"), F.sum(F.log1p("count")).alias("rare_logs")
    )
    log_likelihood = (
        F.col("logs")
        + F.zeroifnull("rare_logs")
        - F.col("n_tokens") * math.log(n_train_tokens + vocab_size + 1)
    )
    grouped = scored.join(rare, "row", "left").groupBy("doc", "n_tokens")
    return grouped.agg(
        F.min(F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        F.min(log_likelihood / math.log(10)).alias("base_score"),
    )


def _hash_vocabulary(words: TokenizedWords) -> np.ndarray:
    return hash_values(words.vocabulary.to_numpy(zero_copy_only=False)).view(np.int64)


def _count_words(batches: BatchIterator) -> BatchIterator:
    """Yield partial word counts, merging and flushing the buffer whenever it exceeds ``_MAX_PENDING_COUNTS`` rows."""
    pending = []
    for chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        words = TokenizedWords(chunk["text"], lower=True)
        hashes = np.append(_hash_vocabulary(words), _EOS_HASH)
        counts = np.append(np.bincount(words.ids), len(chunk))
        pending.append(pa.table({"word": hashes, "count": counts}))
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield from _merge_counts(pending)
            pending = []
    if pending:
        yield from _merge_counts(pending)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(counts)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"}).to_batches()


def _score_common_words(
    batches: BatchIterator, common: Broadcast[pa.Table], ends: int
) -> BatchIterator:
    """Sum ``ln(count + 1)`` over each text's common words and EOS into ``logs``, and list its ``rare`` word hashes.

    ``ends`` is the number of EOS tokens in the training set.
    """
    log_counts = np.append(np.log1p(common.value["count"].to_numpy()), 0)
    for chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        words = TokenizedWords(chunk["text"], lower=True)
        hashes = _hash_vocabulary(words)
        common_indices = (
            pc.index_in(hashes, common.value["word"])
            .fill_null(-1)
            .to_numpy()
            .take(words.ids)
        )
        rare_positions = np.flatnonzero(common_indices < 0)
        rare_offsets = rare_positions.searchsorted(words.offsets)
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_tokens": words.counts + 1,
                "known": words.counts - np.diff(rare_offsets) + (ends > 0),
                "logs": np.bincount(
                    row_indices(words.counts),
                    log_counts.take(common_indices),
                    len(chunk),
                )
                + math.log1p(ends),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets.astype(np.int32),
                    hashes.take(words.ids.take(rare_positions)),
                ),
            }
        )
