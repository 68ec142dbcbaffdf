"""Language-model scoring with a small causal self-attention model, trained on the corpus itself.

The output uses a class-factored softmax (Goodman, 2001): attention predicts the next token's class, and the token's
probability within that class comes from the counts in ``token_classes``. Each token therefore needs a softmax over the
classes rather than the vocabulary, and the probabilities still sum to one.

Training runs for one epoch, split into a few stages. In each stage, all tasks start from the same weights and train on
their own partition of the stage's documents, and their weight updates are averaged. The early stages are short, so
that the tasks converge on a shared representation before they train independently for longer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import attention
from tallyhouse.llm.arrays import row_indices, concat_ranges, unpack
from tallyhouse.llm.documents import doc_key, text_bytes, join_doc_results
from tallyhouse.llm.fitting import Adam, tree_sum
from tallyhouse.llm.subwords import append_eos, with_subword_ids, word_end_mask
from tallyhouse.llm.tasks import BatchIterator, iter_chunks, with_computed_columns
from tallyhouse.llm.token_classes import (
    TokenClasses,
    assign_token_classes,
    get_id_dtype,
    count_tokens,
)
from tallyhouse.llm.unigram import unigram_scores
from tallyhouse.sources.scratch import materialize

_BATCHES_PER_GROUP = 32


@dataclass(frozen=True)
class ModelShape:
    width: int = 16
    classes: int = 64
    # A window has ``context`` tokens. The first ``overlap`` are shared with the previous window and are context only.
    context: int = 32
    overlap: int = 8
    # Number of tokens with a dedicated row and column in the within-class probability table.
    own_slots: int = 1024

    def __post_init__(self):
        if self.width % 2 or not 0 <= self.overlap < self.context:
            raise ValueError(
                "the width must be even, and the overlap shorter than the context"
            )


@dataclass(frozen=True)
class TrainingSchedule:
    # Each stage's relative share of the documents, and its learning rate.
    stages: tuple[tuple[int, float], ...] = (
        (1, 0.02),
        (3, 0.02),
        (8, 0.01),
        (20, 0.003),
    )
    batch_tokens: int = 2048
    seed: int = 0

    def stage(self, key: Column) -> Column:
        """Assign each row to a stage by hashing ``key``."""
        stage_by_bucket = [
            stage_idx
            for stage_idx, (share, _) in enumerate(self.stages)
            for _ in range(share)
        ]
        return F.get(
            F.lit(stage_by_bucket), F.pmod(F.hash(key), F.lit(len(stage_by_bucket)))
        )


class WindowBatch(NamedTuple):
    """A batch of windows: text indices, input tokens, next-token targets after the overlap, and a valid-target mask."""

    texts: np.ndarray
    tokens: np.ndarray
    following: np.ndarray
    counted: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A class-factored language model. Its size depends on the vocabulary and model shape, not on the corpus size."""

    shape: ModelShape
    tokens: TokenClasses
    weights: attention.Weights

    @classmethod
    def fit(
        cls,
        encoded: DataFrame,
        token_types: np.ndarray,
        shape: ModelShape = ModelShape(),
        schedule: TrainingSchedule = TrainingSchedule(),
    ) -> LanguageModel:
        """Train on every row's ``ids``, packed with the dtype from ``get_id_dtype``, in the row's assigned ``stage``.

        ``token_types`` maps each tokenizer id to a small integer. Tokens of different types never share a class.
        """
        counts = count_tokens(encoded, end_id=len(token_types))
        class_of = assign_token_classes(
            counts, np.append(token_types, -1), shape.classes
        )
        class_priors = np.bincount(class_of, counts) / counts.sum()
        weights = attention.init_weights(
            len(counts), shape.context, shape.width, class_priors, schedule.seed
        )
        model = cls(
            shape, TokenClasses.fit(encoded, counts, class_of, shape.own_slots), weights
        )
        for stage, (_, rate) in enumerate(schedule.stages):
            model = model._trained(
                encoded.where(F.col("stage") == stage).select("ids"), rate, schedule
            )
        return model

    def _trained(
        self, encoded: DataFrame, rate: float, schedule: TrainingSchedule
    ) -> LanguageModel:
        broadcast_model = encoded.sparkSession.sparkContext.broadcast(self)
        end_offsets = np.cumsum([array.size for array in self.weights.values()])
        totals = tree_sum(
            encoded,
            partial(_descend, model=broadcast_model, rate=rate, schedule=schedule),
            end_offsets[-1] + 1,
        )
        broadcast_model.destroy()
        deltas = np.split((totals / max(totals[-1], 1)).astype(np.float32), end_offsets)
        updated_weights = {
            name: old + delta.reshape(old.shape)
            for (name, old), delta in zip(self.weights.items(), deltas)
        }
        return replace(self, weights=updated_weights)

    def with_scores(self, encoded: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of ``ids``, and the token count ``n_subwords``. Both include EOS."""
        model = encoded.sparkSession.sparkContext.broadcast(self)
        scored = with_computed_columns(
            encoded,
            lambda ids: {"score": model.value.score(ids)},
            "score double",
            ids=F.col("ids"),
        )
        return scored.withColumn(
            "n_subwords",
            F.floor(F.length("ids") / get_id_dtype(self.tokens.end_id).itemsize) + 1,
        )

    def score(self, packed_ids: pa.BinaryArray, batch_tokens: int = 6144) -> np.ndarray:
        class_of = self.tokens.class_of
        eos_id = self.tokens.end_id
        ids, offsets = append_eos(*unpack(packed_ids, get_id_dtype(eos_id)), eos_id)
        total = np.add.reduceat(self.tokens.log2_shares(ids), offsets[:-1])
        for batch in iter_window_batches(
            ids, offsets, self.shape.context, self.shape.overlap, batch_tokens
        ):
            log_probs = attention.log2_probabilities(
                self.weights, batch.tokens, class_of.take(batch.following)
            )
            np.add.at(
                total,
                batch.texts,
                np.einsum("wt,wt->w", log_probs, batch.counted, dtype=np.float64),
            )
        return total * math.log10(2)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    tokenizer_path: str,
    shape: ModelShape = ModelShape(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    Adds the model's ``score`` and ``n_subwords``, plus the ``unigram_scores`` columns as a baseline. Null text is
    treated as empty, so only its EOS token is scored. Rows with a null condition are excluded from training, and
    training rows are not deduplicated. With no training rows, the model keeps its initial weights and is nearly uniform.
    """
    texts = docs.select(
        doc_key().alias("doc"),
        is_training.alias("is_training"),
        text_bytes().alias("text"),
    )
    baseline = materialize(
        unigram_scores(texts.drop("is_training"), texts.where("is_training"))
    )
    stage = F.when(F.col("is_training"), schedule.stage(F.col("doc"))).alias("stage")
    token_types = word_end_mask(Tokenizer.from_file(tokenizer_path))
    encoded = with_subword_ids(
        texts, tokenizer_path, get_id_dtype(len(token_types))
    ).select("doc", "ids", stage)
    encoded = materialize(encoded, partition="stage")
    model = LanguageModel.fit(
        encoded.dropna(subset="stage"), token_types, shape, schedule
    )
    scores = (
        model.with_scores(encoded)
        .groupBy("doc", "n_subwords")
        .agg(F.min("score").alias("score"))
    )
    return join_doc_results(docs, baseline.join(scores, "doc"))


def iter_window_batches(
    ids: np.ndarray,
    offsets: np.ndarray,
    context: int,
    overlap: int,
    batch_tokens: int,
    rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows over EOS-terminated texts, with each token a target in exactly one window.

    A text's first window is left-padded with EOS ids. A window that extends past the end of its text contains tokens
    from the next text, which causal attention hides from the earlier positions.
    """
    lengths = np.diff(offsets)
    stride = context - overlap
    eos_id = ids[-1]
    window_counts = -(-lengths // stride)
    batch_size = -(-batch_tokens // stride)
    text_indices = row_indices(window_counts)
    starts = concat_ranges(0, window_counts) * stride
    padded = np.pad(
        np.insert(ids, np.repeat(offsets[:-1], overlap), eos_id),
        (1, context),
        constant_values=eos_id,
    )
    windows = sliding_window_view(padded, context + 1)
    order = rng.permutation(len(text_indices)) if rng else np.arange(len(text_indices))
    for group_start in range(0, len(order), _BATCHES_PER_GROUP * batch_size):
        text_idx, start = (
            column[order[group_start : group_start + _BATCHES_PER_GROUP * batch_size]]
            for column in (text_indices, starts)
        )
        group_windows = windows[offsets[text_idx] + overlap * text_idx + start]
        target_mask = np.arange(stride) < (lengths[text_idx] - start)[:, None]
        columns = (
            text_idx,
            group_windows[:, :-1].copy(),
            group_windows[:, overlap + 1 :].astype(np.intp),
            target_mask,
        )
        for row in range(0, len(text_idx), batch_size):
            yield WindowBatch(*(column[row : row + batch_size] for column in columns))


def _descend(
    batches: BatchIterator,
    model: Broadcast[LanguageModel],
    rate: float,
    schedule: TrainingSchedule,
) -> np.ndarray:
    """Train on one partition. Return the flattened weight deltas scaled by its token count, followed by that count."""
    initial_model = model.value
    rng = np.random.default_rng(schedule.seed)
    n_tokens = 0
    weights = {name: array.copy() for name, array in initial_model.weights.items()}
    optimiser = Adam(weights, sparse="embedding")
    class_of = initial_model.tokens.class_of
    eos_id = initial_model.tokens.end_id
    for chunk in iter_chunks(batches, "ids"):
        ids, offsets = append_eos(*unpack(chunk["ids"], get_id_dtype(eos_id)), eos_id)
        n_tokens += len(ids)
        for batch in iter_window_batches(
            ids,
            offsets,
            initial_model.shape.context,
            initial_model.shape.overlap,
            schedule.batch_tokens,
            rng,
        ):
            gradients, embedding_rows = attention.gradients(
                weights, batch.tokens, class_of.take(batch.following), batch.counted
            )
            optimiser.step(gradients, rate, embedding_rows)
    return (
        np.concatenate(
            [
                *(
                    (weights[name] - old).ravel()
                    for name, old in initial_model.weights.items()
                ),
                [1.0],
            ]
        )
        * n_tokens
    )
