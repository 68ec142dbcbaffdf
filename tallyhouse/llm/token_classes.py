"""The second factor of a class-based language model: the probability of a token given its class.

The attention model predicts one of a few classes. Within a class, the token depends mostly on spelling, so it is
estimated from bigram counts with Witten-Bell smoothing (Witten and Bell, 1991). Each frequent token has a dedicated
slot (a row and column of the bigram table). The rest share one slot per class, in proportion to their unigram counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import run_starts, unpack
from tallyhouse.llm.fitting import tree_sum
from tallyhouse.llm.subwords import append_eos
from tallyhouse.llm.tasks import BatchIterator, iter_chunks


@dataclass(frozen=True)
class TokenClasses:
    """A within-class bigram model. The last id, after the tokenizer's vocabulary, serves as both BOS and EOS."""

    class_of: np.ndarray
    slot_of: np.ndarray
    log2_share_of_slot: np.ndarray
    # log2 P(slot | class, previous slot), indexed by [previous slot, slot].
    log2_share_of_class: np.ndarray

    @property
    def end_id(self) -> int:
        return len(self.class_of) - 1

    @classmethod
    def fit(
        cls, encoded: DataFrame, counts: np.ndarray, class_of: np.ndarray, top_k: int
    ) -> TokenClasses:
        """Fit on all bigrams in ``ids``. The ``top_k`` tokens with the highest ``counts`` get dedicated slots."""
        ranks = np.argsort(-counts, kind="stable").argsort()
        slot_keys = np.where(ranks < top_k, ranks, top_k + class_of)
        _, first_token_ids, slot_of = np.unique(
            slot_keys, return_index=True, return_inverse=True
        )
        slot_of = slot_of.astype(np.int32)
        slots = len(first_token_ids)
        bigram_counts = tree_sum(
            encoded.select("ids"),
            partial(_count_pairs, slot_of=slot_of, slots=slots),
            slots**2,
        )
        slot_counts = np.bincount(slot_of, counts)
        probs = _smoothed_probabilities(
            bigram_counts.reshape(slots, slots), slot_counts, class_of[first_token_ids]
        )
        return cls(
            class_of,
            slot_of,
            np.log2(counts / slot_counts[slot_of]),
            np.log2(probs, dtype=np.float32),
        )

    def log2_shares(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's log2 probability within its class. Every text in ``ids`` must end with the EOS id."""
        bigram_indices = _pairs(self.slot_of.take(ids), len(self.log2_share_of_class))
        return self.log2_share_of_slot.take(ids) + self.log2_share_of_class.take(
            bigram_indices
        )


def get_id_dtype(end_id: int) -> np.dtype:
    """Return the smallest dtype that fits the token ids, since the packed ids are read several times."""
    return np.min_scalar_type(end_id)


def count_tokens(encoded: DataFrame, end_id: int) -> np.ndarray:
    """Count each token in the ``ids`` column, with add-one smoothing to avoid zero probabilities."""
    return (
        tree_sum(encoded.select("ids"), partial(_count_ids, end_id=end_id), end_id + 1)
        + 1
    )


def assign_token_classes(
    counts: np.ndarray, kinds: np.ndarray, max_classes: int
) -> np.ndarray:
    """Bin tokens, sorted by kind and descending count, into at most ``max_classes`` classes of similar total count."""
    order = np.lexsort([-counts, kinds])
    bins = (
        (np.cumsum(counts[order]) - counts[order])
        * max(max_classes - len(set(kinds)) + 1, 1)
        // counts.sum()
    )
    class_of = np.empty(len(counts), np.int64)
    class_of[order] = np.cumsum(run_starts(bins, kinds[order])) - 1
    return class_of


def _count_ids(batches: BatchIterator, end_id: int) -> np.ndarray:
    counts = np.zeros(end_id + 1, np.int64)
    for chunk in iter_chunks(batches, "ids"):
        counts += np.bincount(
            unpack(chunk["ids"], get_id_dtype(end_id))[0], minlength=len(counts)
        )
        counts[end_id] += len(chunk)
    return counts


def _count_pairs(batches: BatchIterator, slot_of: np.ndarray, slots: int) -> np.ndarray:
    counts = np.zeros(slots**2, np.int64)
    end_id = len(slot_of) - 1
    for chunk in iter_chunks(batches, "ids"):
        ids, _ = append_eos(*unpack(chunk["ids"], get_id_dtype(end_id)), end_id)
        np.add.at(counts, _pairs(slot_of.take(ids), slots), 1)
    return counts


def _pairs(slot_ids: np.ndarray, slots: int) -> np.ndarray:
    """Return each token's flat index in the bigram table. The final EOS wraps around to be the first text's BOS."""
    return np.roll(slot_ids, 1) * slots + slot_ids


def _smoothed_probabilities(
    bigram_counts: np.ndarray, slot_counts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Apply Witten-Bell smoothing per class: more distinct successors give more weight to the unigram distribution."""
    membership = np.eye(classes.max() + 1)[classes]
    totals = (bigram_counts @ membership)[:, classes]
    backoff_weight = ((bigram_counts > 0) @ membership)[:, classes] + 1
    return (
        bigram_counts
        + backoff_weight * slot_counts / np.bincount(classes, slot_counts)[classes]
    ) / (totals + backoff_weight)
