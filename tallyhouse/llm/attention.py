"""Single-layer causal self-attention (Vaswani et al., 2017) in NumPy, predicting the class of each next token.

With a single full-width head, the query and key projections fuse into one matrix, and the value projection can be
applied after the attention-weighted sum. Keys and values are then the embeddings themselves, so context-only tokens
in a window add almost no cost. Logits are in base 2.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import run_starts

Weights = dict[str, np.ndarray]

# Sums of exponentials within this factor of 1 have neither overflowed nor lost precision to underflow.
_SAFE_FACTOR = 2.0**90


class _ForwardPass(NamedTuple):
    """Activations from a forward pass. ``attention`` and ``odds`` are unnormalized softmax numerators."""

    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_sums: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    odds_sums: np.ndarray


def init_weights(
    vocabulary: int, context: int, width: int, class_shares: np.ndarray, seed: int
) -> Weights:
    """Initialize small random weights so that the predicted class probabilities start close to ``class_shares``."""
    rng = np.random.default_rng(seed)
    std = 0.5 * width**-0.5
    weights = {
        "embedding": rng.normal(0, 0.1, (vocabulary, width)),
        "position": rng.normal(0, 0.1, (context, width)),
        "query": rng.normal(0, std, (width, width)),
        "value": rng.normal(0, std, (width, width)),
        "output": rng.normal(0, std, (width, len(class_shares))),
        "bias": np.log2(class_shares),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def log2_probabilities(
    weights: Weights, tokens: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log2 probability of each target class. ``targets`` align with the last positions of each window."""
    activations = _forward(weights, tokens, targets.shape[1])
    exp_logits = np.maximum(
        activations.odds.take(_flat_class_indices(targets, activations.odds)),
        np.finfo(activations.odds.dtype).tiny,
    )
    return (np.log2(exp_logits) - np.log2(activations.odds_sums.ravel())).reshape(
        targets.shape
    ) + weights["bias"].take(targets)


def gradients(
    weights: Weights, tokens: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return gradients of the mean loss in bits over ``loss_mask``, and the sparse embedding gradient's row indices."""
    places = targets.shape[1]
    priors = np.exp2(weights["bias"])
    activations = _forward(weights, tokens, places)
    # The logit gradient is ``scale * errors * priors``. Both factors are applied to arrays smaller than ``errors``.
    errors = activations.odds
    scale = loss_mask[..., None] / (activations.odds_sums * int(loss_mask.sum()))
    errors.ravel()[
        _flat_class_indices(targets, errors)
    ] -= activations.odds_sums.ravel() / priors.take(targets.ravel())
    grads = {"output": _sum_outer_products(activations.hidden * scale, errors) * priors}
    grads["bias"] = scale.ravel() @ errors.reshape(scale.size, -1) * priors
    d_hidden = errors @ (weights["output"] * priors).T.copy()
    d_hidden *= scale

    grads["value"] = _sum_outer_products(activations.mixed, d_hidden)
    d_mixed = d_hidden @ weights["value"].T.copy()
    d_mixed /= activations.attention_sums
    d_scores = d_mixed @ activations.keys
    d_scores -= np.einsum("wtd,wtd->wt", d_mixed, activations.mixed)[..., None]
    d_scores *= activations.attention
    d_queries = d_scores @ activations.embedded
    grads["query"] = _sum_outer_products(
        activations.embedded[:, -places:], d_queries
    ) * math.log(2)

    d_embedded = d_scores.mT @ (activations.queries * math.log(2))
    d_embedded += activations.attention.mT @ d_mixed
    d_hidden += d_queries @ (weights["query"].T.copy() * math.log(2))
    d_embedded[:, -places:] += d_hidden
    grads["position"] = d_embedded.sum(axis=0)
    embedding_indices, grads["embedding"] = _sum_by_token(
        tokens.ravel(), d_embedded.reshape(tokens.size, -1)
    )
    return grads, embedding_indices


def _forward(weights: Weights, tokens: np.ndarray, places: int) -> _ForwardPass:
    embedded = weights["embedding"].take(tokens, axis=0)
    embedded += weights["position"]
    keys = embedded.mT.copy()
    queries = embedded[:, -places:] @ weights["query"]
    mask = _causal_mask(places, tokens.shape[1])
    attention, attention_sums = _stable_exp2(lambda: queries @ keys, mask[-1], mask)
    mixed = attention @ embedded
    mixed /= attention_sums
    hidden = mixed @ weights["value"]
    hidden += embedded[:, -places:]
    softmax_terms = _stable_exp2(
        lambda: hidden @ weights["output"], np.exp2(weights["bias"])
    )
    return _ForwardPass(
        embedded,
        keys,
        queries,
        attention,
        attention_sums,
        mixed,
        hidden,
        *softmax_terms,
    )


def _flat_class_indices(targets: np.ndarray, exp_logits: np.ndarray) -> np.ndarray:
    return np.arange(0, exp_logits.size, exp_logits.shape[-1]) + targets.ravel()


@cache
def _causal_mask(places: int, context: int) -> np.ndarray:
    return np.tri(places, context, context - places, np.float32)


def _stable_exp2(
    logits_fn: Callable[[], np.ndarray],
    factors: np.ndarray,
    mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``2 ** logits``, zeroed where ``mask`` is 0, and its row sums weighted by ``factors``.

    The row maximum is subtracted only if a sum leaves the safe range, since NumPy is slow to reduce short rows.
    """
    exp_logits = logits_fn()
    with np.errstate(over="ignore", invalid="ignore"):
        np.exp2(exp_logits, out=exp_logits)
        if mask is not None:
            exp_logits *= mask
        sums = (exp_logits.reshape(-1, len(factors)) @ factors).reshape(
            exp_logits.shape[:-1]
        )
    if not 1 / _SAFE_FACTOR < sums.min() <= sums.max() < _SAFE_FACTOR:
        masked_logits = (
            logits_fn() if mask is None else np.where(mask, logits_fn(), -np.inf)
        )
        exp_logits = np.exp2(masked_logits - masked_logits.max(axis=-1, keepdims=True))
        sums = exp_logits @ factors
    return exp_logits, sums[..., None]


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the row-wise outer products of two arrays over all windows and positions."""
    return (left.mT @ right).sum(axis=0)


def _sum_by_token(
    tokens: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token and the sum of its rows. Viewing column pairs as complex halves NumPy's loops."""
    order = tokens.argsort(kind="stable")
    starts = np.flatnonzero(run_starts(sorted_tokens := tokens.take(order)))
    pairs = rows.take(order, axis=0).view(np.result_type(rows, np.complex64))
    return sorted_tokens.take(starts).astype(np.intp), np.add.reduceat(
        pairs, starts
    ).view(rows.dtype)
