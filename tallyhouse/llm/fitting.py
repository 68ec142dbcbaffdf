"""Shared training utilities: tree aggregation, bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import offsets_of, pack, unpack
from tallyhouse.llm.tasks import BatchIterator, map_batches

_PART_VALUES = 2**16
_TASKS_PER_BRANCH = 512
_PARTS_SCHEMA = "branch long, part long, values binary"


def tree_sum(
    df: DataFrame, measure: Callable[[BatchIterator], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``measure`` computes for each partition.

    The vectors are split into parts and summed in a two-level tree aggregation, so the driver collects only the total.
    """
    parts = map_batches(
        df, partial(_compute_vector_parts, measure=measure), _PARTS_SCHEMA
    )
    totals = (
        parts.groupBy("branch", "part")
        .applyInArrow(_sum_vector_parts, _PARTS_SCHEMA)
        .groupBy("part")
        .applyInArrow(_sum_vector_parts, _PARTS_SCHEMA)
    )
    total = np.zeros(size)
    for row in totals.collect():
        total[row.part * _PART_VALUES : (row.part + 1) * _PART_VALUES] = np.frombuffer(
            row["values"]
        )
    return total


def _compute_vector_parts(
    batches: BatchIterator, measure: Callable[[BatchIterator], np.ndarray]
) -> BatchIterator:
    first = next(batches, None)
    if first is not None:
        vector = measure(chain([first], batches)).astype(np.float64).ravel()
        parts = pack(
            vector, np.append(np.arange(0, len(vector), _PART_VALUES), len(vector))
        )
        branch = np.full(
            len(parts), TaskContext.get().partitionId() // _TASKS_PER_BRANCH
        )
        yield pa.record_batch(
            {"branch": branch, "part": np.arange(len(parts)), "values": parts}
        )


def _sum_vector_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches)
    matrices = (
        unpack(batch["values"], np.float64)[0].reshape(len(batch), -1)
        for batch in chain([first], batches)
    )
    total = sum(matrix.sum(axis=0) for matrix in matrices)
    yield pa.record_batch(
        {
            "branch": first["branch"][:1],
            "part": first["part"][:1],
            "values": [total.tobytes()],
        }
    )


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, selected and ordered by a hash of ``key``, regardless of partitioning."""
    hash_fraction = F.xxhash64(key) / 2.0**64 + 0.5
    # Filter first so that each partition does not send ``max_rows`` rows to the final sort.
    return (
        df.where(hash_fraction <= 2 * max_rows / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates named arrays in place.

    The array named by ``sparse`` receives gradients for a few rows at a time. The others are small and are updated as
    one flat vector, since NumPy's per-call overhead would outweigh their arithmetic.
    """

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-8

    def __init__(self, weights: Mapping[str, np.ndarray], sparse: str | None = None):
        self._dense = {name: array for name, array in weights.items() if name != sparse}
        self._bounds = list(
            pairwise(
                offsets_of([array.size for array in self._dense.values()]).tolist()
            )
        )
        self._moments = np.zeros(
            (2, self._bounds[-1][1]), np.result_type(*weights.values())
        )
        self._sparse_name = sparse
        self._sparse = weights.get(sparse, np.empty(0))
        self._sparse_moments = np.zeros((2, *self._sparse.shape), self._sparse.dtype)
        self._steps = 0

    def step(
        self,
        gradients: Mapping[str, np.ndarray],
        rate: float,
        rows: np.ndarray | None = None,
    ) -> None:
        """Apply one optimisation step. The sparse array's gradient covers only ``rows``, which must be distinct."""
        self._steps += 1
        rate *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        update = self._change(
            self._moments,
            np.concatenate([gradients[name] for name in self._dense], None),
            rate,
        )
        for array, (start, end) in zip(self._dense.values(), self._bounds):
            array -= update[start:end].reshape(array.shape)
        if rows is not None:
            moments = self._sparse_moments.take(rows, axis=1)
            update = self._change(moments, gradients[self._sparse_name], rate)
            self._sparse[rows], self._sparse_moments[:, rows] = (
                self._sparse.take(rows, axis=0) - update,
                moments,
            )

    def _change(
        self, moments: np.ndarray, gradient: np.ndarray, rate: float
    ) -> np.ndarray:
        first_moment, second_moment = moments
        first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - self.SQUARE_DECAY) * (gradient * gradient - second_moment)
        return rate * first_moment / (np.sqrt(second_moment) + self.EPSILON)
