"""Task-local helpers for ragged arrays, stored as flat values plus ``offsets`` (each row's start and the final end)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def offsets_of(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``budget``. A row over budget gets its own slice."""
    cumulative_costs, start = offsets_of(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def unpack(
    binary_array: pa.BinaryArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's values (as a zero-copy view) and offsets. Nulls are treated as empty."""
    binary_array = (
        binary_array.fill_null(b"") if binary_array.null_count else binary_array
    )
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(binary_array) + 1, 4 * binary_array.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one element per row. This is the inverse of ``unpack``."""
    if values.nbytes >= 2**31:
        raise OverflowError("a chunk of cells must be smaller than 2 GiB")
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_values(
    binary_array: pa.BinaryArray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the elements between consecutive offsets."""
    values, value_offsets = unpack(binary_array)
    return pack(values, value_offsets[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer (Steele et al., OOPSLA 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
