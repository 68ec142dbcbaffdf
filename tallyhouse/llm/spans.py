"""Utilities for per-document lists of half-open word or line spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Span = tuple[int, int]

SPANS_SQL_TYPE = "array<struct<start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def merge_span_lists(span_lists: pa.ListArray) -> list[list[Span]]:
    """Sort each list and merge overlapping or adjacent spans. Null lists are treated as empty."""
    return [
        _merged((span["start"], span["end"]) for span in spans or ())
        for spans in span_lists.to_pylist()
    ]


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def count_covered_positions(span_lists: Sequence[Sequence[Span]]) -> np.ndarray:
    """Count the positions covered by each list of merged spans."""
    return np.array(
        [sum(end - start for start, end in spans) for spans in span_lists], np.int64
    )


def iter_uncovered_slices(
    values: Sequence, merged_spans: Iterable[Span]
) -> Iterator[Sequence]:
    """Yield the slices of ``values`` before, between and after the merged spans."""
    position = 0
    for start, end in merged_spans:
        yield values[position:start]
        position = end
    yield values[position:]
