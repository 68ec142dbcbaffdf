"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a range join on segment popcounts.

Each fingerprint is split into segments, and the popcount of each segment is one coordinate of a point. Flipping a bit
moves the point by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. The points are range-joined on a grid, and candidate pairs are verified by exact Hamming distance.

A single grid over all axes would have too many neighbouring cells. The axes are therefore partitioned across a few
grids, and the radius is divided so that any two points within it are neighbours in at least one. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    offsets_of,
    row_indices,
    concat_ranges,
    slice_by_budget,
    unpack,
)
from tallyhouse.llm.documents import (
    doc_key,
    unique_column_name,
    select_keyed_texts,
    text_bytes,
    join_doc_results,
)
from tallyhouse.llm.tasks import BatchIterator, map_batches, with_computed_columns
from tallyhouse.llm.tiles import (
    partition_into_tiles,
    spanning_forests,
    rebatch_by_tile,
    with_component_min,
)
from tallyhouse.llm.words import TokenizedWords
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

BITS = 64
SEED = 42

_MAX_POINTS_FOR_THREE_GRIDS = 2 * 10**7
_MAX_BATCH_VALUES = 2**20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class GridJoinConfig:
    """Tuning options for the range join. They do not affect the result."""

    # Bits per segment, a power of two. Narrower segments give a tighter bound.
    segment_bits: int = 2
    # Fewer grids mean more cells to probe and fewer candidate pairs. Defaults to 3, or 2 for large inputs.
    grids: int | None = None
    tile_side: int = 2048


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``: the bits set in over half of the XXH64 hashes of the text's shingles, as a signed long.

    Shingles are n-grams of whitespace-separated words, ASCII-lowercased and joined by spaces. Repeated shingles count
    each time. A text shorter than ``shingle_words`` is one shingle. Null texts and texts with no words get zero.
    """
    compute = partial(_fingerprint, shingle_words=shingle_words)
    return with_computed_columns(docs, compute, "fingerprint long", text=text_bytes())


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    join: GridJoinConfig = GridJoinConfig(),
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the minimum id in the document's connected component.

    Documents are connected when their fingerprints differ by at most ``max_distance`` bits. Texts with no words have
    fingerprint zero and are matched like any other. Rows with a null id are matched too; a cluster of only such rows
    has a null ``component_id``. Duplicate rows get the same result.
    """
    clusters = _find_duplicate_clusters(docs, shingle_words, max_distance, join)
    return join_doc_results(
        docs,
        clusters.select(
            "doc", "fingerprint", F.col("first.doc.id").alias("component_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    join: GridJoinConfig = GridJoinConfig(),
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster: the one with the smallest id, nulls last."""
    key = unique_column_name(docs, "key")
    clusters = _find_duplicate_clusters(docs, shingle_words, max_distance, join)
    representatives = clusters.where(F.col("doc") == F.col("first.doc")).select(
        F.col("doc").alias(key)
    )
    # Identical join key types let dropDuplicates reuse the join's partitioning and avoid another shuffle.
    keyed_docs = docs.withColumn(
        key, doc_key().cast(representatives.schema[key].dataType)
    )
    return (
        lookup_join(keyed_docs, representatives, key, "inner")
        .dropDuplicates([key])
        .drop(key)
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, join: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Return edges between distinct ``node`` fingerprints, giving the same components as all pairs within range."""
    if join.grids is None:
        join = replace(
            join, grids=3 if fingerprints.count() <= _MAX_POINTS_FOR_THREE_GRIDS else 2
        )
    assign_cells = partial(_assign_grid_cells, radius=max_distance, join=join)
    entries = map_batches(
        fingerprints.select("node"),
        assign_cells,
        "cell long, node long, is_visitor boolean",
    )
    find_edges = partial(
        _link_tiles, radius=max_distance, segment_bits=join.segment_bits
    )
    return map_batches(
        partition_into_tiles(entries, join.tile_side),
        find_edges,
        "one long, other long",
    )


def _find_duplicate_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, join: GridJoinConfig
) -> DataFrame:
    """Return each ``doc`` with its ``fingerprint`` and its cluster's representative, ``first``.

    Fingerprints are deduplicated before the range join.
    """
    fingerprints = materialize(
        with_fingerprints(select_keyed_texts(docs), shingle_words)
        .drop("text")
        .distinct()
    )
    sort_key = F.struct(F.col("doc.id").isNull().alias("unnamed"), "doc")
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(sort_key).alias("first")
        )
    )
    clusters = with_component_min(
        nodes, find_fingerprint_edges(nodes, max_distance, join), "first"
    )
    return lookup_join(
        fingerprints, clusters.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )


def _fingerprint(text: pa.BinaryArray, shingle_words: int) -> dict:
    words = TokenizedWords(text, lower=True)
    joined_words, word_offsets = unpack(
        pc.binary_join_element_wise(words.values(), b"", b" ")
    )
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    rows = row_indices(shingle_counts)
    first_word = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = (
        word_offsets[np.minimum(first_word + shingle_words, words.offsets[rows + 1])]
        - 1
    )
    data = joined_words.tobytes()
    spans = zip(word_offsets[first_word].tolist(), ends.tolist())
    hashes = np.array(
        [xxhash.xxh64_intdigest(data[start:end], SEED) for start, end in spans], "<u8"
    )
    # A per-text histogram of each byte's 256 values is cheaper than unpacking every hash into 64 bits.
    histograms = (
        np.bincount(rows * 256 + byte, minlength=256 * len(text))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    }


def segment_popcounts(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Return the popcount of each segment, as one row of coordinates per fingerprint."""
    shifts = np.arange(0, BITS, segment_bits, dtype=np.uint64)
    return np.bitwise_count(
        (fingerprints.view(np.uint64)[:, None] >> shifts)
        & np.uint64(2**segment_bits - 1)
    )


def _unary_encode(points: np.ndarray, segment_bits: int) -> np.ndarray:
    """Pack each point's coordinates into a uint64 in unary, so the popcount of an XOR is the Manhattan distance."""
    shifts = np.arange(0, BITS, segment_bits, dtype=np.uint64)
    return np.bitwise_or.reduce(
        ((np.uint64(1) << points) - np.uint64(1)) << shifts, axis=1
    )


def _steps(num_axes: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield every offset vector with a Manhattan length of at most ``radius``."""
    if num_axes == 0:
        yield ()
        return
    for step in range(-radius, radius + 1):
        for rest in _steps(num_axes - 1, radius - abs(step)):
            yield step, *rest


def _build_grids(
    radius: int, join: GridJoinConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each grid's axes and neighbour offsets. By symmetry, only one of two opposite offsets is needed.

    The per-grid thresholds sum to ``radius + 1``, so two points within the radius differ by less than the threshold
    in at least one grid.
    """
    axes = np.arange(BITS // join.segment_bits)
    num_grids = min(join.grids, radius + 1, len(axes))
    thresholds = map(len, np.array_split(range(radius + 1), num_grids))
    return [
        (
            grid_axes,
            np.array(
                [
                    offset
                    for offset in _steps(len(grid_axes), threshold - 1)
                    if offset >= (0,) * len(grid_axes)
                ],
                np.int8,
            ),
        )
        for grid_axes, threshold in zip(np.array_split(axes, num_grids), thresholds)
    ]


def _assign_grid_cells(
    batches: BatchIterator, radius: int, join: GridJoinConfig
) -> BatchIterator:
    grids = _build_grids(radius, join)
    for batch in batches:
        nodes = batch["node"].to_numpy()
        points = segment_popcounts(nodes, join.segment_bits).astype(np.int8)
        for grid_index, (axes, offsets) in enumerate(grids):
            strides = len(grids) * (join.segment_bits + 1) ** np.arange(len(axes))
            base_cells = points[:, axes] @ strides + grid_index
            yield pa.record_batch(
                {
                    "cell": base_cells,
                    "node": nodes,
                    "is_visitor": np.zeros(len(nodes), bool),
                }
            )
            for offset in offsets:
                shifted = points[:, axes] + offset
                in_bounds = ((shifted >= 0) & (shifted <= join.segment_bits)).all(
                    axis=1
                )
                probe_cells = base_cells[in_bounds] + offset @ strides
                yield pa.record_batch(
                    {
                        "cell": probe_cells,
                        "node": nodes[in_bounds],
                        "is_visitor": np.ones(len(probe_cells), bool),
                    }
                )


def _link_tiles(
    batches: BatchIterator, radius: int, segment_bits: int
) -> BatchIterator:
    for src, dst in spanning_forests(_find_close_pairs(batches, radius, segment_bits)):
        yield pa.record_batch({"one": src, "other": dst})


def _find_close_pairs(
    batches: BatchIterator, radius: int, segment_bits: int
) -> Iterator[np.ndarray]:
    for batch, tiles in rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        is_probe = batch["is_visitor"].to_numpy(zero_copy_only=False)
        points = _unary_encode(segment_popcounts(nodes, segment_bits), segment_bits)
        build_rows = np.flatnonzero(~is_probe)
        probe_rows = np.flatnonzero(is_probe)
        build_sizes = np.bincount(tiles[build_rows], minlength=tiles[-1] + 1)
        starts = offsets_of(build_sizes)[tiles[probe_rows]]
        counts = build_sizes[tiles[probe_rows]]
        for part in slice_by_budget(counts, _MAX_BATCH_VALUES):
            left = np.repeat(probe_rows[part], counts[part])
            right = build_rows[concat_ranges(starts[part], counts[part])]
            in_range = (
                np.bitwise_count(points[left] ^ points[right]) <= radius
            ).nonzero()
            pairs = np.stack([nodes[left[in_range]], nodes[right[in_range]]])
            distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            yield pairs[:, (distance > 0) & (distance <= radius)]
