"""Near-duplicate embedding detection using product quantisation, with an exact cosine rerank.

Identical vectors are indexed once. Each is stored, per label, in the inverted list of its nearest centroid, and probes
every list that a distance bound cannot rule out. Candidates are selected by table-lookup distances to the stored
codes, allowing for each code's quantisation error, and verified by exact cosine similarity. The index therefore prunes
comparisons without losing recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import offsets_of, row_indices, pack, unpack
from tallyhouse.llm.documents import join_lookup
from tallyhouse.llm.fitting import bounded_sample
from tallyhouse.llm.quantizer import ProductQuantizer
from tallyhouse.llm.tasks import BatchIterator, map_batches
from tallyhouse.llm.tiles import (
    partition_into_tiles,
    to_star_edges,
    rebatch_by_tile,
    with_component_min,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_MAX_BATCH_VALUES = 2**20


@dataclass(frozen=True)
class IndexLayout:
    """Tuning parameters for the index. None of them affects the result."""

    # Maximum number of vectors used to train the centroids and codebooks; all vectors are indexed.
    sample_rows: int = 2**17
    # Target vectors per inverted list. ``most_lists`` caps the number of lists, which bounds the broadcast size.
    list_rows: int = 1024
    most_lists: int = 4096
    subspaces: int = 8
    tile_side: int = 1024


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Link ``vec_id, embedding, label`` rows with equal labels and a cosine similarity of at least ``min_cosine``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in the row's connected
    component) and ``kept`` (whether that is the row's own id). Similarities are computed in double precision.

    A row has no links if its label is null, or its vector is null, zero, or has a null or non-finite element. Vectors
    of different lengths are never linked. Duplicate rows are linked to each other. Rows with a null id are linked as
    usual, and are kept only if their component has no non-null id.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (0, 1]")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.where(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = materialize(distinct_df.withColumn("node", F.monotonically_increasing_id()))
    neighbours = materialize(_search_neighbours(nodes, min_cosine, layout))

    degrees = neighbours.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_component_min(
        nodes.select("node", "least_id"),
        neighbours.select("node", "linked_to"),
        "least_id",
    )
    results = lookup_join(
        lookup_join(nodes.drop("least_id"), components, "node"), degrees, "node"
    ).select(
        F.struct("label", "embedding").alias("vector"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        F.col("least_id").alias("component_id"),
    )
    joined = join_lookup(vectors, F.struct("label", "embedding"), results, "vector")
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    joined = joined.withColumns(
        {"n_links": F.coalesce("n_links", F.lit(0)), "component_id": component_id}
    )
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _search_neighbours(
    nodes: DataFrame, min_cosine: float, layout: IndexLayout
) -> DataFrame:
    """Return the neighbour count (``partners``) and spanning-forest parent (``linked_to``) per tile and ``node``."""
    quantizer = nodes.sparkSession.sparkContext.broadcast(_fit_quantizer(nodes, layout))
    radius = math.sqrt(2 - 2 * min_cosine)
    grouped = nodes.select(
        "node",
        "copies",
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("group"),
    )
    input_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in grouped.dtypes)
    schema = f"{input_schema}, home long, codes binary, error double, probes binary, list long, is_visitor boolean"
    entries = map_batches(
        grouped,
        partial(_assign_inverted_lists, quantizer=quantizer, radius=radius),
        schema,
    )
    tiles = partition_into_tiles(
        entries.withColumn("cell", F.xxhash64("group", "list")).drop("group"),
        layout.tile_side,
    )
    link_fn = partial(
        _link_tiles, quantizer=quantizer, radius=radius, min_cosine=min_cosine
    )
    return map_batches(tiles, link_fn, "node long, partners long, linked_to long")


def _fit_quantizer(nodes: DataFrame, layout: IndexLayout) -> ProductQuantizer | None:
    count, max_dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return None
    sample = bounded_sample(
        nodes.select("embedding"), F.col("embedding"), layout.sample_rows
    ).toArrow()
    unit_vectors = _to_unit_vectors(
        sample["embedding"].combine_chunks(),
        math.ceil(max_dim / layout.subspaces) * layout.subspaces,
    )
    return ProductQuantizer.fit(
        unit_vectors,
        min(math.ceil(count / layout.list_rows), layout.most_lists),
        layout.subspaces,
    )


def _to_padded_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Zero-pad the vectors to ``width``. Each is scaled by a power of two, which is exact and keeps its square finite."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    matrix = _to_padded_matrix(embeddings, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_inverted_lists(
    batches: BatchIterator, quantizer: Broadcast[ProductQuantizer], radius: float
) -> BatchIterator:
    """Emit each vector as an encoded entry in its own list, and as a query (``is_visitor``) in each list it probes."""
    index = quantizer.value
    for batch in batches:
        chunk_size = max(_MAX_BATCH_VALUES // max(index.centroids.shape), 1)
        for start in range(0, len(batch), chunk_size):
            yield from _build_list_entries(
                batch[start : start + chunk_size], index, radius
            )


def _build_list_entries(
    batch: pa.RecordBatch, index: ProductQuantizer, radius: float
) -> BatchIterator:
    unit_vectors = _to_unit_vectors(batch["embedding"], index.width)
    assigned_lists, codes, errors = index.encode(unit_vectors)
    query_idx, probed_lists = np.nonzero(
        index.probes(unit_vectors, assigned_lists, radius)
    )
    base_cols = {
        **dict(zip(batch.column_names, batch.columns)),
        "home": pa.array(assigned_lists),
    }
    row_offsets = np.arange(len(batch) + 1)
    encoded_cols = {
        "codes": pack(codes.ravel(), row_offsets * codes.shape[1]),
        "error": pa.array(errors),
        "probes": pack(
            probed_lists.astype(np.int32), query_idx.searchsorted(row_offsets)
        ),
    }
    yield pa.record_batch(
        {
            **base_cols,
            **encoded_cols,
            "list": assigned_lists,
            "is_visitor": np.zeros(len(batch), bool),
        }
    )
    query_cols = {name: column.take(query_idx) for name, column in base_cols.items()}
    null_cols = {
        name: pa.nulls(len(query_idx), column.type)
        for name, column in encoded_cols.items()
    }
    yield pa.record_batch(
        {
            **query_cols,
            **null_cols,
            "list": probed_lists,
            "is_visitor": np.ones(len(query_idx), bool),
        }
    )


def _link_tiles(
    batches: BatchIterator,
    quantizer: Broadcast[ProductQuantizer],
    radius: float,
    min_cosine: float,
) -> BatchIterator:
    for entries, queries in _iter_tiles(batches):
        entry_idx, query_idx = _find_similar_pairs(
            entries, queries, quantizer.value, radius, min_cosine
        )
        if len(entry_idx):
            pairs = np.stack(
                [
                    entries["node"].to_numpy()[entry_idx],
                    queries["node"].to_numpy()[query_idx],
                ]
            )
            neighbour_copies = np.concatenate(
                [
                    queries["copies"].to_numpy()[query_idx],
                    entries["copies"].to_numpy()[entry_idx],
                ]
            )
            nodes, inverse = np.unique(pairs.ravel(), return_inverse=True)
            (leaves, roots), linked_to = to_star_edges(pairs), nodes.copy()
            linked_to[nodes.searchsorted(leaves)] = roots
            neighbour_counts = np.bincount(inverse, neighbour_copies).astype(np.int64)
            yield pa.record_batch(
                {"node": nodes, "partners": neighbour_counts, "linked_to": linked_to}
            )


def _iter_tiles(
    batches: BatchIterator,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the index entries and the queries of each tile that has both."""
    for batch, tile_ids in rebatch_by_tile(batches):
        for start, end in pairwise(offsets_of(np.bincount(tile_ids))):
            tile = batch[start:end]
            entries = tile.filter(pc.invert(tile["is_visitor"]))
            queries = tile.filter(tile["is_visitor"])
            if len(entries) and len(queries):
                yield entries, queries


def _find_similar_pairs(
    entries: pa.RecordBatch,
    queries: pa.RecordBatch,
    index: ProductQuantizer,
    radius: float,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry and query row indices of the similar pairs that this tile is responsible for counting."""
    entry_vectors, query_vectors = (
        _to_padded_matrix(side["embedding"], index.width) for side in (entries, queries)
    )
    entry_norms, query_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (entry_vectors, query_vectors)
    )
    codes = unpack(entries["codes"])[0].reshape(len(entries), -1)
    errors = entries["error"].to_numpy()
    unit_queries = query_vectors / query_norms[:, None]
    entry_idx, query_idx = index.shortlist(
        unit_queries, entries["list"][0].as_py(), codes, errors, radius
    )

    # Vectors that probe each other's lists are paired twice. Keep the pair whose query has the smaller node id.
    probed_lists, offsets = unpack(entries["probes"], np.int32)
    probe_mask = np.zeros((len(entries), len(index.centroids)), bool)
    probe_mask[row_indices(np.diff(offsets)), probed_lists] = True
    is_one_way = ~probe_mask[entry_idx, queries["home"].to_numpy()[query_idx]]
    keep_mask = is_one_way | (
        queries["node"].to_numpy()[query_idx] < entries["node"].to_numpy()[entry_idx]
    )
    entry_idx = entry_idx[keep_mask]
    query_idx = query_idx[keep_mask]

    dot_products = np.empty(len(entry_idx))
    chunk_size = max(_MAX_BATCH_VALUES // index.width, 1)
    for start in range(0, len(entry_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        dot_products[chunk] = np.einsum(
            "ij,ij->i", entry_vectors[entry_idx[chunk]], query_vectors[query_idx[chunk]]
        )
    is_similar = (
        dot_products / (entry_norms[entry_idx] * query_norms[query_idx]) >= min_cosine
    )
    return entry_idx[is_similar], query_idx[is_similar]
