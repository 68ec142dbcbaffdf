"""What the similarity joins share: comparing within cells of any size, and turning links into classes.

Every node lives in a cell and visits the cells in which its partners may live. A crowded cell is cut into tiles, each
with a bounded share of its residents and of its visitors. A task passes on a spanning forest of the links that it
finds and not the links, of which a group of near copies has quadratically many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_starts
from tallyhouse.llm.tasks import BatchIterator
from tallyhouse.operators.components import component_roots
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_MAX_PENDING_EDGES = 2**19


def partition_into_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Deal rows of ``cell, node, is_visitor`` into tiles, so that each visitor meets each resident in exactly one.

    A tile expects ``tile_side`` rows of either kind at most. Its rows are adjacent in one partition.
    """
    is_visitor = F.col("is_visitor")
    parts = entries.groupBy("cell").agg(
        F.ceil(F.count_if(~is_visitor) / tile_side).alias("across"),
        F.ceil(F.count_if(is_visitor) / tile_side).alias("down"),
    )
    across, down = (F.greatest(name, F.lit(1)) for name in ("across", "down"))
    row = F.pmod(F.xxhash64("node"), down)
    column = F.pmod(F.xxhash64("node"), across)
    whole_row = F.sequence(row * across, row * across + across - 1)
    whole_column = F.sequence(column, column + (down - 1) * across, across)
    tile = F.explode(F.when(is_visitor, whole_row).otherwise(whole_column)).alias(
        "tile"
    )
    # Stored, the crowded cells have a measured size, and are broadcast if that is small.
    crowded = materialize(parts.where("across > 1 OR down > 1"))
    tiled = lookup_join(entries, crowded, "cell").select(*entries.columns, tile)
    # The order is total, so that a task that runs again passes on the same forest.
    return tiled.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "node", "is_visitor"
    )


def rebatch_by_tile(
    batches: BatchIterator,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup a partition of ``in_tiles`` into batches of whole tiles, each with the running number of every row's."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        tiles = (
            np.cumsum(run_starts(batch["cell"].to_numpy(), batch["tile"].to_numpy()))
            - 1
        )
        cut = int(np.searchsorted(tiles, tiles[-1]))
        if cut:
            yield batch[:cut], tiles[:cut]
        rest = batch[cut:]
    if rest is not None:
        yield rest, np.zeros(len(rest), np.int64)


def spanning_forests(links: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce a stream of 2 x n arrays of linked nodes to fewer that connect the same nodes, in bounded memory."""
    held, size = [np.empty((2, 0), np.int64)], 0
    for pairs in links:
        held.append(pairs)
        size += pairs.shape[1]
        if size > _MAX_PENDING_EDGES:
            held = [to_star_edges(np.hstack(held))]
            size = held[0].shape[1]
            if size > _MAX_PENDING_EDGES // 2:
                yield held[0]
                held, size = [held[0][:, :0]], 0
    yield to_star_edges(np.hstack(held))


def to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Link every node of a 2 x n array of links straight to the least node of its component."""
    nodes, ends = np.unique(pairs.ravel(), return_inverse=True)
    ends = ends.reshape(2, -1)
    roots = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(roots, further := roots[roots]):
            roots = further
        ends = roots[ends]
        ends = ends[:, ends[0] != ends[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def with_component_min(nodes: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` of each ``node`` by its least value over all nodes that the links connect it with."""
    rooted = lookup_join(nodes, component_roots(links), "node").withColumn(
        "root", F.coalesce("root", "node")
    )
    least = rooted.groupBy("root").agg(F.min(column).alias(column))
    return lookup_join(rooted.drop(column), least, "root", "inner").drop("root")
