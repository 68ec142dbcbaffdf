from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa

from tallyhouse.llm.tiles import (
    partition_into_tiles,
    spanning_forests,
    to_star_edges,
    rebatch_by_tile,
)


def test_skewed_cell_is_split_into_tiles_covering_each_pair_once(spark):
    entries_df = spark.range(600).selectExpr(
        "if(id < 400, 0, id DIV 4) AS cell", "id AS node", "id % 2 = 0 AS is_visitor"
    )
    tiles = {}
    for row in partition_into_tiles(entries_df, tile_side=20).collect():
        tiles.setdefault((row.cell, row.tile), ([], []))[row.is_visitor].append(
            row.node
        )
    cells = dict(entries_df.select("node", "cell").collect())
    expected = (
        pair
        for pair in product(range(1, 600, 2), range(0, 600, 2))
        if cells[pair[0]] == cells[pair[1]]
    )
    assert Counter(
        pair for sides in tiles.values() for pair in product(*sides)
    ) == Counter(expected)
    assert max(len(side) for sides in tiles.values() for side in sides) < 40


def test_tile_is_never_split_across_batches():
    table = pa.table(
        {"cell": [1, 1, 1, 1, 1, 1, 2, 3], "tile": [0, 0, 0, 0, 0, 1, 1, 0]}
    )
    batches = rebatch_by_tile(iter(table.to_batches(max_chunksize=2)))
    assert [
        size for _, tile_indices in batches for size in np.bincount(tile_indices)
    ] == [5, 1, 1, 1]


def test_forests_flushed_early_preserve_connectivity():
    chain = np.random.default_rng(0).permutation(700_000)
    forests = list(
        spanning_forests(np.array_split(np.stack([chain[:-1], chain[1:]]), 7, axis=1))
    )
    nodes, roots = to_star_edges(np.hstack(forests))
    assert len(forests) > 1 and len(nodes) == len(chain) - 1 and not roots.any()
