"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

A chain of n nodes converges in about log(n) steps. Each step needs only a node's minimum
neighbour, which is an aggregate, so no adjacency list is collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import ScratchChain


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's minimum id. Root nodes get no row."""
    src_col, dst_col = edges.columns
    # Invariant: every edge points from the larger id, ``node``, to the smaller, ``root``.
    directed_edges = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    checkpoints = ScratchChain()
    current_edges = checkpoints.advance(directed_edges.distinct())
    while not _has_converged(current_edges):
        current_edges = checkpoints.advance(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min(edges["root"]).alias("least")
    )
    return (
        lookup_join(edges, min_neighbours, "root")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_neighbours, "node", "inner")
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "side", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("side") == "node").alias("has_root"),
    )
    return degrees.where("has_root AND edges > 1").isEmpty()
