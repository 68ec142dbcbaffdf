"""Market basket analysis: frequent pairs, neighbour counts and PageRank.

Self-joining a basket of n items is O(n^2), and one wholesale order can contain most of a catalogue.
These operators avoid the full self-join without capping or dropping any basket:

* PageRank propagates scores from items to baskets and back, and generates pairs only for the smallest baskets.
* The pair and neighbour counts never expand an item's *largest* basket. Its contribution comes from its size or
  from one membership test per candidate (the prefix filter of set-similarity joins). A very large basket is the
  largest for all its items, so it produces no pairs.
* The remaining pairs come from a tiled (salted) join, which spreads a large basket across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import ScratchChain, materialize, scratch_table

TILE_ITEMS = 128
_CHECKPOINT_INTERVAL = 4

# Up to this basket size, pairing items directly takes fewer rows than routing their scores through a hub.
_MAX_DIRECT_PAIRING_SIZE = 3


def basket_memberships(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return distinct ``(basket, item)`` pairs with the basket's ``size``, ignoring rows where either is null."""
    with scratch_table(
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    ) as memberships:
        return materialize(
            lookup_join(
                memberships,
                memberships.groupBy("basket").agg(F.count("*").alias("size")),
                "basket",
            )
        )


def encode_ids(
    df: DataFrame, basket_col: str, item_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with numeric ``basket`` and ``item`` ids, and a lookup table from ``item`` to ``name``.

    Single-row baskets are dropped. This module shuffles only ids, and numeric ids are far cheaper than long strings.
    """
    valid_rows = df.select(basket_col, item_col).toDF("basket_name", "name").dropna()
    id_expr = F.monotonically_increasing_id()
    basket_ids = materialize(
        valid_rows.groupBy("basket_name")
        .count()
        .where("count > 1")
        .withColumn("basket", id_expr)
    )
    item_ids = materialize(
        valid_rows.select("name").distinct().withColumn("item", id_expr)
    )
    return (
        lookup_join(
            lookup_join(valid_rows, basket_ids, "basket_name", "inner"),
            item_ids,
            "name",
        ).select("basket", "item"),
        item_ids,
    )


def count_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Count the shared ``baskets`` of each pair ``item < partner``, keeping pairs that share at least two."""
    prefix = _with_largest_basket(memberships.where("size > 1")).where(
        F.col("basket") != F.col("largest.basket")
    )
    partners = prefix.select(
        "basket",
        "size",
        F.col("item").alias("partner"),
        F.col("largest").alias("partner_largest"),
    )
    # In size order, the last basket two items can share is the smaller of their largest baskets. The join counts all
    # earlier co-occurrences, and a qualifying pair has at least one. That last basket is probed separately.
    probe_key = F.when(
        F.col("largest") < F.col("partner_largest"),
        F.struct("largest.basket", F.col("partner").alias("member")),
    ).otherwise(F.struct("partner_largest.basket", F.col("item").alias("member")))
    candidates = (
        _join_pairs_by_tile(prefix, partners)
        .where(F.col("item") < F.col("partner"))
        .groupBy(
            "item",
            "partner",
            probe_key["basket"].alias("basket"),
            probe_key["member"].alias("member"),
        )
        .count()
    )
    membership_flags = memberships.where("size > 1").select(
        "basket", F.col("item").alias("member"), F.lit(1).alias("met")
    )
    probed = lookup_join(candidates, membership_flags, ["basket", "member"])
    return probed.select(
        "item", "partner", (F.col("count") + coalesce_zero("met")).alias("baskets")
    ).where("baskets >= 2")


def neighbour_counts(memberships: DataFrame) -> DataFrame:
    """Count the distinct ``neighbours`` each ``item`` shares a basket with, omitting items that have none.

    Items with the same set of baskets form an equivalence class (``kind``), identified by two 64-bit digests of that set.
    They have the same neighbours, so only classes are paired, keyed by minimum item id and weighted by item count.
    """
    multi_item_baskets = memberships.where("size > 1")
    digests = (F.bit_xor(F.xxhash64(F.lit(salt), "basket")) for salt in range(2))
    with scratch_table(
        multi_item_baskets.groupBy("item").agg(F.struct(*digests).alias("digest"))
    ) as item_digests:
        class_ids = item_digests.groupBy("digest").agg(F.min("item").alias("kind"))
        item_classes = materialize(
            lookup_join(item_digests, class_ids, "digest").drop("digest")
        )
    class_weights = materialize(
        lookup_join(multi_item_baskets, item_classes, "item")
        .groupBy("basket", "kind")
        .agg(F.count("*").alias("weight"))
    )
    basket_sizes = class_weights.groupBy("basket").agg(
        F.count("*").alias("size"), F.sum("weight").alias("basket_weight")
    )
    neighbourhood_weights = _sum_neighbourhood_weights(
        materialize(
            lookup_join(class_weights, basket_sizes, "basket").withColumnRenamed(
                "kind", "item"
            )
        )
    )
    counts = neighbourhood_weights.select(
        F.col("item").alias("kind"), (F.col("weight") - 1).alias("neighbours")
    )
    return lookup_join(item_classes, counts, "kind").drop("kind")


def _sum_neighbourhood_weights(memberships: DataFrame) -> DataFrame:
    """For each ``item``, sum the ``weight`` of the distinct items in all its baskets, including itself."""
    with_largest = _with_largest_basket(memberships)
    in_largest = F.col("basket") == F.col("largest.basket")
    partners = memberships.select(
        "basket", "size", F.col("item").alias("partner"), "weight"
    )
    prefix_pairs = _join_pairs_by_tile(
        with_largest.where(~in_largest).drop("weight"), partners
    )
    candidates = prefix_pairs.select(
        "item", "largest.basket", "partner", "weight"
    ).distinct()
    outside_largest = lookup_join(
        candidates, partners, ["basket", "partner"], "left_anti"
    ).select("item", "weight")
    weights = outside_largest.union(
        with_largest.where(in_largest).select("item", "basket_weight")
    )
    return weights.groupBy("item").agg(F.sum("weight").alias("weight"))


def _with_largest_basket(memberships: DataFrame) -> DataFrame:
    largest_baskets = memberships.groupBy("item").agg(
        F.max(F.struct("size", "basket")).alias("largest")
    )
    return lookup_join(memberships, largest_baskets, "item", "inner")


def _join_pairs_by_tile(items: DataFrame, partners: DataFrame) -> DataFrame:
    tile_count = F.ceil(F.col("size") / TILE_ITEMS)
    replicated_items = items.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), tile_count - 1))
    )
    salted_partners = partners.withColumn(
        "tile", F.pmod(F.xxhash64("partner"), tile_count)
    ).drop("size")
    return replicated_items.join(salted_partners, ["basket", "tile"])


def pagerank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``item``'s PageRank ``score``, with edges weighted by the number of shared baskets.

    An item contributes equally to every other member of each of its baskets, so it receives each basket's total,
    summed at a hub node, minus its own contribution. A per-item hub applies that subtraction, so an iteration reads
    the scores only once and several iterations can share one plan and its edge shuffles. The smallest baskets
    need no hub: their contributions go directly to the per-item hubs of the other members.
    """
    multi_item_baskets = memberships.where("size > 1")
    uses_hub = F.col("size") > _MAX_DIRECT_PAIRING_SIZE
    degrees = multi_item_baskets.groupBy("item").agg(
        F.count_if(uses_hub).alias("pools"), F.sum(F.col("size") - 1).alias("weight")
    )
    nodes = materialize(degrees.withColumn("node", F.monotonically_increasing_id()))
    hubs = materialize(
        multi_item_baskets.select("basket")
        .distinct()
        .withColumn("hub", F.monotonically_increasing_id())
    )
    edges = materialize(
        lookup_join(
            lookup_join(multi_item_baskets, nodes, "item"), hubs, "basket"
        ).select("node", "hub", "weight", "size")
    )
    large_baskets = edges.where(uses_hub)
    small_baskets = edges.where(~uses_hub)
    pairs = small_baskets.join(
        small_baskets.selectExpr("hub", "node AS partner"), "hub"
    ).where("node != partner")
    node_to_hub = materialize(
        large_baskets.selectExpr("node", "hub", "weight", "1 AS times")
        .union(
            nodes.where("pools > 0").selectExpr("node", "-1 - node", "weight", "-pools")
        )
        .union(pairs.groupBy("node", -1 - F.col("partner"), "weight").count())
    )
    hub_to_node = large_baskets.select("hub", "node").union(
        nodes.selectExpr("-1 - node", "node")
    )
    node_count = max(nodes.count(), 1)

    contribution_sum = F.sum(F.col("score") / F.col("weight") * F.col("times")).alias(
        "pool"
    )
    score = ((1 - damping) / node_count + damping * F.sum("pool")).alias("score")
    scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
    checkpoints = ScratchChain()
    for iteration in range(1, iterations + 1):
        hub_totals = (
            lookup_join(node_to_hub, scores, "node")
            .groupBy("hub")
            .agg(contribution_sum)
        )
        scores = lookup_join(hub_to_node, hub_totals, "hub").groupBy("node").agg(score)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoints.advance(scores)
    return scores.join(nodes, "node").select("item", "score")
