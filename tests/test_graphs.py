from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import baskets
from tallyhouse.operators.components import component_roots
from tests.compare import assert_same_rows
from tests.helpers import collect_as_dict
from tests.marketplace import frame


@pytest.fixture(scope="module")
def contents():
    """Generate many small baskets, two of equal size, and three overlapping ones that span several tiles."""
    rng = Random(2)
    sizes = [*(rng.randint(1, 5) for _ in range(150)), 40, 40, 140, 200, 300]
    return {
        basket: rng.sample(range(60 if size < 10 else 350), size)
        for basket, size in enumerate(sizes)
    }


@pytest.fixture(scope="module")
def members(spark, contents):
    rows = [(basket, item) for basket, items in contents.items() for item in items]
    edge_case_rows = [*rows[:50], (None, 1), (1, None), (999, 999)]
    return baskets.basket_memberships(
        frame(spark, rows + edge_case_rows, "cart int, thing int"), "cart", "thing"
    )


@pytest.fixture(scope="module")
def weights(contents):
    return Counter(
        pair for items in contents.values() for pair in permutations(items, 2)
    )


def test_cooccurrence_counts_match_brute_force(members, weights):
    expected = [
        (a, b, count) for (a, b), count in weights.items() if a < b and count >= 2
    ]
    assert_same_rows(baskets.count_cooccurrences(members).collect(), expected)


def test_neighbour_counts_match_brute_force(members, weights):
    assert collect_as_dict(
        baskets.neighbour_counts(members), "item", "neighbours"
    ) == Counter(a for a, _ in weights)


def test_pagerank_matches_power_iteration(members, weights):
    out_weights = Counter()
    for (a, _), weight in weights.items():
        out_weights[a] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(6):
        contributions = defaultdict(float)
        for (a, b), weight in weights.items():
            contributions[b] += scores[a] * weight / out_weights[a]
        scores = {
            node: 0.15 / len(out_weights) + 0.85 * total
            for node, total in contributions.items()
        }
    assert collect_as_dict(
        baskets.pagerank(members, iterations=6), "item", "score"
    ) == pytest.approx(scores, rel=1e-10)


def test_large_basket_avoids_pair_explosion(spark):
    """A self-join of this basket would produce ten billion rows."""
    size = 100_000
    large_basket_df = spark.range(size).select(F.lit(0).alias("cart"), "id")
    members = baskets.basket_memberships(
        large_basket_df.union(frame(spark, [(1, 7), (1, 8), (1, -1)], "a int, b long")),
        "cart",
        "id",
    )
    assert baskets.count_cooccurrences(members).collect() == [(7, 8, 2)]
    counts_df = baskets.neighbour_counts(members).groupBy("neighbours").count()
    assert collect_as_dict(counts_df, "neighbours", "count") == {
        2: 1,
        size: 2,
        size - 1: size - 2,
    }


def test_identical_large_baskets_avoid_pair_explosion(spark):
    size = 100_000
    large_baskets_df = spark.range(2 * size).selectExpr(
        f"id DIV {size} AS cart", f"id % {size} AS id"
    )
    members = baskets.basket_memberships(
        large_baskets_df.union(frame(spark, [(2, 7), (2, -1)], "a int, b long")),
        "cart",
        "id",
    )
    counts_df = baskets.neighbour_counts(members).groupBy("neighbours").count()
    assert collect_as_dict(counts_df, "neighbours", "count") == {
        1: 1,
        size: 1,
        size - 1: size - 1,
    }


def test_connected_components_match_min_label_propagation(spark):
    rng = Random(4)
    path_nodes = rng.sample(range(1000, 1400), 400)
    edges = [*pairwise(path_nodes), *((2050, n) for n in range(2000, 2100))]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    roots_df = component_roots(
        frame(spark, [*edges, edges[0], (5, None)], "a int, b int")
    )
    assert collect_as_dict(roots_df, "node", "root") == {
        node: root for node, root in labels.items() if root < node
    }


def test_id_encoding_preserves_neighbour_counts(members, weights):
    encoded_df, lookup_df = baskets.encode_ids(
        members.withColumn("thing", F.concat(F.lit("thing "), "item")),
        "basket",
        "thing",
    )
    assert {dtype for _, dtype in encoded_df.dtypes} == {"bigint"}
    counts_df = baskets.neighbour_counts(
        baskets.basket_memberships(encoded_df, "basket", "item")
    ).join(lookup_df, "item")
    assert collect_as_dict(counts_df, "name", "neighbours") == Counter(
        f"thing {a}" for a, _ in weights
    )
