from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.simhash import (
    GridJoinConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_fingerprint_edges,
)
from tests.llm.corpus import (
    make_docs_df,
    brute_force_components,
    edge_case_corpus,
    random_text,
    results,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hash_counts = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    majority_bits = (
        2 * sum(n for value, n in hash_counts.items() if value >> bit & 1)
        > len(shingles)
        for bit in range(64)
    )
    return sum(1 << bit for bit, is_set in enumerate(majority_bits) if is_set)


def signed(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def corpus():
    """Return the edge case corpus plus progressively edited copies, with each row's fingerprint and component id."""
    rng, docs = Random(2), edge_case_corpus()
    words = random_text(rng, 600).split()
    for doc_id in range(2000, 2030):
        words[rng.randrange(len(words))] = "edited"
        docs.append((doc_id, " ".join(words)))
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [simhash(text) for _, text in docs]
    components = brute_force_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    assert len(set(fingerprints[-30:])) > len(set(components[-30:]))
    return docs, list(zip(ids, map(signed, fingerprints), components))


def test_edge_cases_match_brute_force(spark, corpus):
    docs, expected = corpus
    actual_df = find_near_duplicates(
        make_docs_df(spark, docs, "fingerprint", "component_id")
    )
    assert results(actual_df, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )


def test_keeps_one_row_per_component(spark, corpus):
    docs, expected = corpus
    sorted_rows = sorted(expected, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [fingerprint % 2**64 for _, fingerprint, _ in sorted_rows]
    representatives = brute_force_components(
        range(len(fingerprints)),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4,
    )
    actual = results(drop_near_duplicates(make_docs_df(spark, docs)), "doc_id")
    assert actual == Counter(sorted_rows[row][:1] for row in set(representatives))


@pytest.mark.parametrize(
    ("radius", "join"),
    [
        (4, GridJoinConfig()),
        (4, GridJoinConfig(grids=2)),
        (4, GridJoinConfig(8, 1)),
        (3, GridJoinConfig(4, 9, tile_side=3)),
        (7, GridJoinConfig()),
    ],
)
def test_grid_join_components_match_brute_force(spark, radius, join):
    rng, fingerprints = Random(radius), {0, 1, 2**64 - 1, 2**63 - 1}
    for _ in range(200):
        base_fingerprint, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.randint(radius - 1, radius + 1)
        )
        fingerprints |= {
            base_fingerprint,
            base_fingerprint ^ sum(1 << bit for bit in flipped_bits),
        }
    fingerprints = sorted(fingerprints)
    nodes = list(map(signed, fingerprints))
    nodes_df = spark.createDataFrame(np.array(nodes)).toDF("node")
    edges = set(
        map(frozenset, find_fingerprint_edges(nodes_df, radius, join).collect())
    )
    actual = brute_force_components(
        nodes, lambda i, j: frozenset((nodes[i], nodes[j])) in edges
    )
    assert actual == brute_force_components(
        nodes, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    cluster = np.array([1 << i | 1 << j for i in range(63) for j in range(i)])
    edges = find_fingerprint_edges(
        spark.createDataFrame(cluster).toDF("node"), 4, GridJoinConfig(tile_side=256)
    ).collect()
    assert {node for edge in edges for node in edge} == set(cluster.tolist())
    assert len(edges) < 10 * len(cluster)


def test_handles_empty_input(spark):
    assert not find_near_duplicates(make_docs_df(spark, [])).collect()
