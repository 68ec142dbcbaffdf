import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.embeddings import IndexLayout, find_similar_vectors
from tallyhouse.llm.quantizer import ProductQuantizer
from tests.llm.corpus import brute_force_components, results, with_passthrough_columns

RADIUS = math.sqrt(2 - 2 * 0.98)


def make_clustered_vectors(rng, num_clusters, dimensions):
    """Generate unit vectors in clusters of six, with within-cluster cosine similarities above and below 0.98."""
    vectors = np.repeat(rng.normal(size=(num_clusters, dimensions)), 6, axis=0)
    vectors += rng.normal(0, 0.14, vectors.shape)
    return rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def edge_case_vectors():
    rng = np.random.default_rng(0)
    rows = [
        (n, (vector * (n % 5 + 1)).tolist(), n % 2)
        for n, vector in enumerate(make_clustered_vectors(rng, 70, 13))
    ]
    base_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 13,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
        [math.inf, *base_vector[1:]],
    ]
    return rows + [
        *((1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)),
        *(
            (2000 + i, base_vector, label)
            for i, label in enumerate([0, 0, 1, None, None])
        ),
        (3000, [*base_vector, 0.0], 0),
        (3001, [2.0], 0),
        (3002, [3.0], 0),
        rows[1],
        (None, rows[2][1], 0),
        (None, [1.0, 2.0], 0),
    ]


def brute_force_reference(rows):
    def normalize(vector):
        values = np.array(vector or [0], float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else None
        )

    ids = [row[0] for row in rows]
    unit_vectors = [None if row[2] is None else normalize(row[1]) for row in rows]

    def has_edge(i, j):
        if (
            i == j
            or unit_vectors[i] is None
            or unit_vectors[j] is None
            or len(unit_vectors[i]) != len(unit_vectors[j])
        ):
            return False
        return rows[i][2] == rows[j][2] and unit_vectors[i] @ unit_vectors[j] >= 0.98

    for i, component in enumerate(brute_force_components(ids, has_edge)):
        yield ids[i], sum(
            has_edge(i, j) for j in range(len(rows))
        ), component, component == ids[i]


def assert_matches_reference(spark, rows, layout):
    vectors_df = with_passthrough_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"),
        "kept",
    )
    actual = results(
        find_similar_vectors(vectors_df, 0.98, layout),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert actual == Counter(brute_force_reference(rows))


@pytest.mark.parametrize(
    "layout",
    [
        IndexLayout(),
        IndexLayout(sample_rows=40, list_rows=20, subspaces=2, tile_side=6),
    ],
    ids=["one list", "many lists in tiles, learnt from a sample"],
)
def test_edge_cases_match_brute_force(spark, layout):
    assert_matches_reference(spark, edge_case_vectors(), layout)


def test_link_counts_are_exact_for_dense_near_duplicate_cluster(spark):
    cluster = 1 + np.random.default_rng(1).normal(0, 0.13, (300, 16))
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(cluster)]
    assert_matches_reference(spark, rows, IndexLayout(list_rows=60, tile_side=32))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)]], ids=["no rows", "no usable vector"]
)
def test_handles_input_without_valid_vectors(spark, rows):
    assert_matches_reference(spark, rows, IndexLayout())


def test_index_has_full_recall_and_reranks_few_pairs():
    unit_vectors = make_clustered_vectors(np.random.default_rng(2), 500, 64)
    index = ProductQuantizer.fit(unit_vectors[:1000], lists=30, subspaces=8)
    assignments, codes, errors = index.encode(unit_vectors)
    probes = index.probes(unit_vectors, assignments, RADIUS)
    candidate_mask = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
    for list_id in range(30):
        member_ids = np.flatnonzero(assignments == list_id)
        query_ids = np.flatnonzero(probes[:, list_id])
        member_idx, query_idx = index.shortlist(
            unit_vectors[query_ids],
            list_id,
            codes[member_ids],
            errors[member_ids],
            RADIUS,
        )
        candidate_mask[member_ids[member_idx], query_ids[query_idx]] = True
    assert (candidate_mask | candidate_mask.T)[
        unit_vectors @ unit_vectors.T >= 0.98
    ].all()
    assert probes.mean() < 0.3 and candidate_mask.mean() < 0.005
