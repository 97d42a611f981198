"""Tests that LSH search finds the same near-duplicate links and groups as a brute-force comparison."""

import math

import numpy as np

from coppice.llm import embeddings
from coppice.llm.cross_polytope import hadamard_transform, tune_hash_family
from coppice.llm.embeddings import SearchSettings, find_near_duplicate_vectors
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_with_similarity(vectors, cosine, rng):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_pairs_chains_and_large_groups_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((300, 48))
    group_specs = [(400, 0.999), (150, 0.95), (60, 0.91)]
    groups = [
        make_vectors_with_similarity(np.tile(base[n], (count, 1)), cosine, rng)
        for n, (count, cosine) in enumerate(group_specs)
    ]
    above_threshold = make_vectors_with_similarity(base[10:110], 0.9001, rng)
    chained = make_vectors_with_similarity(above_threshold, 0.92, rng)
    below_threshold = make_vectors_with_similarity(base[110:210], 0.8999, rng)
    vectors = np.vstack(
        [
            base,
            *groups,
            above_threshold,
            chained,
            below_threshold,
            np.tile(base[0], (200, 1)),
            3 * base[5:9],
        ]
    )
    vectors = rng.permutation(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df, SearchSettings(block_size=32))
    assert collect_sorted_tuples(result_df) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_links_dense_group_without_pairwise_block_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(2)
    recorded_pairs = []
    original_close_clusters = embeddings._close_clusters

    def spy_close_clusters(*args):
        pairs = original_close_clusters(*args)
        recorded_pairs.extend(pairs.collect())
        return pairs

    monkeypatch.setattr(embeddings, "_close_clusters", spy_close_clusters)
    group = make_vectors_with_similarity(
        np.tile(rng.standard_normal(48), (3000, 1)), 0.998, rng
    )
    vectors_df = spark.createDataFrame(list(enumerate(group.tolist())), SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df, SearchSettings(block_size=8))
    assert collect_sorted_tuples(result_df) == [
        (n, 2999, 0, n == 0) for n in range(3000)
    ]
    assert len(recorded_pairs) < 100 and all(pair.all_link for pair in recorded_pairs)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *rows, (24, [1.0] * 100), (25, [2.5] * 100)],
        SCHEMA,
    )
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(vectors_df, "point", "n_links", "kept")
        )
    ) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (22, 0, 22, True),
            (23, 0, 23, True),
        ],
        *[(24, 1, 24, True), (25, 1, 24, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_hadamard_transform_matches_normalized_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_hash_family_tuned_for_billion_vectors_has_high_recall_at_threshold():
    rng = np.random.default_rng(1)
    family = tune_hash_family(64, 10**9, 0.9, 1e-4, 8, 42)
    vectors = rng.standard_normal((500, 64))
    neighbors = make_vectors_with_similarity(vectors, 0.9, rng)
    has_collision = np.zeros(500, bool)
    for table in range(family.tables):
        left = family.buckets(vectors, table)
        right = family.buckets(neighbors, table)
        has_collision |= ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1)
    assert has_collision.mean() >= 0.995
