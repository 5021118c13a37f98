"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from grandlivre.llm.cross_polytope import CrossPolytope, hadamard_transform
from grandlivre.llm.embedding_duplicates import near_duplicate_vectors
from tests.helpers import make_df, collect_row_counts
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicates(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.95, np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, labels, len(vectors)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    degrees = adjacency.sum(axis=1) - 1
    return Counter(
        (vec_id, degrees[vec_id], label, vec_id == label)
        for vec_id, label in enumerate(labels)
    )


def test_matches_brute_force_on_tight_and_loose_clusters(spark):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=48) + noise * rng.normal(size=(size, 48))
        for size, noise in [
            (40, 0),
            (90, 0.05),
            (90, 0.12),
            (90, 0.24),
            (3, 0.1),
            (150, 9),
        ]
    ]
    random_walk = np.cumsum(0.15 * rng.normal(size=(30, 48)), axis=0) + rng.normal(
        size=48
    )
    vectors = rng.permutation(np.concatenate([*clusters, random_walk])).astype(
        np.float32
    )
    vectors_df = make_df(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).repartition(3)
    assert collect_row_counts(
        near_duplicate_vectors(vectors_df, block_rows=25)
    ) == brute_force_duplicates(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e30, 2e30]),
        (22, [1.0, 2.0, 0.0]),
    ]
    vectors_df = make_df(spark, [*rows, (None, [1.0, 2.0])], VECTOR_SCHEMA)
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(vectors_df, "node", "kept")
    )
    assert collect_row_counts(result_df) == Counter(expected)


def test_empty_table(spark):
    assert near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).collect() == []


@pytest.mark.parametrize("vectors", [1000, 10**8])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_dissimilar_pairs(vectors):
    rng = np.random.default_rng(1)
    index = CrossPolytope.sized_for(vectors, 64, 0.95)
    anchors, orthogonal = l2_normalize(rng.normal(size=(1000, 64))), rng.normal(
        size=(1000, 64)
    )
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )

    def get_collision_rate(cosine):
        a, b = map(
            index.buckets,
            (anchors, cosine * anchors + (1 - cosine**2) ** 0.5 * orthogonal),
        )
        return ((a[..., :1] == b) | (a == b[..., :1])).any(axis=(1, 2)).mean()

    assert get_collision_rate(0.95) >= 0.999
    assert get_collision_rate(0.2) < 0.01


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert (hadamard_transform(np.eye(16)) == matrix).all()
