"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tellerlake.llm.embedding_dedup import BLOCK_ROWS, group_near_duplicate_vectors
from tests.llm.corpora import sort_nulls_last, create_documents_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_duplicate_search(session, vectors, labels, **options):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = group_near_duplicate_vectors(
        create_documents_df(session, rows, EMBEDDING_SCHEMA), **options
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    return result_df.toPandas().sort_values("vec_id"), adjacency


def test_recall_is_high_for_pairs_just_above_threshold(session):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(1200, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(base_vectors, 0.9301, rng),
            rotate_to_cosine(base_vectors, 0.9299, rng),
        ]
    )
    actual, adjacency = run_duplicate_search(
        session, vectors, np.zeros(3600, int), sample_rows=1000
    )
    expected_link_counts = adjacency.sum(axis=1) - 1
    assert (
        actual.n_links <= expected_link_counts
    ).all() and expected_link_counts.sum() == 2400
    assert actual.n_links.sum() / expected_link_counts.sum() >= 0.98


@pytest.mark.parametrize("tile_rows", [32, 128])
def test_clusters_duplicates_and_chains_match_brute_force_across_tiles(
    session, tile_rows
):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(200, 30)))
    cluster = rotate_to_cosine(np.repeat(base_vectors[:1], 150, axis=0), 0.995, rng)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [base_vectors, cluster, cluster[:20], 7 * base_vectors[:5], *chain]
    )
    labels = (np.arange(len(vectors)) % 3 == 0) & (np.arange(len(vectors)) < 370)
    actual, adjacency = run_duplicate_search(
        session, vectors, labels.astype(int), tile_rows=tile_rows, recall=1.0
    )
    assert actual.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    reachable = np.linalg.matrix_power(adjacency.astype(float), 16) > 0
    assert actual.component_id.tolist() == reachable.argmax(axis=1).tolist()
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_link_counts_are_exact_for_multi_block_cluster_in_one_tile(session):
    rng = np.random.default_rng(2)
    centroid = l2_normalize(rng.normal(size=(1, 16)))
    vectors = rotate_to_cosine(
        np.repeat(centroid, 2 * BLOCK_ROWS + 100, axis=0), 0.9, rng
    )
    actual, adjacency = run_duplicate_search(
        session, vectors, np.zeros(len(vectors), int), sample_rows=8
    )
    assert actual.n_links.sum() > len(vectors)
    assert actual.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()


def test_handles_edge_case_rows(session):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    singletons += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    near_duplicates = [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e200, 2e200], 1),
        (None, [1.0, 2.1], 1),
    ]
    high_dim_rows = [(40, [1.0] * 900, 1), (41, [2.0] * 900, 1)]
    actual = group_near_duplicate_vectors(
        create_documents_df(
            session, singletons + near_duplicates + high_dim_rows, EMBEDDING_SCHEMA
        )
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in near_duplicates]
    assert sort_nulls_last(actual) == sort_nulls_last(
        [*expected, (40, 1, 40, True), (41, 1, 40, False)]
    )


@pytest.mark.parametrize("rows", [[], [(5, [1.0], 1)]])
def test_handles_empty_and_single_row_input(session, rows):
    actual = group_near_duplicate_vectors(
        create_documents_df(session, rows, EMBEDDING_SCHEMA)
    ).collect()
    assert sort_nulls_last(actual) == [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
