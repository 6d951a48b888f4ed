"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.support import add_conflicting_columns, connected_components
from tests.support import assert_rows, collect_rows
from visitcast.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from visitcast.workspace import create_small_dataframe


def frame(spark, rows, element_type="FLOAT"):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, list(rows), f"vec_id BIGINT, embedding ARRAY<{element_type}>"
        )
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction by the angle with the given cosine."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    unit_vectors = normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("pivots", [None, PivotIndex.max_pivots])
def test_high_recall_just_above_threshold_and_no_matches_just_below(spark, pivots):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            7 * rotate_vectors(base_vectors[:500], 0.9001, rng),
            rotate_vectors(base_vectors[500:], 0.8999, rng),
        ]
    )
    result = find_near_duplicate_vectors(
        frame(spark, enumerate(vectors.tolist())), index=PivotIndex(pivots=pivots)
    )
    actual, expected = (
        np.array([row[1] for row in sorted(rows)])
        for rows in (collect_rows(result), brute_force_dedup(vectors))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() == 970


@pytest.mark.parametrize("block_size", [512, 24])
def test_dense_cluster_counts_are_exact_for_any_block_size(spark, block_size):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(400, 32)))
    cluster = rotate_vectors(np.repeat(base_vectors[7:8], 200, axis=0), 0.995, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            np.repeat(cluster[:1], 30, axis=0),
            np.repeat(base_vectors[9:10], 30, axis=0),
        ]
    )
    index = PivotIndex(block_size=block_size)
    assert_rows(
        find_near_duplicate_vectors(
            frame(spark, enumerate(vectors.tolist())), index=index
        ),
        brute_force_dedup(vectors),
    )


def test_loose_cluster_and_cluster_boundary_matches_are_independent_of_block_size(
    spark,
):
    rng = np.random.default_rng(3)
    centres = normalize(rng.normal(size=(2, 32)))
    cluster_specs = [(0, 0.995, 200), (0, 0.905, 100), (1, 0.955, 300)]
    vectors = np.vstack(
        [
            rotate_vectors(np.tile(centres[i], (size, 1)), cosine, rng)
            for i, cosine, size in cluster_specs
        ]
    )
    df = frame(spark, enumerate(vectors.tolist()))
    single_block, multi_block = (
        collect_rows(find_near_duplicate_vectors(df, index=PivotIndex(block_size=size)))
        for size in (1000, 16)
    )
    assert sorted(multi_block) == sorted(single_block)
    actual, expected = (
        np.array([row[1] for row in sorted(result)])
        for result in (multi_block, brute_force_dedup(vectors))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_dense_cluster_does_not_inflate_shuffle_size(spark):
    rng = np.random.default_rng(4)
    index = PivotIndex(block_size=64)
    base_vectors = normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base_vectors, rotate_vectors(np.tile(base_vectors[0], (2000, 1)), 0.995, rng)]
    )
    df = frame(spark, enumerate(vectors.tolist())).selectExpr(
        "xxhash64(vec_id) AS digest_low", "embedding AS vector"
    )
    tiles = index.tiles(index.with_crowds(index.describe(df, len(vectors)), 0.9))
    assert tiles.count() < 1.25 * index.nearest * len(vectors)


def test_retrieves_only_vectors_with_near_neighbours_for_one_list_each(spark):
    rng = np.random.default_rng(5)
    index = PivotIndex()
    base_vectors = normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack([base_vectors, rotate_vectors(base_vectors[:100], 0.98, rng)])
    df = frame(spark, enumerate(vectors.tolist()))
    df = df.selectExpr(
        "vec_id AS digest_high", "xxhash64(vec_id) AS digest_low", "embedding AS vector"
    )
    retrieved = index.retrieve(
        index.with_crowds(index.describe(df, len(vectors)), 0.9), 0.9
    )
    ids = [vec_id for vec_id, in collect_rows(retrieved.select("digest_high"))]
    assert set(ids) >= {*range(100), *range(3000, 3100)}
    assert len(ids) < 0.1 * len(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (24, [5.0]),
    ]
    id_edge_cases = [(None, [1.0, 2.0]), (24, [5.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), 22, 23, None)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (24, 1, 24, True),
        (24, 1, 24, True),
    ]
    assert_rows(
        find_near_duplicate_vectors(
            frame(
                spark,
                [*enumerate(invalid_vectors), *valid_rows, *id_edge_cases],
                "DOUBLE",
            )
        ),
        expected,
    )
