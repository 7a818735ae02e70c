from math import inf, nan

import numpy as np

from reelhouse.llm import near_vectors
from reelhouse.llm.kernels.grid import LEAF_SIZE, Grid
from reelhouse.llm.near_vectors import (
    find_candidate_block_pairs,
    find_similar_vector_components,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_embeddings,
    reference_components,
    with_conflicting_columns,
)


def test_multi_block_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(near_vectors, "FAN_OUT", 3)
    vectors = np.random.default_rng(0).normal(size=(2_000, 5)) * [3, 2, 1, 1, 0.5]
    vectors = np.vstack([vectors, vectors[:20].repeat(10, axis=0)])
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.99
    components = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    assert_same_rows(
        find_similar_vector_components(
            embeddings_df, min_cosine=0.99, n_axes=3
        ).collect(),
        [
            (node, int(adjacency[node].sum()) - 1, min_id, node == min_id)
            for node, min_id in components.items()
        ],
    )


def test_prunes_distant_blocks_and_leaves(spark):
    grid = Grid(np.eye(1), min_cosine=0.9)
    points_df = spark.range(40).selectExpr("id AS block", "array(id * 0.3D) AS point")
    expected_pairs = [(a, b) for a in range(40) for b in (a, a + 1) if b < 40]
    assert_same_rows(
        find_candidate_block_pairs(points_df, grid, 40).collect(), expected_pairs
    )

    points = np.linspace(0, 16, 16 * LEAF_SIZE)[:, None]
    assert (
        len(
            list(grid.near_leaves(points, slice(0, len(points)), slice(0, len(points))))
        )
        == 16 + 15
    )


def test_handles_edge_cases(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [inf, 1.0],
    ]
    similar = [[1.0, 0.0], [1.0, 0.0], [1.0], [1e300, 1e299], [1e-300, 0.0, 0.0]]
    rows = [
        *enumerate([*invalid, *similar, [-1.0, 0.0]]),
        (8, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [
        (n, 4, 8, n == 8) if 8 <= n <= 12 else (n, 0, n, True) for n in range(14)
    ]
    result_df = find_similar_vector_components(
        with_conflicting_columns(make_embeddings(spark, rows))
    )
    assert_same_rows(result_df.collect(), expected)


def test_handles_input_without_valid_vectors(spark):
    assert find_similar_vector_components(make_embeddings(spark, [])).collect() == []
    assert find_similar_vector_components(
        make_embeddings(spark, [(3, None)])
    ).collect() == [(3, 0, 3, True)]
