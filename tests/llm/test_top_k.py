from math import floor, inf, nan

import numpy as np
import pyarrow as pa

from reelhouse.llm import top_k
from reelhouse.llm.kernels.arrays import to_list_array
from reelhouse.llm.kernels.pivots import PivotIndex
from reelhouse.llm.top_k import find_top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_embeddings, with_conflicting_columns


def brute_force_top_k(
    queries: dict[int, list], candidates: dict[int, list], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        ranked = sorted(
            (
                -sum(floor(1024 * a) * floor(1024 * b) for a, b in zip(query, vector)),
                vec_id,
            )
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            rows.append((query_id, rank, vec_id, -negated_score))
    return rows


def test_matches_brute_force_across_blocks_with_ties_and_unequal_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 15)
    monkeypatch.setattr(top_k, "BLOCK_CANDIDATES", 700)
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(2_000, 3)).round().tolist())
    )
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 2_000, 50)} | {
        -1: [0.3, -1.7, 0.01]
    }
    result_df = find_top_inner_products(
        *(make_embeddings(spark, side.items()) for side in (queries, vectors))
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, vectors, 10))


def test_pivot_bounds_prune_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-1_000, 1_000, (5_000, 4))
    index = PivotIndex.far_apart(vectors, 32)
    vector_array = to_list_array(vectors)
    rows = pa.table(
        {
            "vec_id": range(5_000),
            "vector": vector_array,
            "table": index.distances(vector_array),
        }
    )
    result = index.search(rows.slice(0, 20), rows, k=10)
    scores = np.where(np.eye(20, 5_000), -inf, vectors[:20] @ vectors.T)
    assert result["score"].to_pylist() == (-np.sort(-scores)[:, :10]).ravel().tolist()
    assert np.mean(result["evaluated"]) < 250


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [0.5, -0.0001],
        2: [0.5, -0.0001],
        3: [0.0, 0.0],
        4: [],
        5: [2e6],
        6: [2e6, 1.0],
    }
    invalid_rows = enumerate(
        [None, [1.0, None], [nan, 1.0], [1.0, -inf], [1e300, 0.0]], 10
    )
    rows = [
        *valid_vectors.items(),
        *invalid_rows,
        (1, valid_vectors[1]),
        (None, [1.0, 1.0]),
    ]
    embeddings = with_conflicting_columns(make_embeddings(spark, rows))
    actual = find_top_inner_products(embeddings, embeddings).collect()
    assert_same_rows(actual, brute_force_top_k(valid_vectors, valid_vectors, 10))


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    for queries, candidates in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_top_inner_products(queries, candidates).collect() == []
