"""Exact top-k maximum inner product search with pivot-based pruning.

Each vector's distances to a set of pivots are precomputed. They give a lower bound on its distance
to a query, and therefore an upper bound on their inner product. Each task takes one query block and
one candidate block, evaluates candidates in order of their bounds, and stops once no remaining
candidate can enter the top k (``kernels.pivots``). Block results are then merged per query.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from reelhouse.functions import named
from reelhouse.llm.frames import (
    checkpoint,
    checkpoint_with_metrics,
    deterministic_uniform,
)
from reelhouse.llm.kernels.arrays import to_padded_matrix
from reelhouse.llm.kernels.pivots import PivotIndex
from reelhouse.llm.vectors import to_finite_vectors
from reelhouse.operators.skew import top_k_per_group
from reelhouse.sources.tables import create_small_table

BLOCK_QUERIES = 2_048
BLOCK_CANDIDATES = 8_192
PIVOT_SAMPLE_SIZE = 2_048

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1_024,
    n_pivots: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantized to
    floor(``scale`` * x), so scores are exact integers. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the lower id, and a query never matches its own id. Pivots
    are chosen from at most ``PIVOT_SAMPLE_SIZE`` candidates and do not affect the result.

    A vector is excluded if it is null, has a null or non-finite component, or has a quantized
    squared norm that could reach 9e18 and risk 64-bit overflow. Shorter and empty vectors are
    zero-padded. Rows with a null id are dropped, and duplicate ids keep their maximum vector. Other
    columns are ignored. Returns no rows if either input is empty.
    """
    if k < 1 or n_pivots < 1:
        raise ValueError("Expected k >= 1 and n_pivots >= 1.")
    metric_exprs = {"count": "count(*)", "width": "max(size(vector))"}
    queries, query_stats = checkpoint_with_metrics(
        _quantize(queries, scale), **metric_exprs
    )
    candidates, candidate_stats = checkpoint_with_metrics(
        _quantize(candidates, scale), **metric_exprs
    )
    if not query_stats["count"] or not candidate_stats["count"]:
        return create_small_table(queries.sparkSession, [], _RESULT_SCHEMA)

    sample = to_padded_matrix(
        _sample_vectors(candidates, candidate_stats["count"]),
        max(query_stats["width"], candidate_stats["width"], 1),
    )
    pivots = PivotIndex.far_apart(sample, n_pivots)
    query_blocks = ("query_block", -(-query_stats["count"] // BLOCK_QUERIES))
    candidate_blocks = (
        "candidate_block",
        -(-candidate_stats["count"] // BLOCK_CANDIDATES),
    )

    @arrow_udf("array<double>")
    def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
        return pivots.distances(vectors)

    def group_by_block_pair(
        vectors: DataFrame, own_blocks: tuple[str, int], other_blocks: tuple[str, int]
    ):
        block_exprs = {
            own_blocks[0]: f"int(pmod(xxhash64(vec_id), {own_blocks[1]}))",
            other_blocks[0]: f"explode(sequence(0, {other_blocks[1] - 1}))",
        }
        with_distances = checkpoint(
            vectors.withColumn("table", compute_pivot_distances("vector"))
        )
        return with_distances.select("*", *named(**block_exprs)).groupBy(
            "query_block", "candidate_block"
        )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pivots.search(query_block, candidate_block, k)

    block_results = (
        group_by_block_pair(queries, query_blocks, candidate_blocks)
        .cogroup(group_by_block_pair(candidates, candidate_blocks, query_blocks))
        .applyInArrow(
            search_block_pair,
            "query_id bigint, vec_id bigint, score bigint, evaluated bigint",
        )
    )
    top_matches = top_k_per_group(block_results, ["query_id"], "score DESC, vec_id", k)
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    squared_norm_bound = (
        f"aggregate(vector, 0D, (total, x) -> total + pow(abs(x * {scale}) + 1, 2))"
    )
    valid_vectors = to_finite_vectors(embeddings).filter(f"{squared_norm_bound} < 9e18")
    return valid_vectors.withColumn(
        "vector", expr(f"transform(vector, x -> floor(x * {scale}))")
    )


def _sample_vectors(candidates: DataFrame, count: int) -> pa.ChunkedArray:
    sampled = candidates.filter(
        deterministic_uniform("vec_id") < 2 * PIVOT_SAMPLE_SIZE / count
    )
    return (
        sampled.orderBy(deterministic_uniform("vec_id"))
        .limit(PIVOT_SAMPLE_SIZE)
        .toArrow()["vector"]
    )
