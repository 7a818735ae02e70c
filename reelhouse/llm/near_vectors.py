"""Cluster near-duplicate embeddings with an epsilon grid order join.

Unit vectors with high cosine similarity lie within a distance epsilon of each other. They are
projected onto their leading principal axes and sorted by their cell in a grid of width epsilon, so
that a contiguous range of vectors has a small bounding box. Pairs of ranges are split recursively
and pruned once their bounding boxes are more than epsilon apart. Spark recurses down to fixed-size
blocks, and the recursion continues within each task (``kernels.grid``). No link is missed.

How much is pruned depends on the data. If vectors are spread uniformly in all directions, no two
bounding boxes are far apart and every pair of blocks is compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    lit,
    transform,
    xxhash64,
)

from reelhouse.functions import named
from reelhouse.graph.components import connected_components
from reelhouse.llm.frames import (
    join_lookup,
    with_global_position,
    checkpoint,
    checkpoint_with_metrics,
)
from reelhouse.llm.kernels.grid import Grid, compute_moments, compute_principal_axes
from reelhouse.llm.vectors import to_finite_vectors
from reelhouse.operators.skew import with_salted_totals

# A block holds BLOCK_VECTORS vectors, or fewer if their total element count would exceed BLOCK_VALUES.
BLOCK_VECTORS, BLOCK_VALUES = 8_192, 1 << 21
FAN_OUT = 16

_IS_NONZERO_VECTOR = "nvl(exists(vector, x -> x <> 0), false)"


def find_similar_vector_components(
    embeddings: DataFrame, min_cosine: float = 0.9, n_axes: int = 8
) -> DataFrame:
    """Find connected components of vectors with cosine similarity of at least ``min_cosine``.

    Requires ``vec_id`` and ``embedding``. Returns ``vec_id``, ``n_links`` (the number of similar
    vectors), ``component_id`` (the minimum id in the component) and ``kept`` (whether the vector
    has that id). Similarity is computed in double precision. ``n_axes`` sets the number of grid
    dimensions and does not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Shorter vectors are zero-padded. Identical vectors are linked and searched only once. Rows with
    a null id are dropped, and duplicate ids are deduplicated by keeping the maximum vector. Other
    columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("Expected -1 <= min_cosine <= 1.")
    vectors = to_finite_vectors(embeddings)
    digest = array([xxhash64(lit(seed), "vector") for seed in range(2)])
    valid_vectors = vectors.filter(_IS_NONZERO_VECTOR).withColumn("digest", digest)
    digest_aggs = {"node": "min(vec_id)", "copies": "count(*)"}
    members, metrics = checkpoint_with_metrics(
        with_salted_totals(
            checkpoint(valid_vectors), "digest", "vec_id", **digest_aggs
        ),
        distinct="count_if(vec_id = node)",
        width="max(size(vector))",
    )
    if not metrics["distinct"]:
        return _to_singleton_components(vectors)

    distinct_vectors = members.filter("vec_id = node").select(
        "node", "copies", "vector"
    )
    grid = Grid(
        _fit_principal_axes(distinct_vectors, metrics["width"], n_axes), min_cosine
    )
    block_links = checkpoint(_links(distinct_vectors, grid, metrics["distinct"]))
    components = connected_components(block_links.selectExpr("node AS a", "root AS b"))
    linked_nodes = (
        block_links.groupBy("node")
        .agg(*named(links="sum(links)"))
        .join(components, "node")
    )
    results = join_lookup(members, linked_nodes, "node", "left").selectExpr(
        "vec_id",
        "nvl(links, 0) + copies - 1 AS n_links",
        "nvl(component, node) AS component_id",
    )
    invalid_vectors = vectors.filter(f"NOT {_IS_NONZERO_VECTOR}")
    return results.selectExpr("*", "vec_id = component_id AS kept").union(
        _to_singleton_components(invalid_vectors)
    )


def _to_singleton_components(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept"
    )


def _fit_principal_axes(vectors: DataFrame, width: int, n_axes: int) -> np.ndarray:
    """Compute the leading principal axes of all vectors from their (width + 1) ** 2 moments."""
    moments = (
        vectors.select("vector")
        .mapInArrow(partial(compute_moments, width=width), "entry bigint, total double")
        .groupBy("entry")
        .agg(*named(total="sum(total)"))
        .toArrow()
        .sort_by("entry")
    )
    return compute_principal_axes(
        moments["total"].to_numpy().reshape(width + 1, width + 1), n_axes
    )


def _links(vectors: DataFrame, grid: Grid, n_vectors: int) -> DataFrame:
    """Return the ``links`` count and local component ``root`` per linked ``node`` and block pair."""

    @arrow_udf("array<double>")
    def project(vector: pa.Array) -> pa.Array:
        return grid.points(vector)

    def link_block_pair(block_pair: pa.Table) -> pa.Table:
        return grid.link_blocks(block_pair)

    projected = checkpoint(vectors.withColumn("point", project("vector")))
    cell = transform("point", lambda x: floor(x / grid.epsilon))
    ordered = with_global_position(
        projected.withColumn("cell", cell), "cell", "node"
    ).drop("cell")
    block_size = min(BLOCK_VECTORS, -(-BLOCK_VALUES // len(grid.axes)))
    blocks = checkpoint(ordered.select("*", *named(block=f"position DIV {block_size}")))
    pairs = find_candidate_block_pairs(blocks, grid, -(-n_vectors // block_size))
    pair_blocks = pairs.selectExpr(
        "a", "b", "explode(array_distinct(array(a, b))) AS block"
    )
    tiles = blocks.join(pair_blocks, "block").groupBy("a", "b")
    return tiles.applyInArrow(link_block_pair, "node bigint, links bigint, root bigint")


def find_candidate_block_pairs(
    points: DataFrame, grid: Grid, n_blocks: int
) -> DataFrame:
    """Return the block pairs ``a <= b`` whose points may lie within epsilon of each other."""
    axes = range(grid.axes.shape[1])
    low = array([F.min(col("point")[axis]) for axis in axes])
    high = array([F.max(col("point")[axis]) for axis in axes])
    gaps = (
        f"greatest(0, a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}])" for i in axes
    )
    within_epsilon = (
        f"{' + '.join(f'pow({gap}, 2)' for gap in gaps)} <= {grid.epsilon**2}"
    )

    interval_size = FAN_OUT
    while interval_size < n_blocks:
        interval_size *= FAN_OUT
    pairs = points.sparkSession.sql("SELECT 0L AS a, 0L AS b")
    while interval_size := interval_size // FAN_OUT:
        intervals = points.groupBy(expr(f"block DIV {interval_size}").alias("interval"))
        bounding_boxes = checkpoint(intervals.agg(low.alias("low"), high.alias("high")))
        for side in "ab":
            children = explode(
                expr(f"sequence({side} * {FAN_OUT}, ({side} + 1) * {FAN_OUT} - 1)")
            )
            side_boxes = bounding_boxes.toDF(side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, children).join(side_boxes, side)
        pairs = checkpoint(
            pairs.filter(f"a <= b AND {within_epsilon}").select("a", "b")
        )
    return pairs
