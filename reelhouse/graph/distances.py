"""Shortest distances in an undirected graph, by frontier expansion with chain contraction.

Each iteration settles the nearest *pending* nodes and writes only their new neighbours. Most of a
social graph is reached in a few iterations, but the remainder can be an arbitrarily long tail. So
every few iterations, settled nodes are removed from the graph and each chain of nodes with degree
at most two is contracted to one arc, using pointer doubling in a logarithmic number of steps.
Distances for a chain's interior nodes are computed afterwards from its two endpoints.
"""

from functools import reduce

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.operators.skew import SkewAwareGrouping
from reelhouse.scratch import materialize, materialize_measured

RINGS_PER_CONTRACTION = 8


def compute_shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``distance`` from the nearest source.

    The edges ``a, b`` must be distinct.
    """
    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (node, end)", "1L AS length")
    pending = sources.selectExpr("node", "0L AS distance").distinct()
    # Node degrees never increase, so hubs only need to be detected once.
    hub_grouping = SkewAwareGrouping.of(arcs, "node")
    levels = []
    while True:
        settled, pending = _expand_frontier(arcs, pending, hub_grouping)
        if pending is None:
            break
        paths = _compress_paths(
            _remove_nodes(arcs, settled, hub_grouping), pending, hub_grouping
        )
        levels.append((settled, paths.filter("inside")))
        junction_paths = paths.filter("NOT inside AND node <> end")
        shortest_arcs = junction_paths.groupBy("node", "end").agg(
            *named(length="min(length)")
        )
        arcs = materialize(shortest_arcs)

    for previously_settled, paths in reversed(levels):
        endpoint_distances = hub_grouping.on("end").join(
            paths, settled.withColumnRenamed("node", "end")
        )
        interior_distances = endpoint_distances.groupBy("node").agg(
            *named(distance="min(distance + length)")
        )
        settled = materialize(
            previously_settled.union(settled).union(interior_distances)
        )
    return settled


def _expand_frontier(
    arcs: DataFrame, pending: DataFrame, hub_grouping: SkewAwareGrouping
) -> tuple[DataFrame, DataFrame | None]:
    """Settle the next frontiers. Return the settled nodes and the pending ones, or None if done."""
    settled = pending.limit(0)
    for remaining_steps in reversed(range(RINGS_PER_CONTRACTION + 1)):
        pending, metrics = materialize_measured(pending, nearest="min(distance)")
        if metrics["nearest"] is None:
            return settled, None
        if remaining_steps:
            frontier = pending.filter(f"distance = {metrics['nearest']}")
            settled = settled.union(frontier)
            candidates = hub_grouping.join(arcs, frontier).selectExpr(
                "end", "distance + length"
            )
            min_distances = (
                pending.union(candidates)
                .groupBy("node")
                .agg(*named(distance="min(distance)"))
            )
            pending = min_distances.join(settled, "node", "left_anti")
    return settled, pending


def _remove_nodes(
    arcs: DataFrame, nodes: DataFrame, hub_grouping: SkewAwareGrouping
) -> DataFrame:
    def anti_join(df: DataFrame, join_key: str) -> DataFrame:
        return hub_grouping.on(join_key).join(
            df, nodes.selectExpr(f"node AS {join_key}"), "left_anti"
        )

    return materialize(reduce(anti_join, ("node", "end"), arcs))


def _compress_paths(
    arcs: DataFrame, pending: DataFrame, hub_grouping: SkewAwareGrouping
) -> DataFrame:
    """Extend each arc until its ``end`` is a junction: a pending node or one of degree 3 or more.

    ``inside`` marks paths that do not start at a junction. Paths into dead ends are dropped.
    """
    chain_nodes = materialize(
        arcs.groupBy("node")
        .agg(*named(neighbours="count(*)", one="min(end)", other="max(end)"))
        .filter("neighbours <= 2")
        .join(pending, "node", "left_anti")
    )
    paths = (
        hub_grouping.on("end")
        .join(arcs, chain_nodes.withColumnRenamed("node", "end"), "left")
        .filter("neighbours IS DISTINCT FROM 1")
        .selectExpr(
            "node", "end AS via", "end", "IF(one = node, other, one) AS next", "length"
        )
    )
    previous_open_count = None
    while True:
        paths, metrics = materialize_measured(paths, open="count(next)")
        # If an iteration completes no path, the remaining open paths are cycles.
        if metrics["open"] in (0, previous_open_count):
            break
        previous_open_count = metrics["open"]
        continuations = paths.toDF("end", "next", "far_end", "far_next", "more")
        extended_paths = paths.join(continuations, ["end", "next"]).selectExpr(
            "node", "via", "far_end", "far_next", "length + more"
        )
        paths = paths.filter("next IS NULL").union(extended_paths)
    completed_paths = hub_grouping.join(
        paths.filter("next IS NULL"), chain_nodes, "left"
    )
    return completed_paths.selectExpr(
        "node", "end", "length", "neighbours IS NOT NULL AS inside"
    )
