"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node is contracted into the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of topology, so even a long
chain takes a logarithmic number of iterations, each on a smaller graph.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame

from reelhouse.analytics.views import get_all_links
from reelhouse.functions import named
from reelhouse.operators.skew import (
    SkewAwareGrouping,
    with_group_totals,
    with_salted_totals,
)
from reelhouse.scratch import materialize, materialize_measured
from reelhouse.sources.tables import Catalog


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a, b`` with its ``component`` and its size, ``nodes``.

    A component is identified by its lowest node id. Self-loops are ignored.
    """
    edges, metrics = materialize_measured(edges.filter("a <> b"), edges="count(*)")
    levels = []
    for priority in _generate_priorities():
        levels.append(materialize(_elect_leaders(edges, priority)))
        contracted = _contract_edges(edges, metrics["edges"], levels[-1])
        edges, metrics = materialize_measured(contracted, edges="count(*)")
        if not metrics["edges"]:
            break

    labels = levels.pop()
    for lower_level in reversed(levels):
        labels = lower_level.join(
            labels.toDF("leader", "top"), "leader", "left"
        ).selectExpr("node", "coalesce(top, leader) AS leader")
    labels = materialize(labels) if levels else labels
    aggregations = {"component": "min(node)", "nodes": "count(*)"}
    return with_salted_totals(labels, "leader", "node", **aggregations).drop("leader")


def _generate_priorities() -> Iterator[str]:
    """Yield one SQL expression template per iteration that ranks nodes for leader election.

    Callers link the members of a group to its lowest id, so the first iteration ranks by id. After
    that, each hash is used for two iterations, which a star needs to contract to a single node.
    """
    yield "{}"
    for seed in count():
        yield from [f"xxhash64({seed}, {{}})"] * 2


def _elect_leaders(edges: DataFrame, priority: str) -> DataFrame:
    preferred_endpoint = f"IF({priority.format('a')} < {priority.format('b')}, a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{preferred_endpoint} AS choice"
        )
        .groupBy("node")
        .agg(*named(leader=f"min_by(choice, {priority.format('choice')})"))
    )


def _contract_edges(edges: DataFrame, edge_count: int, leaders: DataFrame) -> DataFrame:
    # A hub's edges compress so well that AQE, which detects skew by size in bytes, can miss them.
    hub_grouping = SkewAwareGrouping.of(
        edges.selectExpr("explode(array(a, b)) AS node"), "node", at_most=edge_count
    )
    for endpoint in "ab":
        edges = hub_grouping.on(endpoint).join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}")
        )
    return (
        edges.filter("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def find_collaboration_components(catalog: Catalog) -> DataFrame:
    """Return each person's component id (its lowest movie id) and its people and movie counts."""
    # Link each person's movies to their lowest movie id instead of linking them pairwise.
    links = materialize(
        with_group_totals(get_all_links(catalog), "name", node="min(movie_id)")
    )
    movie_components = connected_components(
        links.selectExpr("movie_id AS a", "node AS b")
    )
    people = (
        links.filter("movie_id = node")
        .join(movie_components, "node", "left")
        .selectExpr(
            "name",
            "coalesce(component, node) AS component_id",
            "coalesce(nodes, 1) AS movies",
        )
    )
    people_with_counts = with_group_totals(people, "component_id", people="count(*)")
    return people_with_counts.select("name", "component_id", "people", "movies")
