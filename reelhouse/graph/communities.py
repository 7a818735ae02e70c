"""Community detection for people and movies by bipartite modularity optimization (Barber, 2007).

With the communities of one side fixed, each node on the other side can select its best community
independently, so a whole side is updated in parallel. This alone converges to small communities,
so between sweeps, communities are merged where that gains modularity, until the measured
modularity stops improving. Labels are movie ids and ties are broken by label, so the result is
deterministic.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelhouse.functions import named
from reelhouse.graph.network import OPPOSITE_SIDE, BipartiteGraph
from reelhouse.graph.routes import PartitionedLinks
from reelhouse.operators import skew
from reelhouse.operators.skew import SkewAwareGrouping
from reelhouse.scratch import materialize, materialize_measured
from reelhouse.sources.tables import Catalog


class _CommunityAssignment(NamedTuple):
    """Each node's ``degree`` and ``community``, and the modularity of the assignment.

    Movies also have a ``tally`` of link counts per person community, which is empty for hubs.
    """

    people: DataFrame
    movies: DataFrame
    modularity: float
    untallied_movies: int


def detect_communities(catalog: Catalog, min_gain: float = 0.005) -> DataFrame:
    """Assign each person and movie a ``community``, iterating while the gain exceeds ``min_gain``."""
    graph = BipartiteGraph.of(catalog)
    core = graph.core
    people = core.links.filter("movie = first_movie").selectExpr(
        "person", "person_degree AS degree"
    )
    with PartitionedLinks.along(core) as links:
        best, gain = _sweep(links, people, _seed_communities(core)), 1.0
        while gain > min_gain:
            candidate = _sweep(links, best.people, _merge_communities(links, best))
            gain = candidate.modularity - best.modularity
            best = candidate if gain >= 0 else best

    # Outside the core, each movie forms its own community and each person inherits their movie's.
    all_movies = materialize(
        graph.links.select("movie")
        .distinct()
        .join(best.movies, "movie", "left")
        .selectExpr("movie", "nvl(community, movie) AS of_movie")
    )
    distinct_people = graph.links.filter("movie = first_movie")
    leaf_people = graph.attach(
        distinct_people.filter("person_degree = 1"), all_movies, "movie"
    )
    all_people = (
        distinct_people.filter("person_degree > 1")
        .join(best.people, "person")
        .selectExpr("'person' AS kind", "name AS member", "community")
        .union(leaf_people.selectExpr("'person'", "name", "of_movie"))
    )
    return all_people.union(
        all_movies.selectExpr("'movie'", "string(movie)", "of_movie")
    )


def _seed_communities(graph: BipartiteGraph) -> DataFrame:
    """Group movies by their highest-degree person, ranking hubs last as they span communities."""
    priority = f"IF(pow(person_degree, 2) <= {graph.link_count}, person_degree, 0)"
    seed_aggs = named(
        degree="count(*)",
        community=f"max_by(first_movie, struct({priority}, first_movie))",
    )
    return materialize(graph.links.groupBy("movie").agg(*seed_aggs))


def _sweep(
    links: PartitionedLinks, people: DataFrame, movies: DataFrame
) -> _CommunityAssignment:
    """Reassign all people, then all movies, to their best communities."""
    people = materialize(
        _move_nodes(links, people, "person", movies).drop("surplus", "tally")
    )
    # Decimal sums are order-independent, so partitioning cannot affect when the iteration stops.
    movies, metrics = materialize_measured(
        _move_nodes(links, movies, "movie", people),
        surplus="nvl(sum(CAST(surplus AS decimal(28, 6))), 0)",
        untallied="count_if(size(tally) = 0)",
    )
    modularity = float(metrics["surplus"]) / max(links.link_count, 1)
    return _CommunityAssignment(
        people, movies.drop("surplus"), modularity, metrics["untallied"]
    )


def _move_nodes(
    links: PartitionedLinks, nodes: DataFrame, end: str, neighbours: DataFrame
) -> DataFrame:
    """Reassign each node on the ``end`` side to the best of its neighbours' communities."""
    candidates = links.send(_with_community_weights(neighbours), OPPOSITE_SIDE[end])
    select_best = partial(
        _select_best_communities, node=end, link_count=links.link_count
    )
    return links.meet(candidates, nodes.select(end, "degree"), end, select_best)


def _with_community_weights(nodes: DataFrame) -> DataFrame:
    """Replace each node's degree with the ``weight``, or total degree, of its community."""
    return (
        SkewAwareGrouping.of(nodes, "community")
        .with_totals(nodes, weight="sum(degree)")
        .drop("degree")
    )


def _select_best_communities(
    candidates: DataFrame, node: str, link_count: int
) -> DataFrame:
    """Select for each node the community that maximizes its observed minus expected links."""
    surplus = f"links - degree * (weight / {max(link_count, 1)})"
    link_counts = f"collect_list(IF(degree < {skew.HOT_KEY_ROWS}, struct(community AS one, links), NULL))"
    return (
        candidates.groupBy(node, "degree", "community", "weight")
        .agg(*named(links="count(*)"))
        .groupBy(node, "degree")
        .agg(
            *named(
                best=f"max(struct({surplus} AS surplus, community))", tally=link_counts
            )
        )
        .select(node, "degree", "best.*", "tally")
    )


def _count_intercommunity_links(
    links: PartitionedLinks, assignment: _CommunityAssignment
) -> DataFrame:
    """Count the ``links`` between each pair of communities ``a`` and ``b``, where ``a < b``."""
    movies = assignment.movies.withColumnRenamed("community", "other")
    counts = movies.selectExpr("other", "inline(tally)")
    if assignment.untallied_movies:
        hubs = movies.filter("size(tally) = 0").select("movie", "other")
        messages = links.send(
            assignment.people.selectExpr("person", "community AS one"), "person"
        )
        hub_counts = messages.join(broadcast(hubs), "movie").selectExpr(
            "other", "one", "1L"
        )
        counts = counts.union(hub_counts)
    return (
        counts.filter("one <> other")
        .groupBy(*named(a="least(one, other)", b="greatest(one, other)"))
        .agg(*named(links="sum(links)"))
    )


def _merge_communities(
    links: PartitionedLinks, assignment: _CommunityAssignment
) -> DataFrame:
    """Merge each community into its best partner, if the partner is larger and is not moving too."""
    people = assignment.people
    movies = assignment.movies
    weights = materialize(
        people.selectExpr("community", "degree AS people", "0 AS movies")
        .union(movies.selectExpr("community", "0", "degree"))
        .groupBy("community")
        .agg(*named(people="double(sum(people))", movies="double(sum(movies))"))
    )
    # The modularity gain of a merge is symmetric, so each pair is evaluated once.
    expected_links = (
        f"(people * its_movies + its_people * movies) / {max(links.link_count, 1)}"
    )
    b_is_larger = "its_people + its_movies >= people + movies"
    both_directions = f"stack(2, a, b, {b_is_larger}, b, a, NOT {b_is_larger})"
    candidate_exprs = [
        f"{both_directions} AS (community, partner, is_larger)",
        f"links - {expected_links} AS gain",
    ]
    proposed_merges = materialize(
        _count_intercommunity_links(links, assignment)
        .join(weights.withColumnRenamed("community", "a"), "a")
        .join(weights.toDF("b", "its_people", "its_movies"), "b")
        .filter(f"links > {expected_links}")
        .selectExpr(*candidate_exprs)
        .groupBy("community")
        .agg(*named(best="max(struct(gain, partner, is_larger))"))
        .filter("best.is_larger")
        .select("community", "best.partner")
    )
    accepted_merges = proposed_merges.join(
        proposed_merges.selectExpr("community AS partner"), "partner", "left_anti"
    )
    return movies.join(accepted_merges, "community", "left").selectExpr(
        "movie", "degree", "coalesce(partner, community) AS community"
    )
