"""Test graph algorithms against reference implementations."""

from collections import Counter
from itertools import count, islice, pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from reelhouse.analytics.views import get_all_links
from reelhouse.graph import communities, distances, influence, network
from reelhouse.graph.communities import detect_communities
from reelhouse.graph.components import connected_components
from reelhouse.graph.influence import compute_influence_scores
from reelhouse.graph.separation import compute_degrees_of_separation
from reelhouse.operators import skew
from reelhouse.sources.tables import Catalog, create_small_table
from tests.building import make_catalog


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = Random(4).sample(range(-1000, 1000), 302)
    chains = [nodes[:200], nodes[200:300], nodes[300:]]
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])]
    actual_df = connected_components(
        create_small_table(spark, edges, "a bigint, b bigint")
    )
    assert {row.node: (row.component, row.nodes) for row in actual_df.collect()} == {
        node: (min(chain), len(chain)) for chain in chains for node in chain
    }


def test_hub_nodes_are_joined_as_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "PROBED_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(distances, "RINGS_PER_CONTRACTION", 2)
    join_calls = set()
    original_join = skew.SkewAwareGrouping.join

    def spy_join(grouping, *args):
        join_calls.add((*grouping.keys, len(grouping.hot_hashes)))
        return original_join(grouping, *args)

    monkeypatch.setattr(skew.SkewAwareGrouping, "join", spy_join)
    # A chain from 0 to 5, with twenty leaves at either end.
    near_leaves = range(100, 120)
    far_leaves = range(200, 220)
    edges = [
        *pairwise(range(6)),
        *((0, leaf) for leaf in near_leaves),
        *((leaf, 5) for leaf in far_leaves),
    ]
    edges_df = create_small_table(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    expected = (
        {n: n for n in range(6)}
        | dict.fromkeys(near_leaves, 1)
        | dict.fromkeys(far_leaves, 6)
    )

    actual_df = distances.compute_shortest_distances(
        edges_df, spark.range(1).toDF("node")
    )
    assert sorted(actual_df.collect()) == sorted(expected.items())
    assert sorted(connected_components(edges_df).collect()) == [
        (n, 0, 46) for n in expected
    ]
    assert join_calls >= {("a", 2), ("b", 2), ("node", 2), ("end", 2)}


def test_separation_on_long_chain_avoids_one_iteration_per_edge(spark, monkeypatch):
    materialize_spy = Mock(wraps=distances.materialize_measured)
    monkeypatch.setattr(distances, "materialize_measured", materialize_spy)
    casts = {movie: [f"P{movie}", f"P{movie + 1}"] for movie in range(2000)} | {
        -1: ["Apart"]
    }
    actual = dict(
        compute_degrees_of_separation(make_catalog(spark, casts), start="P3").collect()
    )
    assert actual == {"Apart": None, **{f"P{n}": abs(n - 3) for n in range(2001)}}
    assert materialize_spy.call_count < 30


def test_shortest_distances_with_chains_cycles_and_dead_ends(spark, monkeypatch):
    monkeypatch.setattr(distances, "RINGS_PER_CONTRACTION", 3)
    new_nodes = count(10)
    chains = [
        (0, 1, 4),
        (1, 2, 6),
        (1, 2, 2),
        (2, 2, 3),
        (2, 3, 3),
        (1, 4, 0),
        (4, 2, 0),
    ]
    edges = [
        edge
        for a, b, num_interior in [*chains, (4, 5, 1), (5, 6, 0), (5, 7, 2), (9, 9, 2)]
        for edge in pairwise([a, *islice(new_nodes, num_interior), b])
    ]
    expected, frontier = {}, {0}
    for distance in range(len(edges)):
        expected |= dict.fromkeys(frontier, distance)
        frontier = {
            node for edge in edges if frontier.intersection(edge) for node in edge
        } - set(expected)
    actual_df = distances.compute_shortest_distances(
        create_small_table(
            spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
        ),
        create_small_table(spark, [{"node": 0}], "node bigint"),
    )
    assert sorted(actual_df.collect()) == sorted(expected.items())


def exact_pagerank(edges: list) -> dict[str, float]:
    _, movie_idx = np.unique([edge.movie_id for edge in edges], return_inverse=True)
    names, person_idx = np.unique(
        np.array([edge.name for edge in edges], object), return_inverse=True
    )
    scores = np.ones(len(names))
    for _ in range(300):
        movie_scores = np.bincount(
            movie_idx, (scores / np.bincount(person_idx))[person_idx]
        )
        scores = 0.15 + 0.85 * np.bincount(
            person_idx, (movie_scores / np.bincount(movie_idx))[movie_idx]
        )
    return dict(zip(names, scores))


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_influence_is_within_one_percent_of_exact_pagerank(spark, request, folder):
    catalog = Catalog.open(spark, request.getfixturevalue(folder))
    edges = get_all_links(catalog).collect()
    actual = compute_influence_scores(catalog).collect()
    assert {row.name: row.movies for row in actual} == Counter(
        edge.name for edge in edges
    )
    scores = {row.name: row.influence for row in actual}
    assert scores == pytest.approx(exact_pagerank(edges), rel=0.01)
    assert np.mean(list(scores.values())) == pytest.approx(1)
    assert min(scores.values()) >= 0.15


def test_communities_are_merged_until_modularity_converges(
    spark, data_dir, monkeypatch
):
    original_sweep = communities._sweep
    sweep_results = []

    def spy_sweep(*args):
        sweep_results.append(original_sweep(*args))
        return sweep_results[-1]

    monkeypatch.setattr(communities, "_sweep", spy_sweep)
    catalog = Catalog.open(spark, data_dir)
    labels = {row[:2]: row.community for row in detect_communities(catalog).collect()}
    edges = [
        (("person", edge.name), ("movie", str(edge.movie_id)))
        for edge in get_all_links(catalog).collect()
    ]
    assert labels.keys() == {node for edge in edges for node in edge}
    person_degrees, movie_degrees = (
        Counter(labels[edge[side]] for edge in edges) for side in (0, 1)
    )
    internal_edges = sum(labels[person] == labels[movie] for person, movie in edges)
    expected_by_chance = sum(
        person_degrees[label] * movie_degrees[label] for label in person_degrees
    ) / len(edges)
    assert (internal_edges - expected_by_chance) / len(edges) >= 0.7
    *gains, last_gain = np.diff([partition.modularity for partition in sweep_results])
    assert last_gain <= 0.005 < min(gains)


def test_communities_match_planted_groups_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    rng = Random(5)
    casts = {
        10 * group
        + movie: ["Everyone", *(f"{group}-{n}" for n in rng.sample(range(8), 6))]
        for group in range(1, 7)
        for movie in range(6)
    }
    actual = detect_communities(
        make_catalog(spark, casts | {90: ["9-apart"]})
    ).collect()
    group_labels = {
        (row.member[0], row.community) for row in actual if row.member != "Everyone"
    }
    assert len(group_labels) == len({community for _, community in group_labels}) == 7


def get_shuffled_columns(plan) -> list[set[str]]:
    """Return the columns of each shuffle in a physical plan, excluding shuffles that populated a cache."""
    columns, children = plan.output(), plan.children()
    column_names = {columns.apply(n).name() for n in range(columns.size())}
    child_shuffles = [
        names
        for n in range(children.size())
        for names in get_shuffled_columns(children.apply(n))
    ]
    return (
        [column_names, *child_shuffles]
        if plan.nodeName() == "Exchange"
        else child_shuffles
    )


def assert_iterations_do_not_shuffle_edges(
    spark, monkeypatch, module, algorithm
) -> None:
    shuffles = []
    original_materialize = module.materialize_measured

    def spy_materialize(df, **aggregates):
        shuffles.extend(
            get_shuffled_columns(df._jdf.queryExecution().executedPlan().executedPlan())
        )
        return original_materialize(df, **aggregates)

    monkeypatch.setattr(network, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(module, "materialize_measured", spy_materialize)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    algorithm(
        make_catalog(
            spark, {movie: [f"P{movie}", f"P{movie + 1}"] for movie in range(6)}
        )
    )
    assert shuffles
    assert not any(columns >= {"person", "movie"} for columns in shuffles)
    assert set(get_cached_rdds()) <= cached_before


def test_influence_iterations_do_not_shuffle_edges(spark, as_on_a_cluster, monkeypatch):
    assert_iterations_do_not_shuffle_edges(
        spark, monkeypatch, influence, compute_influence_scores
    )


def test_community_iterations_do_not_shuffle_edges(spark, as_on_a_cluster, monkeypatch):
    assert_iterations_do_not_shuffle_edges(
        spark, monkeypatch, communities, detect_communities
    )
