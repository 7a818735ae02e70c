"""PageRank of people, based on a person-to-movie-to-person random walk."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.graph.network import BipartiteGraph
from reelhouse.graph.routes import PartitionedLinks
from reelhouse.scratch import materialize, materialize_measured
from reelhouse.sources.tables import Catalog


def compute_influence_scores(
    catalog: Catalog, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each person's PageRank, normalized to a mean of 1, within a relative ``tolerance``.

    The iteration runs on the smaller side of the graph. A movie sends the same ``flow`` to each of
    its people, and influence is ``1 - damping`` plus the damped flows of a person's movies. Flows
    satisfy ``flow = base + damping * S flow`` for a nonnegative matrix S, so once no residual
    exceeds ``tolerance * base``, all flows and scores are guaranteed to be within the tolerance.
    """
    graph = BipartiteGraph.of(catalog)
    initial_flow = f"base + {damping * graph.people_count / max(graph.link_count, 1)}D"
    base_flow = f"{1 - damping}D * avg(1 / person_degree)"
    movies = materialize(
        graph.links.groupBy("movie")
        .agg(
            *named(
                people="count(*)", senders="count_if(person_degree > 1)", base=base_flow
            )
        )
        .select("*", *named(flow=initial_flow, earlier_flow=initial_flow))
    )

    with PartitionedLinks.along(graph.core) as core_links:
        converged_flows = _iterate_until_converged(
            core_links, movies, damping, tolerance
        )
        core_flows = materialize(
            _aggregate_flows(
                core_links, core_links.send(converged_flows, "movie"), "person"
            )
        )

    people = graph.links.filter("movie = first_movie")
    leaf_people = graph.attach(
        people.filter("person_degree = 1"), converged_flows, "movie"
    )
    core_people = people.filter("person_degree > 1").join(core_flows, "person")
    output_columns = named(
        movies="person_degree", influence=f"{1 - damping}D + {damping}D * flow"
    )
    return leaf_people.unionByName(core_people).select("name", *output_columns)


def _iterate_until_converged(
    core_links: PartitionedLinks, movies: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    for step_size, momentum in _chebyshev_weights(damping):
        updated_movies = _with_residual(
            core_links, movies.drop("residual"), damping
        ).selectExpr(
            "movie",
            "people",
            "senders",
            "base",
            "residual",
            f"flow + {step_size}D * residual + {momentum}D * (flow - earlier_flow) AS flow",
            "flow AS earlier_flow",
        )
        movies, metrics = materialize_measured(
            updated_movies, error="nvl(max(abs(residual) / base), 0)"
        )
        if metrics["error"] <= tolerance:
            break
    return movies.selectExpr("movie", "earlier_flow + residual AS flow")


def _with_residual(
    core_links: PartitionedLinks, movies: DataFrame, damping: float
) -> DataFrame:
    """Add each movie's ``residual``.

    People send back the mean flow of their movies, so those outside the core return their one
    movie's flow unchanged and need no messages.
    """
    mean_flows = core_links.answer(
        core_links.send(movies.select("movie", "flow"), "movie"),
        "person",
        lambda flows: flows.groupBy("person").agg(*named(flow="avg(flow)")),
    )
    returned_flows = _aggregate_flows(
        core_links, mean_flows, "movie"
    ).withColumnRenamed("flow", "returned")
    inflow = "flow + nvl(returned - senders * flow, 0) / people"
    return movies.join(returned_flows.hint("shuffle_hash"), "movie", "left").select(
        "*", *named(residual=f"base + {damping}D * ({inflow}) - flow")
    )


def _aggregate_flows(
    core_links: PartitionedLinks, messages: DataFrame, end: str
) -> DataFrame:
    return core_links.receive(
        messages, end, lambda flows: flows.groupBy(end).agg(*named(flow="sum(flow)"))
    )


def _chebyshev_weights(damping: float) -> Iterator[tuple[float, float]]:
    """Yield the step size and momentum for each Chebyshev iteration.

    This needs a fifth as many iterations as plain power iteration. It applies because a two-step
    walk out and back over the same links has eigenvalues in [0, 1].
    """
    step_size = 2 / (2 - damping)
    spectral_radius = damping / (2 - damping)
    yield step_size, 0.0
    weight = 2.0
    while True:
        weight = 1 / (1 - weight * spectral_radius**2 / 4)
        yield weight * step_size, weight - 1
