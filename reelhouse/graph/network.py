"""The bipartite graph of people and movies, structured for iterative message passing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelhouse.analytics.views import (
    filter_named_credits,
    filter_to_known_movies,
    get_all_credits,
)
from reelhouse.functions import named
from reelhouse.operators.skew import SkewAwareGrouping
from reelhouse.scratch import materialize, materialize_measured
from reelhouse.sources.tables import Catalog

OPPOSITE_SIDE = {"person": "movie", "movie": "person"}

# Each node carries only a few numbers, so a broadcast of this size takes tens of megabytes.
MAX_BROADCAST_NODES = 1_000_000


@dataclass(frozen=True)
class BipartiteGraph:
    """Links between a ``person`` and a ``movie``, with upper bounds on the node count of each side.

    Each link also has the person's ``name``, ``person_degree`` and ``first_movie`` (their lowest
    movie id). Person ids are not stable across runs, so use them only as join keys.
    """

    links: DataFrame
    link_count: int
    people_count: int
    loner_count: int
    movie_count: int

    @classmethod
    def of(cls, catalog: Catalog) -> BipartiteGraph:
        """Build the graph from the distinct (name, movie) pairs in valid cast and crew credits."""
        credits = filter_named_credits(get_all_credits(catalog))
        valid_credits = filter_to_known_movies(credits, catalog.movies).selectExpr(
            "name", "movie_id AS movie"
        )
        by_name = SkewAwareGrouping.of(credits, "name")
        aggregations = {
            "person": "min(link)",
            "person_degree": "count(*)",
            "first_movie": "min(movie)",
        }

        def build_regular_links(df: DataFrame) -> DataFrame:
            pairs = df.repartition("name").distinct()
            pairs_with_ids = pairs.select(
                "*", *named(link="monotonically_increasing_id()")
            )
            return SkewAwareGrouping(by_name.keys).with_totals(
                pairs_with_ids, **aggregations
            )

        def build_hot_key_links(df: DataFrame) -> DataFrame:
            pairs = df.distinct()
            pairs_with_ids = pairs.select(
                "*", *named(link="-1 - monotonically_increasing_id()")
            )
            return by_name.with_totals(materialize(pairs_with_ids), **aggregations)

        links, counts = materialize_measured(
            by_name.apart(valid_credits, build_regular_links, build_hot_key_links).drop(
                "link"
            ),
            link_count="count(*)",
            people_count="count_if(movie = first_movie)",
            loner_count="count_if(person_degree = 1)",
        )
        return cls(links, movie_count=catalog.movies.count(), **counts)

    @cached_property
    def core(self) -> BipartiteGraph:
        """The subgraph without leaf people (one movie), who are numerous but add no connectivity."""
        return BipartiteGraph(
            self.links.filter("person_degree > 1"),
            link_count=self.link_count - self.loner_count,
            people_count=self.people_count - self.loner_count,
            loner_count=0,
            movie_count=self.movie_count,
        )

    def send(
        self, node_values: DataFrame, end: str, at_most: int | None = None
    ) -> DataFrame:
        """Join each link to the values of its ``end`` node, which is 'person' or 'movie'."""
        return self.attach(self.links, node_values, end, at_most)

    def attach(
        self,
        links: DataFrame,
        node_values: DataFrame,
        end: str,
        at_most: int | None = None,
    ) -> DataFrame:
        """Join links to one row of values per node; ``at_most`` optionally bounds that row count.

        Broadcast the values if they are small enough. Otherwise broadcast only the values of hubs
        and shuffle the rest.
        """
        node_count = self.people_count if end == "person" else self.movie_count
        if min(node_count, at_most or node_count) <= MAX_BROADCAST_NODES:
            return links.join(broadcast(node_values), end)
        by_node = self.groupings[end]
        return by_node.join(links, by_node.reusable(node_values))

    @cached_property
    def groupings(self) -> dict[str, SkewAwareGrouping]:
        """The skew-aware grouping for each side of the graph, whose hot keys are its hubs."""
        return dict(
            zip(OPPOSITE_SIDE, SkewAwareGrouping.of_each(self.links, *OPPOSITE_SIDE))
        )
