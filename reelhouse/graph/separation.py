"""Degrees of separation between people, measured in shared movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from reelhouse.analytics.views import IS_DIRECTOR, get_person_movie_links
from reelhouse.functions import named
from reelhouse.graph.distances import compute_shortest_distances
from reelhouse.graph.network import BipartiteGraph
from reelhouse.sources.tables import Catalog

_MOVIE_NODE = "struct(true AS is_movie, movie AS id)"
_PERSON_NODE = "struct(false AS is_movie, person AS id)"


def find_most_prolific_director(catalog: Catalog) -> str | None:
    """Return the director with the most movies, breaking ties by name in code point order."""
    director_links = get_person_movie_links(
        catalog.crew.filter(IS_DIRECTOR), catalog.movies
    )
    top_director = (
        director_links.groupBy("name").count().orderBy(desc("count"), "name").first()
    )
    return None if top_director is None else top_director.name


def compute_degrees_of_separation(catalog: Catalog, start: str | None) -> DataFrame:
    """Return each person's distance from ``start`` in shared movies, or null if unreachable."""
    graph = BipartiteGraph.of(catalog)
    is_start = col("name") == lit(start)
    distances = compute_shortest_distances(
        graph.core.links.select(*named(a=_MOVIE_NODE, b=_PERSON_NODE)),
        graph.links.filter(is_start).select(*named(node=_MOVIE_NODE)),
    )
    movie_levels = distances.filter("node.is_movie").selectExpr(
        "node.id AS movie", "int(distance DIV 2 + 1) AS ring"
    )
    reachable_people = graph.send(movie_levels, "movie").select("name", "ring")
    all_people = graph.links.filter("movie = first_movie").selectExpr("name", "NULL")
    degrees = when(is_start, 0).otherwise(F.min("ring"))
    return (
        reachable_people.union(all_people).groupBy("name").agg(degrees.alias("degrees"))
    )
