"""Set-similarity joins for movie similarity and frequent collaborators. All results are exact."""

from pyspark.sql import DataFrame

from reelhouse.analytics.views import (
    IS_DIRECTOR,
    get_movie_facts,
    get_person_movie_links,
    get_all_links,
)
from reelhouse.functions import named
from reelhouse.operators.overlap import SetIndex, candidates
from reelhouse.operators.skew import top_k_per_group
from reelhouse.sources.tables import Catalog


def find_similar_movies(catalog: Catalog, k: int = 5, min_shared: int = 3) -> DataFrame:
    """Find each movie's ``k`` most similar movies by Jaccard similarity of cast and crew."""
    people = get_all_links(catalog).selectExpr("movie_id AS owner", "name AS item")
    index = SetIndex.build(people, min_shared)
    symmetric_pairs = index.overlaps(index.top_candidates(k), min_shared).selectExpr(
        "stack(2, a, b, b, a) AS (id, similar_id)",
        "in_both AS shared_people",
        "in_both / in_either AS similarity",
    )
    top_matches = top_k_per_group(
        symmetric_pairs, ["id"], "similarity DESC, similar_id", k
    )
    return top_matches.select(
        "id", "place", "similar_id", "shared_people", "similarity"
    )


def find_near_duplicate_movies(
    catalog: Catalog, min_similarity: float = 0.8, min_people: int = 5
) -> DataFrame:
    """Find all movie pairs whose cast and crew meet the given Jaccard similarity threshold."""
    threshold = f"{min_similarity}BD"
    people = get_all_links(catalog).selectExpr("movie_id AS owner", "name AS item")
    index = SetIndex.build(
        people, min_shared=f"ceil({threshold} * size)", min_size=min_people
    )
    return (
        index.overlaps(
            index.all_candidates(f"one.size >= {threshold} * other.size"), at_least=1
        )
        .filter(f"in_both >= {threshold} * in_either")
        .selectExpr(
            "least(a, b) AS id_a",
            "greatest(a, b) AS id_b",
            "in_both AS shared_people",
            "in_both / in_either AS similarity",
        )
    )


def find_costar_pairs(catalog: Catalog, min_shared: int = 3) -> DataFrame:
    """Find actor pairs sharing at least ``min_shared`` movies, with their Jaccard similarity."""
    actor_links = get_person_movie_links(catalog.cast, catalog.movies)
    index = SetIndex.build(
        actor_links.selectExpr("name AS owner", "movie_id AS item"), min_shared
    )
    return index.overlaps(index.all_candidates(), min_shared).selectExpr(
        "least(a, b) AS name_a",
        "greatest(a, b) AS name_b",
        "in_both AS movies",
        "in_both / in_either AS overlap",
    )


def find_shared_movies(
    director_links: DataFrame, actor_links: DataFrame, min_shared: int
) -> DataFrame:
    """Return ``director, actor, movie_id`` for candidate pairs that may meet ``min_shared``.

    Both inputs are distinct ``movie_id, name`` rows. ``directed`` counts all the director's movies.
    A pair appears with all its shared movies or not at all. Candidates may share fewer than
    ``min_shared`` movies, so callers should count and filter them.
    """

    def to_set_items(links: DataFrame, is_director: bool) -> DataFrame:
        return links.selectExpr(
            f"struct({is_director} AS directs, name) AS owner", "movie_id AS item"
        )

    index = SetIndex.build(
        to_set_items(director_links, True).union(to_set_items(actor_links, False)),
        min_shared,
    )
    directors = index.postings.filter("owner.directs")
    actors = index.postings.filter("NOT owner.directs")
    return index.shared_items(candidates(directors, actors), min_shared).selectExpr(
        "IF(a.directs, a.name, b.name) AS director",
        "IF(a.directs, b.name, a.name) AS actor",
        "IF(a.directs, size_a, size_b) AS directed",
        "explode(shared) AS movie_id",
    )


def find_director_actor_pairs(catalog: Catalog, min_shared: int = 2) -> DataFrame:
    """Find recurring director-actor pairs, with the mean rating of their shared movies."""
    director_links = get_person_movie_links(
        catalog.crew.filter(IS_DIRECTOR), catalog.movies
    )
    actor_links = get_person_movie_links(catalog.cast, catalog.movies)
    return (
        find_shared_movies(director_links, actor_links, min_shared)
        .filter("director <> actor")
        .join(get_movie_facts(catalog.movies), "movie_id")
        .groupBy("director", "actor")
        .agg(
            *named(
                movies="count(*)",
                director_share="count(*) / max(directed)",
                mean_rating="avg(rating)",
            )
        )
        .filter(f"movies >= {min_shared}")
    )
