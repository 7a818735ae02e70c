"""Base catalog views shared by the analytics modules.

People have no id, so they are identified by exact name match. A credit is *valid* if it has a
non-blank name and its movie exists in the catalog.
"""

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.movies import (
    RELEASE_DATE,
    VALID_POPULARITY,
    VALID_RATING,
    VALID_VOTES,
)
from reelhouse.functions.text import is_not_blank
from reelhouse.sources.tables import Catalog

IS_DIRECTOR = "job = 'Director'"


def get_movie_facts(movies: DataFrame) -> DataFrame:
    """Select ``movie_id``, ``title``, ``released`` and the three measures, null where invalid."""
    return movies.select(
        *named(
            movie_id="id",
            title="title",
            released=RELEASE_DATE,
            popularity=VALID_POPULARITY,
            rating=VALID_RATING,
            votes=VALID_VOTES,
        )
    )


def get_dated_movies(movies: DataFrame) -> DataFrame:
    return get_movie_facts(movies).filter("released IS NOT NULL")


def filter_named_credits(credits: DataFrame) -> DataFrame:
    return credits.filter(f"movie_id IS NOT NULL AND {is_not_blank('name')}")


def filter_to_known_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    return df.join(movies.selectExpr("id AS movie_id"), "movie_id", "left_semi")


def get_person_movie_links(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id, name`` pairs among the valid credits."""
    return filter_to_known_movies(
        filter_named_credits(credits).select("movie_id", "name").distinct(), movies
    )


def get_all_credits(catalog: Catalog) -> DataFrame:
    """Return ``movie_id, name`` for every cast and crew credit."""
    return catalog.cast.select("movie_id", "name").union(
        catalog.crew.select("movie_id", "name")
    )


def get_all_links(catalog: Catalog) -> DataFrame:
    """Apply ``get_person_movie_links`` to the union of cast and crew credits."""
    return get_person_movie_links(get_all_credits(catalog), catalog.movies)


def get_directed_movies(catalog: Catalog) -> DataFrame:
    """Return one row per director ``name`` and dated movie, joined with the movie's facts."""
    director_credits = (
        filter_named_credits(catalog.crew)
        .filter(IS_DIRECTOR)
        .select("movie_id", "name")
    )
    return director_credits.distinct().join(
        get_dated_movies(catalog.movies), "movie_id"
    )
