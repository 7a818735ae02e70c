"""Denormalized, pre-aggregated tables that dashboards can query directly."""

from pyspark.sql import DataFrame

from reelhouse.analytics.views import IS_DIRECTOR
from reelhouse.functions import named
from reelhouse.functions.movies import (
    RELEASE_DATE,
    VALID_POPULARITY,
    VALID_RATING,
    VALID_VOTES,
    decade,
)
from reelhouse.functions.text import is_not_blank
from reelhouse.operators.integrity import get_movies_with_credit_counts
from reelhouse.sources.tables import Catalog


def build_metrics_cube(catalog: Catalog) -> DataFrame:
    """Aggregate metrics by decade, release month and credit coverage; 'all' marks a subtotal."""
    dimensions = {
        "decade": f"coalesce(string({decade('released')}), 'unknown')",
        "release_month": "coalesce(string(month(released)), 'unknown')",
        "coverage": """CASE
            WHEN cast_rows > 0 AND crew_rows > 0 THEN 'both'
            WHEN cast_rows > 0 THEN 'cast_only'
            WHEN crew_rows > 0 THEN 'crew_only'
            ELSE 'neither'
        END""",
    }
    return (
        get_movies_with_credit_counts(catalog)
        .select("*", *named(released=RELEASE_DATE))
        .select("*", *named(**dimensions))
        .cube(*dimensions)
        .agg(
            *named(
                movies="count(*)",
                total_votes=f"sum({VALID_VOTES})",
                mean_popularity=f"avg({VALID_POPULARITY})",
                mean_rating=f"avg({VALID_RATING})",
            )
        )
        .fillna("all", list(dimensions))
    )


def build_movie_mart(catalog: Catalog) -> DataFrame:
    """Build one denormalized row per movie with its directors, lead actor and credit counts."""
    has_name = is_not_blank("name")
    directors = f"collect_set(name) FILTER (WHERE {IS_DIRECTOR} AND {has_name})"
    lead_actor = f"min_by(name, struct(cast_order IS NULL, cast_order, id)) FILTER (WHERE {has_name})"
    cast = catalog.cast.groupBy("movie_id").agg(
        *named(cast_rows="count(*)", lead_actor=lead_actor)
    )
    crew = catalog.crew.groupBy("movie_id").agg(
        *named(
            crew_rows="count(*)",
            directors=f"nullif(array_join(sort_array({directors}), '; '), '')",
        )
    )
    return (
        catalog.movies.withColumnRenamed("id", "movie_id")
        .join(cast, "movie_id", "left")
        .join(crew, "movie_id", "left")
        .selectExpr(
            "movie_id AS id",
            "title",
            f"year({RELEASE_DATE}) AS release_year",
            "popularity",
            "vote_average",
            "directors",
            "lead_actor",
            "coalesce(cast_rows, 0) AS cast_rows",
            "coalesce(crew_rows, 0) AS crew_rows",
        )
    )
