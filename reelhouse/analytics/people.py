"""Career statistics for actors, directors and crew."""

from pyspark.sql import DataFrame

from reelhouse.analytics.views import (
    IS_DIRECTOR,
    get_directed_movies,
    get_movie_facts,
    filter_named_credits,
    filter_to_known_movies,
)
from reelhouse.functions import named
from reelhouse.functions.text import is_not_blank
from reelhouse.operators.skew import SkewAwareGrouping
from reelhouse.scratch import materialize
from reelhouse.sources.tables import Catalog


def actor_stats(catalog: Catalog) -> DataFrame:
    """Compute each actor's movie count, lead role count, and mean movie popularity and rating."""
    return (
        filter_named_credits(catalog.cast)
        .groupBy("movie_id", "name")
        .agg(*named(leads="bool_or(cast_order = 0)"))
        .join(get_movie_facts(catalog.movies), "movie_id")
        .groupBy("name")
        .agg(
            *named(
                movies="count(*)",
                lead_roles="count_if(leads)",
                mean_popularity="avg(popularity)",
                mean_rating="avg(rating)",
            )
        )
    )


def compute_crew_role_stats(crew: DataFrame) -> DataFrame:
    """Count credits, distinct people and distinct movies per department and job."""
    role_columns = named(department="coalesce(department, '')", job="coalesce(job, '')")
    return crew.groupBy(*role_columns).agg(
        *named(
            credits="count(*)",
            people=f"count(DISTINCT IF({is_not_blank('name')}, name, NULL))",
            movies="count(DISTINCT movie_id)",
        )
    )


def compute_release_patterns(catalog: Catalog) -> DataFrame:
    """Compute each director's release count, date range, mean gap and most frequent month.

    Consecutive gaps sum to the total span, so the mean gap can be computed without sorting.
    """
    span_days = "datediff(max(latest), min(earliest))"
    return (
        get_directed_movies(catalog)
        .groupBy("name", *named(month="month(released)"))
        .agg(
            *named(
                releases="count(*)", earliest="min(released)", latest="max(released)"
            )
        )
        .groupBy("name")
        .agg(
            *named(
                movies="sum(releases)",
                first_release="min(earliest)",
                last_release="max(latest)",
                mean_gap_days=f"try_divide({span_days}, sum(releases) - 1)",
                top_month="max_by(month, releases * 12 - month)",
            )
        )
    )


def build_release_timeline(catalog: Catalog) -> DataFrame:
    """Number each director's releases and add the gap, yearly streak and prior mean rating."""
    releases = materialize(
        get_directed_movies(catalog).drop("title", "popularity", "votes")
    )
    history = SkewAwareGrouping.of(releases, "name").with_totals_before(
        releases,
        order=["released", "movie_id"],
        earlier=("sum", "1"),
        previous=("max", "released"),
        rating_sum=("sum", "rating"),
        ratings=("sum", "int(rating IS NOT NULL)"),
    )
    streaks = (
        releases.selectExpr("name", "year(released) AS year")
        .distinct()
        .select(
            "*",
            *named(streak="year - row_number() OVER (PARTITION BY name ORDER BY year)"),
        )
        .select(
            "*",
            *named(
                streak_years="row_number() OVER (PARTITION BY name, streak ORDER BY year)"
            ),
        )
    )
    return (
        history.select("*", *named(year="year(released)"))
        .join(streaks, ["name", "year"])
        .selectExpr(
            "name",
            "movie_id",
            "released",
            "earlier + 1 AS release_no",
            "datediff(released, previous) AS gap_days",
            "streak_years",
            "try_divide(rating_sum, ratings) AS earlier_mean_rating",
        )
    )


def summarize_careers(catalog: Catalog) -> DataFrame:
    """Summarize each person's movie counts by role, primary department and active years."""
    cast = filter_named_credits(catalog.cast).selectExpr(
        "movie_id", "name", "true AS acts", "NULL AS job"
    )
    crew = filter_named_credits(catalog.crew).selectExpr(
        "movie_id", "name", "false AS acts", "job"
    )
    count_exprs = {
        "movies": "count(*)",
        "acted": "count_if(acts)",
        "crewed": "count_if(crews)",
        "directed": "count_if(directs)",
        "self_directed": "count_if(acts AND directs)",
    }
    return (
        cast.unionByName(crew)
        .groupBy("movie_id", "name")
        .agg(
            *named(
                acts="any(acts)", crews="any(NOT acts)", directs=f"any({IS_DIRECTOR})"
            )
        )
        .join(get_movie_facts(catalog.movies), "movie_id")
        .groupBy("name")
        .agg(
            *named(
                **count_exprs,
                first_year="year(min(released))",
                last_year="year(max(released))",
            )
        )
        .join(_get_primary_departments(catalog), "name", "left")
        .select("name", *count_exprs, "main_department", "first_year", "last_year")
    )


def _get_primary_departments(catalog: Catalog) -> DataFrame:
    crew_with_department = filter_named_credits(catalog.crew).filter(
        is_not_blank("department")
    )
    return (
        filter_to_known_movies(
            crew_with_department.select("movie_id", "name", "department").distinct(),
            catalog.movies,
        )
        .groupBy("name", "department")
        .agg(*named(movies="count(*)"))
        .groupBy("name")
        .agg(*named(main_department="min_by(department, struct(-movies, department))"))
    )
