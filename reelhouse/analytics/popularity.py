"""Movie rankings and popularity trends over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from reelhouse.analytics.views import get_dated_movies
from reelhouse.functions import named
from reelhouse.functions.movies import decade
from reelhouse.operators.integrity import get_movies_with_credit_counts
from reelhouse.operators.skew import (
    assign_range_blocks,
    top_k_per_group,
    with_preceding_totals,
)
from reelhouse.sources.tables import Catalog


def get_top_rated_movies(
    catalog: Catalog, k: int = 100, min_votes: int = 50
) -> DataFrame:
    """Return the ``k`` top-rated movies with at least ``min_votes``, with cast and crew counts.

    Only the credits of those ``k`` movies are counted, so the credit tables are never shuffled.
    """
    top_movies = (
        catalog.movies.filter(
            f"vote_count >= {min_votes} AND vote_average BETWEEN 0 AND 10"
        )
        .orderBy(desc("vote_average"), desc("vote_count"), "id")
        .limit(k)
    )
    top_ids = broadcast(top_movies.selectExpr("id AS movie_id"))
    cast, crew = (
        df.join(top_ids, "movie_id", "left_semi") for df in (catalog.cast, catalog.crew)
    )
    rank_expr = "row_number() OVER (ORDER BY vote_average DESC, vote_count DESC, id)"
    ranked = top_movies.select(
        "id", *named(place=rank_expr), "title", "vote_average", "vote_count"
    )
    return get_movies_with_credit_counts(Catalog(ranked, cast, crew))


def get_most_popular_per_year(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's ``k`` most popular movies and their share of its total popularity."""
    eligible_movies = (
        get_dated_movies(movies)
        .filter("popularity IS NOT NULL")
        .selectExpr(
            "year(released) AS release_year", "movie_id AS id", "title", "popularity"
        )
    )
    yearly_totals = eligible_movies.groupBy("release_year").agg(
        *named(total="sum(popularity)")
    )
    return (
        top_k_per_group(eligible_movies, ["release_year"], "popularity DESC, id", k)
        .join(yearly_totals, "release_year")
        .select(
            *("release_year", "place", "id", "title", "popularity"),
            *named(share="try_divide(popularity, total)"),
        )
    )


def _aggregate_popularity(movies: DataFrame, **group_exprs: str) -> DataFrame:
    measures = named(
        movies="count(*)",
        mean_popularity="avg(popularity)",
        max_popularity="max(popularity)",
    )
    return get_dated_movies(movies).groupBy(*named(**group_exprs)).agg(*measures)


def aggregate_by_decade(movies: DataFrame) -> DataFrame:
    """Aggregate movie count and popularity by release decade."""
    return _aggregate_popularity(movies, decade=decade("released"))


def aggregate_by_month(movies: DataFrame) -> DataFrame:
    """Aggregate movie count and popularity by calendar month, across all years."""
    return _aggregate_popularity(movies, release_month="month(released)")


def compute_yearly_trend(movies: DataFrame) -> DataFrame:
    """Build a gap-filled yearly series of release counts, deltas, running totals and popularity.

    The final windows are not partitioned, as they run over one row per year.
    """
    value_counts = assign_range_blocks(
        get_dated_movies(movies)
        .groupBy(*named(release_year="year(released)"), "popularity")
        .agg(*named(movies="count(*)", measured="count(popularity)")),
        "release_year",
        "popularity",
    )
    totals = value_counts.groupBy("release_year").agg(
        *named(
            released="sum(movies)",
            n="sum(measured)",
            popularity_sum="sum(popularity * movies)",
        )
    )
    year_range = totals.agg(
        *named(years="sequence(min(release_year), max(release_year))")
    )
    year_window = "OVER (ORDER BY release_year)"
    five_year_window = "OVER (ORDER BY release_year ROWS 4 PRECEDING)"
    return (
        year_range.selectExpr("explode(years) AS release_year")
        .join(totals, "release_year", "left")
        .join(_compute_medians(value_counts, totals), "release_year", "left")
        .select("*", *named(movies="coalesce(released, 0)"))
        .select(
            "release_year",
            "movies",
            *named(
                movies_change=f"movies - lag(movies) {year_window}",
                movies_to_date=f"sum(movies) {year_window}",
                median_popularity="median",
                mean_popularity_5y=(
                    f"try_divide(sum(popularity_sum) {five_year_window}, sum(n) {five_year_window})"
                ),
            ),
        )
    )


def _compute_medians(value_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute exact medians from running counts.

    Spark's built-in median would collect all of a year's values in one task.
    """
    running_counts = with_preceding_totals(
        value_counts,
        ["release_year"],
        ["popularity"],
        "block",
        below=("sum", "measured"),
    )
    return (
        running_counts.join(totals.select("release_year", "n"), "release_year")
        .filter("measured > 0 AND 2 * below <= n AND n <= 2 * (below + measured)")
        .groupBy("release_year")
        .agg(*named(median="avg(popularity)"))
    )
