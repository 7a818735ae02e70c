"""Referential integrity and coverage checks between the credit tables and the movie table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.schemas import MOVIE_ATTRIBUTES
from reelhouse.sources.tables import Catalog

_ROW_COUNTS = {
    "cast_rows": "count_if(source = 'cast')",
    "crew_rows": "count_if(source = 'crew')",
}


def _union_credit_keys(catalog: Catalog, by: Sequence[str] = ()) -> DataFrame:
    cast_keys = catalog.cast.selectExpr(*by, "movie_id AS id", "'cast' AS source")
    crew_keys = catalog.crew.selectExpr(*by, "movie_id AS id", "'crew' AS source")
    return cast_keys.unionByName(crew_keys)


def count_credits_per_movie(catalog: Catalog) -> DataFrame:
    """Count ``cast_rows`` and ``crew_rows`` per movie ``id``, including orphaned credits."""
    return _union_credit_keys(catalog).groupBy("id").agg(*named(**_ROW_COUNTS))


def get_movies_with_credit_counts(catalog: Catalog) -> DataFrame:
    """Return the movies with their ``cast_rows`` and ``crew_rows`` counts, defaulting to 0."""
    return catalog.movies.join(count_credits_per_movie(catalog), "id", "left").fillna(
        0, list(_ROW_COUNTS)
    )


def census(catalog: Catalog, by: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, credit coverage and key violations in one pass and one wide shuffle.

    Orphaned credits count towards ``with_cast`` and ``with_crew``, so they reduce ``neither`` and
    can make it negative. ``broken_ids`` counts the movie ids that are null, duplicated, or credited
    but missing from the movie table. ``by`` lists grouping columns that distinguish catalogs.
    """
    movie_keys = catalog.movies.selectExpr(*by, "id", "'movie' AS source")
    counts_by_id = (
        movie_keys.unionByName(_union_credit_keys(catalog, by))
        .groupBy(*by, "id")
        .agg(*named(movie_rows="count_if(source = 'movie')", **_ROW_COUNTS))
    )
    total_cols = named(
        total="coalesce(sum(movie_rows), 0)",
        cast_rows="coalesce(sum(cast_rows), 0)",
        crew_rows="coalesce(sum(crew_rows), 0)",
        movie_ids="count_if(movie_rows > 0 AND id IS NOT NULL)",
        with_cast="count_if(cast_rows > 0 AND id IS NOT NULL)",
        with_crew="count_if(crew_rows > 0 AND id IS NOT NULL)",
        with_both="count_if(movie_rows > 0 AND cast_rows > 0 AND crew_rows > 0)",
        broken_ids="count_if(movie_rows <> int(id IS NOT NULL))",
    )
    derived_cols = named(
        cast_only="with_cast - with_both",
        crew_only="with_crew - with_both",
        neither="total - with_cast - with_crew + with_both",
    )
    return counts_by_id.groupBy(*by).agg(*total_cols).select("*", *derived_cols)


def compute_coverage(catalog: Catalog) -> DataFrame:
    """Return one row counting the movies with both cast and crew, only one of them, or neither."""
    return census(catalog).select(
        "total",
        "with_cast",
        "with_crew",
        "with_both",
        "cast_only",
        "crew_only",
        "neither",
    )


def get_table_sizes(catalog: Catalog) -> DataFrame:
    """Return the row count and distinct movie id count for each of the three tables."""
    return census(catalog).selectExpr("""stack(3,
            'movies', total, movie_ids,
            'movie_cast', cast_rows, with_cast,
            'movie_crew', crew_rows, with_crew
        ) AS (table_name, row_count, movie_ids)""")


def flag_known_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``known``: whether ``movie_id`` exists in ``movies``. It is false for a null id."""
    movie_keys = movies.selectExpr("id AS movie_id", "true AS known")
    return df.join(movie_keys, "movie_id", "left").select(
        *df.columns, *named(known="known IS NOT NULL")
    )


def check_foreign_key(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``accepted``: whether ``movie_id`` satisfies the foreign key. As in SQL, nulls pass."""
    flagged_df = flag_known_movies(credits, movies)
    return flagged_df.select(
        *credits.columns, *named(accepted="known OR movie_id IS NULL")
    )


def diff_catalogs(before: Catalog, after: Catalog) -> DataFrame:
    """Label each movie as 'added', 'removed', 'changed' or 'same', with its credit counts."""
    attributes_struct = f"struct({', '.join(MOVIE_ATTRIBUTES)})"
    change_expr = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old = new THEN 'same'
        ELSE 'changed'
    END"""
    return (
        before.movies.select("id", *named(old=attributes_struct))
        .join(after.movies.select("id", *named(new=attributes_struct)), "id", "full")
        .select("id", *named(change=change_expr))
        .join(
            count_credits_per_movie(before).toDF("id", "cast_before", "crew_before"),
            "id",
            "left",
        )
        .join(
            count_credits_per_movie(after).toDF("id", "cast_after", "crew_after"),
            "id",
            "left",
        )
        .select(
            "id", "change", "cast_before", "cast_after", "crew_before", "crew_after"
        )
        .fillna(0)
    )
