"""Data quality checks and cleaning queries for the stored catalog."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import cleaning, duplicates, pairs, quality
from reelhouse.functions import named
from reelhouse.jobs import reports
from reelhouse.operators import integrity
from reelhouse.operators.credits import union_credit_tables
from reelhouse.plans.outputs import create_scratch_store, publish_and_read
from reelhouse.schemas import CREDIT_VALUE_COLUMNS, CREDIT_TYPES
from reelhouse.sources.tables import Catalog, open_table


def credit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies that have both cast and crew, only one of them, or neither."""
    return integrity.compute_coverage(Catalog.open(spark, data_dir))


def movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the movie table."""
    return open_table(spark, data_dir, "movies").agg(*named(total="count(*)"))


def movies_with_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct movie ids in the cast table."""
    cast_df = open_table(spark, data_dir, "movie_cast")
    return cast_df.agg(*named(with_cast="count(DISTINCT movie_id)"))


def movies_with_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct movie ids in the crew table."""
    crew_df = open_table(spark, data_dir, "movie_crew")
    return crew_df.agg(*named(with_crew="count(DISTINCT movie_id)"))


def movies_with_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that appear in both credit tables."""
    return credit_coverage(spark, data_dir).select("with_both")


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each validation rule."""
    return quality.count_rule_violations(Catalog.open(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values, skew and text length for every catalog column."""
    return quality.profile_columns(Catalog.open(spark, data_dir))


def foreign_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphaned credits in separate tables and return whether each was accepted."""
    snapshot = reports.quarantine_orphans(
        Catalog.open(spark, data_dir), create_scratch_store(spark, "credits")
    )
    output_dfs = (
        snapshot.table(f"{credit_type.table}{suffix}").selectExpr(
            f"'{credit_type.table}' AS table_name",
            "id",
            "movie_id",
            f"{accepted} AS accepted",
        )
        for credit_type in CREDIT_TYPES
        for suffix, accepted in (("", True), ("_orphans", False))
    )
    return reduce(DataFrame.union, output_dfs)


def movies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cleaned movie table."""
    return publish_and_read(
        "movies_clean", cleaning.clean_movies(open_table(spark, data_dir, "movies"))
    )


def credits_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cleaned cast and crew. Removed rows are published separately."""
    store = create_scratch_store(spark, "credits")
    snapshot = reports.publish_clean_credits(Catalog.open(spark, data_dir), store)
    cleaned_df = union_credit_tables(
        {credit_type: snapshot.table(credit_type.table) for credit_type in CREDIT_TYPES}
    )
    return cleaned_df.select("side", "id", "movie_id", *CREDIT_VALUE_COLUMNS, "copies")


def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred spelling of each name that has multiple spellings."""
    return cleaning.preferred_spellings(Catalog.open(spark, data_dir))


def same_credit_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with different ids but identical cast and crew."""
    return duplicates.find_movies_with_identical_credits(Catalog.open(spark, data_dir))


def near_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie pairs whose cast and crew overlap by at least 80%."""
    return pairs.find_near_duplicate_movies(Catalog.open(spark, data_dir))


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each movie to the cluster of ids that refer to the same film."""
    return duplicates.find_duplicate_clusters(Catalog.open(spark, data_dir))
