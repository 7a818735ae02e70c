"""Queries that merge incoming records into a copy of the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.jobs import merges
from reelhouse.jobs.repair import merge_duplicates
from reelhouse.operators.credits import union_credit_tables
from reelhouse.operators.incoming_movies import LINEAGE_SCHEMA, build_movie_history
from reelhouse.operators.integrity import get_movies_with_credit_counts
from reelhouse.plans.outputs import copy_catalog, create_scratch_store, publish_and_read
from reelhouse.schemas import CREDIT_VALUE_COLUMNS, MOVIE_COLUMNS, CREDIT_TYPES
from reelhouse.sources.store import Snapshot
from reelhouse.sources.tables import Catalog, read_table


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog to new tables in two batches and return movies with credit counts."""
    tables = Catalog.open(spark, data_dir).tables()
    store = create_scratch_store(spark, "catalog")
    for batch_filter in ("xxhash64(id) < 0", "xxhash64(id) >= 0"):
        batch = {name: df.filter(batch_filter) for name, df in tables.items()}
        snapshot = merges.append_rows(store, batch)
    return get_movies_with_credit_counts(Catalog.of(snapshot))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first record for each new id and return the movie table with ``arrival_id``."""
    store = copy_catalog(spark, data_dir, ("movies",))
    snapshot = merges.insert_absent_movies(
        store, read_table(spark, data_dir, "incoming_movies")
    )
    return snapshot.table("movies", LINEAGE_SCHEMA).drop("seen_at")


def movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each id and return the movie table with the merge action."""
    store = copy_catalog(spark, data_dir, ("movies",))
    snapshot = merges.upsert_movies(
        store, read_table(spark, data_dir, "incoming_movies")
    )
    merged_df = snapshot.table("movies", f"{LINEAGE_SCHEMA}, action string")
    return merged_df.select(*MOVIE_COLUMNS, "action", "seen_at")


def credits_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid incoming credit lists and return the added rows."""
    incoming_df = read_table(spark, data_dir, "incoming_credits")
    snapshot = merges.append_credits(copy_catalog(spark, data_dir), incoming_df)
    appended_df = _read_credits_with_lineage(snapshot).filter("arrival_id IS NOT NULL")
    return appended_df.select("side", "id", "movie_id", *CREDIT_VALUE_COLUMNS)


def credits_replace_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each movie's credits with its latest valid lists and return both credit tables."""
    incoming_df = read_table(spark, data_dir, "incoming_credits")
    snapshot = merges.replace_credits(copy_catalog(spark, data_dir), incoming_df)
    return _read_credits_with_lineage(snapshot).select(
        "side", "movie_id", "arrival_id", *CREDIT_VALUE_COLUMNS
    )


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate movies and their credits, and return the deduplicated movies."""
    snapshot = merge_duplicates(
        Catalog.open(spark, data_dir), create_scratch_store(spark, "catalog")
    )
    canonical_ids_df = snapshot.table("movie_ids").filter("id = kept_id")
    merged_df = get_movies_with_credit_counts(Catalog.of(snapshot)).join(
        canonical_ids_df, "id"
    )
    return merged_df.select(*MOVIE_COLUMNS, "copies", "cast_rows", "crew_rows")


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the change history of each movie's title and release date."""
    incoming_df = read_table(spark, data_dir, "incoming_movies")
    return publish_and_read("movie_history", build_movie_history(incoming_df))


def _read_credits_with_lineage(snapshot: Snapshot) -> DataFrame:
    return union_credit_tables(
        {
            credit_type: snapshot.table(credit_type.table, LINEAGE_SCHEMA)
            for credit_type in CREDIT_TYPES
        }
    )
