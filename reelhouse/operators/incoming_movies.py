"""Apply decoded movie records, including late-arriving and duplicate ones, to a movie table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.text import truncate
from reelhouse.schemas import MOVIE_ATTRIBUTES, RELEASE_DATE_LIMIT, TITLE_LIMIT

LINEAGE_SCHEMA = "arrival_id bigint, seen_at timestamp_ntz"
"""Lineage columns that identify the source record of a stored row."""

RECENCY_KEY = "struct(seen_at, arrival_id)"

REJECTION_REASON = f"""CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN length(release_date) > {RELEASE_DATE_LIMIT} THEN 'long_date'
END"""

TRUNCATED_TITLE = truncate("title", TITLE_LIMIT)

_RECORD_STRUCT = f"struct({', '.join(MOVIE_ATTRIBUTES)}, arrival_id, seen_at)"


def get_rejected_records(incoming: DataFrame) -> DataFrame:
    """Return the deduplicated records that violate table constraints, with their ``reason``."""
    rejected_df = incoming.select("*", *named(reason=REJECTION_REASON)).filter(
        "reason IS NOT NULL"
    )
    return rejected_df.dropDuplicates(["arrival_id"])


def get_accepted_records(incoming: DataFrame) -> DataFrame:
    """Return the valid records with truncated titles. Redeliveries are not deduplicated."""
    columns = [
        f"{TRUNCATED_TITLE} AS title" if name == "title" else name
        for name in incoming.columns
    ]
    return incoming.filter(f"{REJECTION_REASON} IS NULL").selectExpr(*columns)


def _deduplicate_by_id(incoming: DataFrame, agg_expr: str) -> DataFrame:
    deduplicated_df = (
        get_accepted_records(incoming).groupBy("id").agg(*named(record=agg_expr))
    )
    return deduplicated_df.select("id", "record.*")


def get_new_movies(movies: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the first accepted record for each id that is not yet in ``movies``."""
    earliest_df = _deduplicate_by_id(incoming, f"min_by({_RECORD_STRUCT}, arrival_id)")
    return earliest_df.join(movies, "id", "left_anti")


def upserted_movies(
    movies: DataFrame, incoming: DataFrame, counters: Sequence[str] = ()
) -> DataFrame:
    """Return ``movies`` with the latest record for each id upserted, plus an ``action`` column.

    ``movies`` carries the ``LINEAGE_SCHEMA`` columns, so a late-arriving record never overwrites a
    newer one. ``counters`` names additional columns of both tables whose values never decrease.
    """
    record_struct = (
        f"struct({', '.join([*MOVIE_ATTRIBUTES, 'arrival_id', 'seen_at', *counters])})"
    )
    target_df = movies.select("id", *named(stored=record_struct))
    latest_df = _deduplicate_by_id(incoming, f"max_by({record_struct}, {RECENCY_KEY})")
    is_newer = "(seen.seen_at, seen.arrival_id) > (stored.seen_at, stored.arrival_id)"
    is_unchanged = " AND ".join(
        f"kept.{name} <=> stored.{name}" for name in MOVIE_ATTRIBUTES
    )
    action_expr = f"""CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN {is_unchanged} THEN 'unchanged'
        ELSE 'updated'
    END"""
    merged_cols = [
        f"kept.{name}" for name in (*MOVIE_ATTRIBUTES, "arrival_id", "seen_at")
    ]
    counter_exprs = {name: f"greatest(seen.{name}, stored.{name})" for name in counters}
    return (
        target_df.join(latest_df.select("id", *named(seen=record_struct)), "id", "full")
        .select("*", *named(kept=f"IF({is_newer}, seen, stored)"))
        .select("id", *merged_cols, *named(**counter_exprs, action=action_expr))
    )


def build_movie_history(incoming: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each movie's title and release date.

    Records are first deduplicated by id and timestamp. The source is sampled on a schedule, so each
    window partition is bounded by the number of sampling times, even for a hot key.
    """
    time_window = "OVER (PARTITION BY id ORDER BY seen_at)"
    return (
        incoming.filter("id IS NOT NULL")
        .groupBy("id", "seen_at")
        .agg(*named(shown="max_by(struct(title, release_date), arrival_id)"))
        .select("*", *named(changed=f"NOT (shown <=> lag(shown) {time_window})"))
        .select("*", *named(version=f"count_if(changed) {time_window}"))
        .groupBy("id", "version", "shown.title", "shown.release_date")
        .agg(*named(valid_from="min(seen_at)", sightings="count(*)"))
        .selectExpr(
            "id",
            "version",
            "title",
            "release_date",
            "valid_from",
            "lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to",
            "sightings",
        )
    )
