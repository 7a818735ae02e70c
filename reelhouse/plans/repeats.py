"""Queries that resolve repeated movie ids within each pull."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.jobs.repair import repair_credits
from reelhouse.operators import feed, repeats, variant_ids
from reelhouse.operators.credits import union_credit_tables
from reelhouse.operators.load import Load, load_ledger, variant_movies
from reelhouse.operators.skew import top_k_per_group
from reelhouse.plans.outputs import create_scratch_store
from reelhouse.schemas import (
    CREDIT_VALUE_COLUMNS,
    MOVIE_ATTRIBUTES,
    OCCURRENCE_KEY,
    CREDIT_TYPES,
)
from reelhouse.scratch import materialize
from reelhouse.sources.tables import LandingZone, read_table


def _load_parsed_pulls(spark: SparkSession, data_dir: str) -> repeats.ParsedPulls:
    landing = LandingZone(spark, data_dir)
    return repeats.ParsedPulls.parse_repeats(landing.pages(), landing.credits())


def group_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count, first and last occurrence, and rank of each id per pull."""
    groups_df = materialize(
        feed.aggregate_occurrences_by_id(
            feed.extract_occurrences(LandingZone(spark, data_dir).pages())
        )
    )
    numbered_df = feed.add_feed_row_number(
        groups_df, "group_no", "first_page", "first_pos"
    )
    return numbered_df.select("run_id", "id", "group_no", *groups_df.columns[2:])


def first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's base record: its earliest occurrence, typed, with any ``refusal`` reason."""
    entries_df = feed.validate_entries(LandingZone(spark, data_dir).pages()).filter(
        "id IS NOT NULL"
    )
    records_df = feed.fill_defaults(entries_df).select(
        *OCCURRENCE_KEY, "id", *MOVIE_ATTRIBUTES, "refusal"
    )
    return top_k_per_group(records_df, ["run_id", "id"], "page, pos", k=1).drop("place")


def classify_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify occurrences as 'base', 'duplicate' or 'variant' by comparing credits to the base."""
    landing = LandingZone(spark, data_dir)
    parsed_pulls = repeats.ParsedPulls.parse(landing.pages(), landing.credits())
    classified_df = repeats.classify(parsed_pulls, ["fetch_ok"]).fillna(
        False, "fetch_ok"
    )
    return classified_df.select(
        *OCCURRENCE_KEY, "id", "fetch_ok", "cast_equal", "crew_equal", "verdict"
    )


def cast_set_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each repeat has the same set of (cast_id, name) as its base."""
    repeats_df = repeats.classify(_load_parsed_pulls(spark, data_dir)).filter(
        "verdict <> 'base'"
    )
    return repeats_df.select(*OCCURRENCE_KEY, "id", "cast_equal")


def crew_set_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each repeat has the same set of (department, job, name) as its base."""
    repeats_df = repeats.classify(_load_parsed_pulls(spark, data_dir)).filter(
        "verdict <> 'base'"
    )
    return repeats_df.select(*OCCURRENCE_KEY, "id", "crew_equal")


def dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bases, duplicates and variants per pull, with variants broken down by cause."""
    runs_df = read_table(spark, data_dir, "page_responses").select("run_id").distinct()
    return repeats.count_classifications(
        repeats.classify(_load_parsed_pulls(spark, data_dir)), runs_df
    )


def variant_credit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast and crew entries added or removed in each variant relative to its base."""
    landing = LandingZone(spark, data_dir)
    return repeats.diff_variant_credits(landing.pages(), landing.credits())


def repair_failed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill failed fetches and return each occurrence's source response and classification."""
    return repair_credits(
        LandingZone(spark, data_dir), create_scratch_store(spark, "repairs")
    ).table("repairs")


def allocate_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new variant ids, skipping ids loaded earlier, and flag collisions with real ids."""
    classified = repeats.ClassifiedOccurrences.of(_load_parsed_pulls(spark, data_dir))
    flagged_df = variant_ids.flag_taken_real_ids(
        variant_ids.rekey_variants(classified), classified.rows
    )
    return flagged_df.select(*OCCURRENCE_KEY, "id", "new_id", "takes_real_id")


def allocate_reserved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new variant ids, skipping the ids of all real movies in the pull."""
    classified = repeats.ClassifiedOccurrences.of(_load_parsed_pulls(spark, data_dir))
    rekeyed_df = variant_ids.rekey_variants(classified, reserve_real_ids=True)
    return rekeyed_df.select(*OCCURRENCE_KEY, "id", "new_id")


def variant_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid variant as a separate movie with its own attributes and credit counts."""
    landing = LandingZone(spark, data_dir)
    return variant_movies(landing.pages(), landing.credits())


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and saved credit counts for each movie that a load tries to write."""
    landing = LandingZone(spark, data_dir)
    ledger_df = load_ledger(landing.pages(), landing.credits())
    return ledger_df.select(
        *OCCURRENCE_KEY, "movie_id", "outcome", "cast_saved", "crew_saved"
    )


def credit_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's final cast and crew rows, with consecutive surrogate ids in load order."""
    landing = LandingZone(spark, data_dir)
    load = Load.decide(landing.pages(), landing.credits())
    credits_df = union_credit_tables(
        {credit_type: load.credits(credit_type) for credit_type in CREDIT_TYPES}
    )
    return credits_df.select("run_id", "side", "id", "movie_id", *CREDIT_VALUE_COLUMNS)
