"""Queries that parse and validate raw responses across all pulls."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import feed_changes
from reelhouse.operators import credits, feed, responses
from reelhouse.plans.outputs import publish_and_read
from reelhouse.schemas import CAST, CREW, MOVIE_COLUMNS, OCCURRENCE_KEY
from reelhouse.scratch import materialize
from reelhouse.sources.tables import LandingZone


def page_results_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode pages into one row per movie occurrence, with its position in the feed."""
    return feed.extract_occurrences(LandingZone(spark, data_dir).pages())


def pages_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each pull's pages and number the occurrences from 1 as ``feed_no``."""
    occurrences_df = page_results_explode(spark, data_dir).select(*OCCURRENCE_KEY, "id")
    return feed.add_feed_row_number(materialize(occurrences_df), "feed_no")


def credits_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credits response's validity, plus the size and first entry's name per list."""
    return credits.get_credit_sizes(LandingZone(spark, data_dir).credits())


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests and their causes. The published table also includes the bodies."""
    landing = LandingZone(spark, data_dir)
    failures_df = responses.get_failed_page_requests(landing.pages()).unionByName(
        responses.get_failed_credit_requests(landing.credits())
    )
    return publish_and_read("fetch_errors", failures_df).drop("body")


def attach_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each occurrence to the fetch status and list sizes of its credits."""
    landing = LandingZone(spark, data_dir)
    return credits.attach_credit_sizes(
        feed.extract_occurrences(landing.pages()), landing.credits()
    )


def movies_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed entries that satisfy the movie table's constraints, typed and with defaults."""
    valid_df = feed.validate_entries(LandingZone(spark, data_dir).pages()).filter(
        "refusal IS NULL"
    )
    return feed.fill_defaults(valid_df).select(*OCCURRENCE_KEY, *MOVIE_COLUMNS)


def movie_constraint_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected feed entries with the reason. The published table also has their JSON."""
    invalid_df = feed.validate_entries(LandingZone(spark, data_dir).pages()).filter(
        "refusal IS NOT NULL"
    )
    rejects_df = invalid_df.selectExpr(
        *OCCURRENCE_KEY, "id", "refusal AS reason", "content"
    )
    return publish_and_read("refused_movies", rejects_df).drop("content")


def cast_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid cast lists into one typed row per member."""
    return credits.explode_members(LandingZone(spark, data_dir).credits(), CAST)


def crew_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid crew lists into one typed row per member."""
    return credits.explode_members(LandingZone(spark, data_dir).credits(), CREW)


def credit_batch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit lists with an invalid member. The published table also has their JSON."""
    invalid_df = credits.get_invalid_lists(LandingZone(spark, data_dir).credits())
    return publish_and_read("refused_lists", invalid_df).drop("content")


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys of movies and credit members per pull to detect schema drift."""
    landing = LandingZone(spark, data_dir)
    return feed_changes.profile_json_keys(landing.pages(), landing.credits())


def feed_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that entered the feed, left it or changed rank between consecutive pulls."""
    landing = LandingZone(spark, data_dir)
    return feed_changes.compute_rank_changes(landing.runs(), landing.pages())


def credit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual changes to each movie's cast and crew between pulls."""
    return feed_changes.compute_credit_changes(LandingZone(spark, data_dir).credits())
