"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.outputs import create_scratch_store
from reelhouse.streaming.responses import CreditMatcher, FetchHealth, RepeatCounter
from reelhouse.streaming.sightings import (
    MovieUpserter,
    PresenceSessions,
    TrendingMovies,
)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request failures and rate limiting over five-minute windows."""
    return FetchHealth(data_dir, create_scratch_store(spark, "stream")).catch_up()


def stream_attach_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each occurrence to its credits response and report the response latency."""
    return CreditMatcher(data_dir, create_scratch_store(spark, "stream")).catch_up()


def stream_classify_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the base, duplicate and variant occurrences of each movie per pull."""
    return RepeatCounter(data_dir, create_scratch_store(spark, "stream")).catch_up()


def stream_movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each movie and return the movie table."""
    return MovieUpserter(data_dir, create_scratch_store(spark, "stream")).catch_up()


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the largest popularity gain in each sliding 24-hour window."""
    return TrendingMovies(data_dir, create_scratch_store(spark, "stream")).catch_up()


def stream_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each movie was continuously present in the feed."""
    return PresenceSessions(data_dir, create_scratch_store(spark, "stream")).catch_up()
