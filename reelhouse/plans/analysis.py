"""Analytical queries over movies, cast and crew."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import (
    correlations,
    dashboards,
    pairs,
    people,
    popularity,
    sketches,
)
from reelhouse.graph import communities, components, influence, separation
from reelhouse.jobs import reports
from reelhouse.plans.outputs import create_scratch_store, publish_and_read
from reelhouse.sources.tables import Catalog, open_table, read_table


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight standard reports and return their sizes and locations."""
    snapshot = reports.publish_reports(
        Catalog.open(spark, data_dir), create_scratch_store(spark, "reports")
    )
    return reports.build_report_index(snapshot)


def movie_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 top-rated movies with at least 50 votes."""
    return popularity.get_top_rated_movies(Catalog.open(spark, data_dir))


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies for each release year."""
    return popularity.get_most_popular_per_year(open_table(spark, data_dir, "movies"))


def popularity_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count and popularity by decade."""
    return popularity.aggregate_by_decade(open_table(spark, data_dir, "movies"))


def popularity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count and popularity by calendar month."""
    return popularity.aggregate_by_month(open_table(spark, data_dir, "movies"))


def yearly_release_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release count and popularity for every year from the earliest to the latest."""
    return popularity.compute_yearly_trend(open_table(spark, data_dir, "movies"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between popularity, rating, vote count, cast size and crew size."""
    return correlations.compute_correlations(Catalog.open(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the metrics cube over decade, release month and credit coverage."""
    return publish_and_read(
        "dashboard_cube", dashboards.build_metrics_cube(Catalog.open(spark, data_dir))
    )


def dashboard_movie_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the denormalized movie mart, with one row per movie."""
    return publish_and_read(
        "movie_mart", dashboards.build_movie_mart(Catalog.open(spark, data_dir))
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar movies for each movie, by cast and crew overlap."""
    return pairs.find_similar_movies(Catalog.open(spark, data_dir))


def actor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie count, lead role count and movie performance metrics for each actor."""
    return people.actor_stats(Catalog.open(spark, data_dir))


def crew_role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credits, people and movies per department and job."""
    return people.compute_crew_role_stats(open_table(spark, data_dir, "movie_crew"))


def director_release_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's release frequency and typical release month."""
    return people.compute_release_patterns(Catalog.open(spark, data_dir))


def director_release_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's movies in release order, with gaps and streaks."""
    return people.build_release_timeline(Catalog.open(spark, data_dir))


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's cast and crew credits and active years."""
    return people.summarize_careers(Catalog.open(spark, data_dir))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-actor pairs that share at least two movies."""
    return pairs.find_director_actor_pairs(Catalog.open(spark, data_dir))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor pairs that share at least three movies."""
    return pairs.find_costar_pairs(Catalog.open(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's connected component in the collaboration graph."""
    return components.find_collaboration_components(Catalog.open(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's distance, in shared-movie hops, from the most prolific director."""
    catalog = Catalog.open(spark, data_dir)
    return separation.compute_degrees_of_separation(
        catalog, separation.find_most_prolific_director(catalog)
    )


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's centrality score in the collaboration graph."""
    return influence.compute_influence_scores(Catalog.open(spark, data_dir))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequent collaborators and their movies."""
    return communities.detect_communities(Catalog.open(spark, data_dir))


def approx_people_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people in cast, crew or either per decade."""
    return sketches.estimate_people_by_decade(Catalog.open(spark, data_dir))


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of popularity per decade."""
    return sketches.estimate_popularity_quantiles(open_table(spark, data_dir, "movies"))


def frequent_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that account for at least 0.1% of all cast credits, such as pseudonyms."""
    return sketches.find_frequent_names(open_table(spark, data_dir, "movie_cast"))


def approx_feed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative counts of distinct movies in the feed."""
    return sketches.estimate_feed_reach(read_table(spark, data_dir, "incoming_movies"))
