"""Detect and merge duplicate movies stored under different ids."""

from functools import reduce

from pyspark.sql import DataFrame

from reelhouse.analytics.views import get_dated_movies, filter_to_known_movies
from reelhouse.functions import named
from reelhouse.functions.text import is_not_blank, composite_key
from reelhouse.graph.components import connected_components
from reelhouse.operators.skew import SkewAwareGrouping, with_group_totals
from reelhouse.schemas import CREDIT_TYPES, CreditType
from reelhouse.sources.tables import Catalog

_HASH_LANES = 4


def _get_credit_entries(catalog: Catalog, credit_type: CreditType) -> DataFrame:
    entry_key = composite_key(
        f"string({field.column})" for field in credit_type.identity
    )
    return catalog.credits(credit_type).select(
        "movie_id", *named(side=f"'{credit_type.name}'", entry=entry_key)
    )


def compute_credit_fingerprints(catalog: Catalog) -> DataFrame:
    """Compute distinct cast and crew counts and a ``fingerprint`` for each movie with credits.

    The fingerprint combines the counts with the XOR of a 256-bit hash of each distinct entry. It is
    order-independent and supports partial aggregation, so no task collects a movie's full credits.
    """
    entries = reduce(
        DataFrame.union,
        (_get_credit_entries(catalog, credit_type) for credit_type in CREDIT_TYPES),
    )
    count_exprs = {
        f"{credit_type.name}_entries": f"count_if(side = '{credit_type.name}')"
        for credit_type in CREDIT_TYPES
    }
    hash_exprs = [
        f"bit_xor(xxhash64({seed}, side, entry))" for seed in range(_HASH_LANES)
    ]
    fingerprint = f"array({', '.join([*count_exprs.values(), *hash_exprs])})"
    per_movie = (
        entries.distinct()
        .groupBy("movie_id")
        .agg(*named(**count_exprs, fingerprint=fingerprint))
    )
    return filter_to_known_movies(per_movie, catalog.movies)


def find_movies_with_identical_credits(catalog: Catalog) -> DataFrame:
    """Find movies with identical cast and crew; ``kept_id`` is the lowest id in each group."""
    grouped = with_group_totals(
        compute_credit_fingerprints(catalog),
        "fingerprint",
        kept_id="min(movie_id)",
        group_size="count(*)",
    )
    return grouped.filter("group_size > 1").selectExpr(
        "movie_id AS id", "kept_id", "group_size", "cast_entries", "crew_entries"
    )


def find_duplicate_clusters(catalog: Catalog) -> DataFrame:
    """Assign each movie a cluster, matching transitively on title and date or on credits."""
    title_keys = (
        get_dated_movies(catalog.movies)
        .filter(is_not_blank("title"))
        .selectExpr(
            "movie_id", "concat('title ', released, lower(trim(title))) AS trait"
        )
    )
    credit_keys = compute_credit_fingerprints(catalog).selectExpr(
        "movie_id", "concat('credits ', string(fingerprint)) AS trait"
    )
    # Link movies that share a match key to the lowest id in the group rather than pairwise.
    match_keys = with_group_totals(
        title_keys.union(credit_keys), "trait", lowest="min(movie_id)"
    )
    clusters = connected_components(
        match_keys.selectExpr("movie_id AS a", "lowest AS b")
    )
    return (
        catalog.movies.selectExpr("id AS node")
        .join(clusters, "node", "left")
        .selectExpr(
            "node AS id",
            "coalesce(component, node) AS cluster_id",
            "coalesce(nodes, 1) AS cluster_size",
        )
    )


def merge_credits(credits: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Remap credits to their movie's ``kept_id`` and deduplicate, keeping the lowest credit id."""
    credits = credits.filter("movie_id IS NOT NULL")
    id_mapping = canonical_ids.selectExpr("id AS movie_id", "kept_id")
    value_columns = [
        column for column in credits.columns if column not in ("id", "movie_id")
    ]
    return (
        SkewAwareGrouping.of(credits, "movie_id")
        .join(credits, id_mapping)
        .groupBy(*named(movie_id="kept_id"), *value_columns)
        .agg(*named(id="min(id)"))
        .select(*credits.columns)
    )
