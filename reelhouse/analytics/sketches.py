"""Approximate aggregates using mergeable sketches, so shuffles do not grow with cardinality."""

from pyspark.sql import DataFrame

from reelhouse.analytics.views import get_dated_movies, filter_named_credits
from reelhouse.functions import named
from reelhouse.functions.movies import decade
from reelhouse.functions.text import is_not_blank
from reelhouse.operators.credits import union_credit_tables
from reelhouse.schemas import CREDIT_TYPES
from reelhouse.sources.tables import Catalog

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (25, 50, 75, 90, 99)
# A frequent-items sketch overcounts by at most 3.5 * total count / number of tracked items.
TRACKED_NAMES_PER_SHARE = 20
# These sketches are large, so merge in two stages to avoid one task receiving one per partition.
SKETCHES_PER_MERGER = 1_000


def estimate_people_by_decade(catalog: Catalog) -> DataFrame:
    """Count credits and estimate distinct people per decade for 'cast', 'crew' and 'any'."""
    credits = union_credit_tables(
        {
            credit_type: filter_named_credits(catalog.credits(credit_type))
            for credit_type in CREDIT_TYPES
        }
    )
    return (
        credits.join(get_dated_movies(catalog.movies), "movie_id")
        .groupBy(*named(decade=decade("released")), "side")
        .agg(*named(credits="count(*)", names=f"hll_sketch_agg(name, {HLL_BITS})"))
        .selectExpr("decade", "explode(array(side, 'any')) AS side", "credits", "names")
        .groupBy("decade", "side")
        .agg(
            *named(
                credits="sum(credits)",
                people="hll_sketch_estimate(hll_union_agg(names))",
            )
        )
    )


def estimate_popularity_quantiles(movies: DataFrame) -> DataFrame:
    """Estimate the quartiles and upper-tail percentiles of popularity per decade."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    quantiles_expr = (
        f"percentile_approx(popularity, array({fractions}), {QUANTILE_ACCURACY})"
    )
    percentile_map = f"map_from_arrays(array{PERCENTILES}, quantiles)"
    return (
        get_dated_movies(movies)
        .filter("popularity IS NOT NULL")
        .groupBy(*named(decade=decade("released")))
        .agg(*named(movies="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            "decade", "movies", f"explode({percentile_map}) AS (percentile, popularity)"
        )
        .select("decade", "percentile", "movies", "popularity")
    )


def find_frequent_names(credits: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every name with at least ``min_share`` of the credits, and none below half of that."""
    max_tracked = int(TRACKED_NAMES_PER_SHARE / min_share)
    top_k = int(2 / min_share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(names, {max_tracked}), {top_k})"
    )
    return (
        credits.filter(is_not_blank("name"))
        .select(
            "name", *named(merger=f"spark_partition_id() DIV {SKETCHES_PER_MERGER}")
        )
        .groupBy("merger")
        .agg(
            *named(
                names=f"approx_top_k_accumulate(name, {max_tracked})",
                credits="count(*)",
            )
        )
        .groupBy(*named(everything="true"))
        .agg(*named(top=top_k_expr, total_credits="sum(credits)"))
        .selectExpr("inline(top) AS (name, credits)", "total_credits")
        .filter(f"credits >= {0.75 * min_share}D * total_credits")
    )


def estimate_feed_reach(incoming: DataFrame) -> DataFrame:
    """Count occurrences per day and estimate daily, rolling 7-day and cumulative distinct movies.

    The windows merge one sketch per calendar day, so they need no partitioning.
    """
    order_by_day = "ORDER BY unix_date(seen_on)"

    def estimate_distinct_movies(lookback: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(ids) OVER ({order_by_day} RANGE {lookback} PRECEDING))"

    return (
        incoming.filter("id IS NOT NULL")
        .selectExpr("arrival_id", "date(seen_at) AS seen_on", "id")
        .distinct()
        .groupBy("seen_on")
        .agg(*named(sightings="count(*)", ids=f"hll_sketch_agg(id, {HLL_BITS})"))
        .select(
            "seen_on",
            "sightings",
            *named(
                movies_day="hll_sketch_estimate(ids)",
                movies_week=estimate_distinct_movies("6"),
                movies_to_date=estimate_distinct_movies("UNBOUNDED"),
            ),
        )
    )
