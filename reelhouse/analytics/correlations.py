"""Pairwise correlations between movie measures."""

from itertools import combinations

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.movies import VALID_POPULARITY, VALID_RATING, VALID_VOTES
from reelhouse.operators.integrity import get_movies_with_credit_counts
from reelhouse.operators.skew import (
    SkewAwareGrouping,
    assign_range_blocks,
    with_preceding_totals,
)
from reelhouse.scratch import materialize
from reelhouse.sources.tables import Catalog

_MEASURES = {
    "cast_rows": "cast_rows",
    "crew_rows": "crew_rows",
    "popularity": VALID_POPULARITY,
    "vote_average": VALID_RATING,
    "vote_count": VALID_VOTES,
}


def compute_correlations(catalog: Catalog) -> DataFrame:
    """Compute Pearson and Spearman correlations per measure pair, over movies with both values."""
    measure_exprs = {name: f"double({expr})" for name, expr in _MEASURES.items()}
    movies = materialize(
        get_movies_with_credit_counts(catalog).select("id", *named(**measure_exprs))
    )
    pairs = list(combinations(_MEASURES, 2))
    stack_args = ", ".join(
        f"'{a}', '{b}', {a}, {b}, {a}_vs_{b}, {b}_vs_{a}" for a, b in pairs
    )
    # An all-null placeholder row keeps every pair in the result when the catalog is empty.
    placeholder = movies.sparkSession.range(1, numPartitions=1)
    pairwise_complete = {
        name: f"nvl2(x + y, {name}, NULL)" for name in ("x", "y", "rx", "ry")
    }
    return (
        _with_ranks(movies)
        .unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (measure_a, measure_b, x, y, rx, ry)"
        )
        .select("measure_a", "measure_b", *named(**pairwise_complete))
        .groupBy("measure_a", "measure_b")
        .agg(
            *named(
                movies="count(x)",
                pearson=_pearson("x", "y"),
                spearman=_pearson("rx", "ry"),
            )
        )
    )


def _pearson(x: str, y: str) -> str:
    """Build SQL like ``corr`` that returns null instead of failing when a measure is constant."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({both_vary}, {coefficient}, NULL)"


def _with_ranks(movies: DataFrame) -> DataFrame:
    """Add ``<a>_vs_<b>``: the average rank of measure a among movies where b is also non-null.

    All twenty rank columns are computed in one pass from running counts over the distinct values.
    """
    not_null_flags = named(
        **{f"has_{name}": f"{name} IS NOT NULL" for name in _MEASURES}
    )
    stack_args = ", ".join(f"{index}, {name}" for index, name in enumerate(_MEASURES))
    unpivoted = (
        movies.select("*", *not_null_flags)
        .selectExpr("*", f"stack({len(_MEASURES)}, {stack_args}) AS (measure, value)")
        .filter("value IS NOT NULL")
    )
    tie_counts = unpivoted.groupBy("measure", "value").agg(
        *named(
            ties="count(*)",
            **{f"ties_{name}": f"count_if(has_{name})" for name in _MEASURES},
        )
    )
    ranks = with_preceding_totals(
        assign_range_blocks(tie_counts, "measure", "value"),
        keys=["measure"],
        order=["value"],
        block="block",
        **{f"below_{name}": ("sum", f"ties_{name}") for name in _MEASURES},
    )
    agg_exprs = {}
    for index, name in enumerate(_MEASURES):
        measure_filter = f"FILTER (WHERE measure = {index})"
        agg_exprs[name] = f"max(value) {measure_filter}"
        for other in sorted(_MEASURES.keys() - {name}):
            agg_exprs[f"{name}_vs_{other}"] = (
                f"max(below_{other} + (ties_{other} + 1) / 2) {measure_filter}"
            )
    by_value = SkewAwareGrouping.of(unpivoted, "measure", "value")
    ranked = by_value.join(
        unpivoted.select("id", "measure", "value"), by_value.reusable(ranks)
    )
    return ranked.groupBy("id").agg(*named(**agg_exprs))
