"""Predict a movie's rating from the ratings of other movies by its cast and crew."""

from pyspark.sql import DataFrame

from reelhouse.analytics.views import IS_DIRECTOR, get_movie_facts, filter_named_credits
from reelhouse.functions import named
from reelhouse.models import ModelRun, ridge
from reelhouse.operators.skew import with_group_totals
from reelhouse.scratch import materialize, materialize_measured
from reelhouse.sources.tables import Catalog

MIN_VOTES = 10
TEST_SPLIT_MODULUS = 5
RATING_MIDPOINT = 5.0

# Pseudocount of average-rated movies per role, used to shrink a person's mean to the global mean.
_ROLE_PRIORS = {"director": 1, "lead": 3, "actor": 3, "crew": 3}
_FEATURES = {
    "log_popularity": "log1p(popularity)",
    "log_votes": "log1p(votes)",
    "year": "year(released)",
}


def predict_ratings(catalog: Catalog) -> ModelRun:
    """Predict every movie's rating and report test RMSE against a mean-rating baseline.

    To avoid target leakage, features use only training ratings and exclude the movie's own rating.
    """
    split_expr = f"""CASE
        WHEN (votes >= {MIN_VOTES} AND rating IS NOT NULL) IS NOT TRUE THEN 'unrated'
        WHEN pmod(movie_id, {TEST_SPLIT_MODULUS}) = 0 THEN 'test'
        ELSE 'train'
    END"""
    movies, means = materialize_measured(
        get_movie_facts(catalog.movies)
        .select("movie_id", "rating", *named(split=split_expr, **_FEATURES))
        .select("*", *named(label="IF(split = 'train', rating, NULL)")),
        label=f"coalesce(avg(label), {RATING_MIDPOINT}D)",
        **{feature: f"coalesce(avg({feature}), 0)" for feature in _FEATURES},
    )
    baseline = f"{means['label']!r}D"
    movies = movies.select("*", *named(lift=f"label - {baseline}"))

    feature_exprs = {
        feature: f"coalesce({feature} - {means[feature]!r}D, 0)"
        for feature in _FEATURES
    }
    feature_exprs |= {role: f"coalesce({role}, 0)" for role in _ROLE_PRIORS}
    features = materialize(
        movies.join(_compute_role_features(catalog, movies), "movie_id", "left").select(
            "movie_id", "split", "rating", "lift", *named(**feature_exprs)
        )
    )
    moments = ridge.compute_moment_matrices(
        features.filter("split = 'train'"), list(feature_exprs), "lift"
    )
    lift_expr = ridge.fit_ridge_expression(
        list(moments.values()), list(feature_exprs), penalty=1.0
    )

    # Round so that Spark's floating-point summation order does not affect the result.
    prediction_expr = f"round(least(greatest({baseline} + {lift_expr}, 0), 10), 6)"
    predictions = features.select(
        *named(
            id="movie_id",
            split="split",
            actual="IF(split = 'unrated', NULL, rating)",
            predicted=prediction_expr,
        )
    )
    metrics = named(
        test_movies="count(*)",
        rmse="sqrt(avg(pow(actual - predicted, 2)))",
        baseline_rmse=f"sqrt(avg(pow(actual - {baseline}, 2)))",
    )
    return ModelRun(predictions, predictions.filter("split = 'test'").agg(*metrics))


def _compute_role_features(catalog: Catalog, movies: DataFrame) -> DataFrame:
    """Compute a smoothed leave-one-out target encoding per movie and role.

    Each value is how far above the mean the credited people's other training movies were rated.
    """
    cast = filter_named_credits(catalog.cast).selectExpr(
        "movie_id", "name", "IF(cast_order = 0, 'lead', 'actor') AS role"
    )
    crew = filter_named_credits(catalog.crew).selectExpr(
        "movie_id", "name", f"IF({IS_DIRECTOR}, 'director', 'crew') AS role"
    )
    credits = (
        cast.union(crew)
        .selectExpr("movie_id", "role", "xxhash64(role, name) AS person")
        .distinct()
        .join(movies.select("movie_id", "lift"), "movie_id")
    )
    other_count = "(rated - int(lift IS NOT NULL))"
    other_lift_sum = "(lift_sum - coalesce(lift, 0))"
    role_exprs = {}
    for role, prior in _ROLE_PRIORS.items():
        role_filter = f"FILTER (WHERE role = '{role}')"
        total_weight = f"sum({other_count} / ({other_count} + {prior})) {role_filter}"
        role_exprs[role] = (
            f"sum({other_lift_sum} / ({other_count} + {prior})) {role_filter} / (1 + {total_weight})"
        )
    with_person_totals = with_group_totals(
        credits, "person", lift_sum="sum(lift)", rated="count(lift)"
    )
    return with_person_totals.groupBy("movie_id").agg(*named(**role_exprs))
