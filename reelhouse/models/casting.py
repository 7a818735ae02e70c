"""Recommend actors for a director's next movie."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, explode, lit

from reelhouse.analytics.pairs import find_shared_movies
from reelhouse.analytics.views import get_directed_movies, get_person_movie_links
from reelhouse.functions import named
from reelhouse.models import ModelRun
from reelhouse.operators.skew import top_k_per_group
from reelhouse.scratch import materialize
from reelhouse.session import run_concurrently
from reelhouse.sources.tables import Catalog

MIN_DIRECTED_MOVIES = 3
# Weights to search. Each is the most-cast actor's bonus, in prior movies with the director.
FAME_WEIGHTS = (0.5, 1.5, 5.0, 15.0, 50.0)


def recommend_actors(catalog: Catalog, k: int = 10) -> ModelRun:
    """Recommend ``k`` actors per established director, holding out their latest movie's cast.

    An actor's score is the number of movies made with the director, plus a bonus for being cast
    often. The bonus scales with the target movie's crew size, because a large production has room
    for all the frequently cast actors. ``fame_weight`` is tuned on each director's latest movie in
    the training set. The report counts the recommended actors who appear in the held-out movie,
    compared with a baseline that always recommends the most-cast actors.
    """
    sources = {
        "directing": get_directed_movies(catalog).select(
            "movie_id", "name", "released"
        ),
        "acting": get_person_movie_links(catalog.cast, catalog.movies),
        "scales": _compute_production_scales(catalog),
    }
    write_tasks = {name: partial(materialize, df) for name, df in sources.items()}
    directing, acting, scales = run_concurrently(
        catalog.movies.sparkSession, write_tasks
    ).values()
    test_movies = _get_latest_movies(directing, scales, MIN_DIRECTED_MOVIES)
    train_directing, train_acting = (
        _exclude_movies(links, test_movies) for links in (directing, acting)
    )
    model_tasks = {
        "weight": partial(_tune_fame_weight, train_directing, train_acting, scales, k),
        "candidates": partial(
            _generate_candidates, train_directing, train_acting, test_movies, k
        ),
    }
    weight, candidates = run_concurrently(
        catalog.movies.sparkSession, model_tasks
    ).values()
    recommendations = materialize(_select_top_candidates(candidates, [weight], k))
    baseline = candidates.filter("is_star").select("director", "actor", "movie_id")
    report = _with_hits(
        recommendations.unionByName(baseline, allowMissingColumns=True), acting
    ).agg(
        *named(
            directors="count_if(place = 1)",
            hits="count_if(hit AND place IS NOT NULL)",
            baseline_hits="count_if(hit AND place IS NULL)",
            fame_weight=f"{weight}D",
        )
    )
    return ModelRun(
        recommendations.select("director", "place", "actor", "score"), report
    )


def _compute_production_scales(catalog: Catalog) -> DataFrame:
    """Compute each movie's ``scale``: its crew size divided by the mean crew size."""
    crew_sizes = (
        get_person_movie_links(catalog.crew, catalog.movies).groupBy("movie_id").count()
    )
    mean_size = crew_sizes.agg(avg("count")).scalar()
    return crew_sizes.select("movie_id", (col("count") / mean_size).alias("scale"))


def _get_latest_movies(
    directing: DataFrame, scales: DataFrame, min_directed: int
) -> DataFrame:
    return materialize(
        directing.groupBy(*named(director="name"))
        .agg(
            *named(
                movie_id="max(struct(released, movie_id)).movie_id", movies="count(*)"
            )
        )
        .filter(f"movies >= {min_directed}")
        .drop("movies")
        .join(scales, "movie_id")
    )


def _exclude_movies(links: DataFrame, movies: DataFrame) -> DataFrame:
    return links.join(movies, "movie_id", "left_anti")


def _tune_fame_weight(
    directing: DataFrame, acting: DataFrame, scales: DataFrame, k: int
) -> float:
    validation_movies = _get_latest_movies(directing, scales, min_directed=2)
    candidates = _generate_candidates(
        directing, _exclude_movies(acting, validation_movies), validation_movies, k
    )
    evaluated = _with_hits(_select_top_candidates(candidates, FAME_WEIGHTS, k), acting)
    hits_by_weight = dict(
        evaluated.groupBy("weight").agg(*named(hits="count(hit)")).collect()
    )
    return max(FAME_WEIGHTS, key=lambda weight: hits_by_weight.get(weight, 0))


def _generate_candidates(
    directing: DataFrame, acting: DataFrame, targets: DataFrame, k: int
) -> DataFrame:
    """Return candidate actors for each director's target movie.

    ``together`` counts their shared movies, and ``fame`` is the actor's role count normalized to a
    maximum of 1.
    """
    role_counts = materialize(
        acting.groupBy(*named(actor="name")).agg(*named(roles="count(*)"))
    )
    top_actors = role_counts.orderBy(desc("roles"), "actor").take(k)
    top_actor_names = lit([row.actor for row in top_actors]).cast("array<string>")
    return materialize(
        _find_collaborators(directing.drop("released"), acting, role_counts, k)
        .union(targets.select("director", explode(top_actor_names), lit(0)))
        .groupBy("director", "actor")
        .agg(*named(together="max(together)", is_star="min(together) = 0"))
        .join(targets, "director")
        .join(role_counts, "actor")
        .select("*", *named(fame=f"roles / {top_actors[0].roles if top_actors else 1}"))
    )


def _select_top_candidates(
    candidates: DataFrame, weights: Sequence[float], k: int
) -> DataFrame:
    weighted = candidates.withColumn("weight", explode(lit(list(weights))))
    scored = weighted.select("*", *named(score="together + weight * scale * fame"))
    return top_k_per_group(scored, ["weight", "director"], "score DESC, actor", k)


def _find_collaborators(
    directing: DataFrame, acting: DataFrame, role_counts: DataFrame, k: int
) -> DataFrame:
    """Find past collaborators who could rank in a director's top ``k``, without listing all pairs.

    One-time collaborators are ranked by fame alone, so only each movie's ``k`` most-cast actors can
    qualify.
    """
    repeat_collaborators = (
        find_shared_movies(directing, acting, min_shared=2)
        .groupBy("director", "actor")
        .agg(*named(together="count(*)"))
    )
    cast_with_counts = acting.withColumnRenamed("name", "actor").join(
        role_counts, "actor"
    )
    top_cast = top_k_per_group(cast_with_counts, ["movie_id"], "roles DESC, actor", k)
    top_cast_collaborators = directing.join(top_cast, "movie_id").selectExpr(
        "name", "actor", "1L"
    )
    return repeat_collaborators.union(top_cast_collaborators)


def _with_hits(recommendations: DataFrame, acting: DataFrame) -> DataFrame:
    ground_truth = acting.selectExpr("movie_id", "name AS actor", "true AS hit")
    return recommendations.join(ground_truth, ["movie_id", "actor"], "left")
