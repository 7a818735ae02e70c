"""K-means segmentation of movies by popularity, rating, votes and release year."""

import numpy as np
from pyspark.sql import DataFrame

from reelhouse.analytics.views import get_dated_movies
from reelhouse.functions import named
from reelhouse.models import ModelRun
from reelhouse.scratch import materialize_measured

_FEATURES = {
    "log_popularity": "log1p(popularity)",
    "rating": "rating",
    "log_votes": "log1p(votes)",
    "year": "double(year(released))",
}

# Initial centres are fitted to a histogram with at most (2 * 8 + 1) ** 4 cells.
CELL_WIDTH, CELLS_EACH_WAY = 0.5, 8
SEEDING_ATTEMPTS = 8
# Stop iterating once at most this fraction of movies would be reassigned.
CONVERGENCE_THRESHOLD = 0.02


def segment_movies(movies: DataFrame, k: int = 8, seed: int = 0) -> ModelRun:
    """Cluster movies that have a release date and votes; report each segment's size and centroid.

    Spark's built-in k-means samples its initial centres per partition, so its result depends on the
    file layout. Initializing from a histogram of all movies makes it depend only on the data.
    """
    points = _standardize_features(movies)
    centres = _initialize_centres(points, k, np.random.default_rng(seed))
    means, _ = _update_centres(points, centres, centres)
    while True:
        next_means, reassigned_fraction = _update_centres(points, means, centres)
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        centres, means = means, next_means

    assignments = points.select("*", *named(segment=_nearest_centre_expr(centres)))
    distance_expr = f"sqrt({_squared_distances_expr(means)}[segment])"
    summary_cols = named(
        movies="count(*)", **{feature: f"avg({feature})" for feature in _FEATURES}
    )
    return ModelRun(
        assignments.select("id", "segment", *named(distance=distance_expr)),
        assignments.groupBy("segment").agg(*summary_cols),
    )


def _standardize_features(movies: DataFrame) -> DataFrame:
    stat_exprs = {
        feature: f"array(coalesce(avg({feature}), 0), IF(min({feature}) < max({feature}),"
        f" 1 / stddev_pop({feature}), 0))"
        for feature in _FEATURES
    }
    raw_features, stats = materialize_measured(
        get_dated_movies(movies)
        .where("popularity IS NOT NULL AND rating IS NOT NULL AND votes >= 1")
        .select(*named(id="movie_id", **_FEATURES)),
        **stat_exprs,
    )
    scaled_exprs = {
        name: f"({name} - {mean!r}D) * {scale!r}D"
        for name, (mean, scale) in stats.items()
    }
    return raw_features.select("id", *named(**scaled_exprs))


def _squared_distances_expr(centres: np.ndarray) -> str:
    squared_distances = (
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_FEATURES, centre)
        )
        for centre in centres.tolist()
    )
    return f"array({', '.join(squared_distances)})"


def _nearest_centre_expr(centres: np.ndarray) -> str:
    squared_distances = _squared_distances_expr(centres)
    return (
        f"int(array_position({squared_distances}, array_min({squared_distances})) - 1)"
    )


def _update_centres(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cluster means and the fraction of points reassigned since ``previous_centres``."""
    segments = (
        points.select(
            "*",
            *named(
                segment=_nearest_centre_expr(centres),
                was=_nearest_centre_expr(previous_centres),
            ),
        )
        .groupBy("segment")
        .agg(
            *named(
                size="count(*)",
                moved="count_if(segment <> was)",
                mean=f"array({', '.join(f'avg({feature})' for feature in _FEATURES)})",
            )
        )
        .collect()
    )
    means = centres.copy()
    for row in segments:
        means[row.segment] = np.round(row.mean, 9)
    return means, sum(row.moved for row in segments) / max(
        sum(row.size for row in segments), 1
    )


def _initialize_centres(
    points: DataFrame, k: int, rng: np.random.Generator
) -> np.ndarray:
    max_cell = CELLS_EACH_WAY
    cell_exprs = {
        name: f"greatest(least(rint({name} / {CELL_WIDTH}), {max_cell}), -{max_cell})"
        for name in _FEATURES
    }
    histogram = points.groupBy(*named(**cell_exprs)).count().toArrow().to_pandas()
    histogram = histogram.sort_values(list(_FEATURES))
    cell_coords = histogram[list(_FEATURES)].to_numpy() * CELL_WIDTH
    weights = histogram["count"].to_numpy()
    if len(cell_coords) <= k:
        return cell_coords if len(cell_coords) else np.zeros((1, len(_FEATURES)))
    attempts = [
        _weighted_kmeans(cell_coords, weights, k, rng) for _ in range(SEEDING_ATTEMPTS)
    ]
    return min(attempts, key=lambda attempt: attempt[0])[1]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ on the histogram cells and return the cost and the centres."""

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = points[:0], weights
    while len(centres) < k:
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_squared_distances(centres).min(axis=1)

    cost = np.inf
    while True:
        squared_distances = compute_squared_distances(centres)
        cost, previous_cost = weights @ squared_distances.min(axis=1), cost
        if cost >= previous_cost * (1 - 1e-4):
            return cost, centres
        member_weights = (
            squared_distances.argmin(axis=1) == np.arange(k)[:, None]
        ) * weights
        non_empty = member_weights.any(axis=1)
        centres[non_empty] = (
            member_weights[non_empty]
            @ points
            / member_weights[non_empty].sum(axis=1, keepdims=True)
        )
