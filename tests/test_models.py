"""Test that each model beats its baseline on held-out rows, without data leakage."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from reelhouse.analytics.views import (
    get_dated_movies,
    get_directed_movies,
    get_person_movie_links,
)
from reelhouse.models import casting
from reelhouse.models.departments import impute_departments
from reelhouse.models.forecast import forecast_popularity
from reelhouse.models.ratings import predict_ratings
from reelhouse.models.segments import segment_movies
from reelhouse.sources.tables import Catalog, read_table
from tests.building import table


@pytest.fixture
def catalog(spark, data_dir) -> Catalog:
    return Catalog.open(spark, data_dir)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_rating_model_beats_baseline_without_label_leakage(catalog):
    run = predict_ratings(catalog)
    predictions = run.predictions.toPandas().set_index("id").sort_index()
    test = predictions[predictions.split == "test"]
    train = predictions[predictions.split == "train"]
    errors = rmse(test.actual - test.predicted), rmse(test.actual - train.actual.mean())
    assert (
        len(predictions) == catalog.movies.count()
        and predictions.predicted.between(0, 10).all()
    )
    assert errors[0] <= 0.85 * errors[1]
    assert tuple(run.report.first()) == pytest.approx((len(test), *errors))

    flipped_rating = expr(
        "IF(id % 5 = 0 OR vote_count < 10, 10 - vote_average, vote_average)"
    )
    perturbed_catalog = replace(
        catalog, movies=catalog.movies.withColumn("vote_average", flipped_rating)
    )
    rerun_predictions = dict(
        predict_ratings(perturbed_catalog)
        .predictions.select("id", "predicted")
        .collect()
    )
    assert rerun_predictions == predictions.predicted.to_dict()


def test_forecast_beats_baseline_without_lookahead(spark, data_dir):
    incoming_df = read_table(spark, data_dir, "incoming_movies")
    run = forecast_popularity(incoming_df)
    forecasts = run.predictions.toPandas()
    errors = [
        rmse(np.log1p(forecasts[c]) - np.log1p(forecasts.actual))
        for c in ("predicted", "baseline")
    ]
    assert forecasts.seen_on.nunique() == 7 and (forecasts.predicted >= 0).all()
    assert errors[0] <= 0.85 * errors[1]
    assert tuple(run.report.first()) == pytest.approx((len(forecasts), *errors))

    cutoff_date = sorted(forecasts.seen_on.unique())[3]
    inflated_popularity = expr(
        f"IF(date(seen_at) >= '{cutoff_date}', 9 * popularity, popularity)"
    )
    rerun_df = forecast_popularity(
        incoming_df.withColumn("popularity", inflated_popularity)
    ).predictions
    before, after = (
        sorted(
            df.where(f"seen_on <= '{cutoff_date}'")
            .select("id", "seen_on", "predicted")
            .collect()
        )
        for df in (run.predictions, rerun_df)
    )
    assert before == after


def test_department_imputation_beats_baseline(catalog):
    run = impute_departments(catalog.crew)
    predictions = run.predictions.toPandas()
    test = predictions[predictions.split == "test"]
    report = run.report.first()
    assert (
        len(predictions) == catalog.crew.count()
        and predictions.confidence.between(0, 1).all()
    )
    assert set(predictions.predicted) <= set(
        predictions.actual[predictions.split == "train"]
    )
    assert report.accuracy == pytest.approx((test.predicted == test.actual).mean())
    assert report.accuracy > report.baseline_accuracy


def test_ambiguous_job_is_imputed_from_person_department(spark):
    rows = [
        (1, "Sound", "Assistant", "Ann"),
        (2, "Sound", "Assistant", "Ben"),
        (3, "Camera", "Assistant", "Cal"),
        (4, "Camera", "Operator", "Dee"),
        (6, "Sound", "Mixer", "Eve"),
        (7, " ", "Assistant", "Dee"),
        (8, None, "Assistant", None),
        (9, "", None, "Nobody"),
        (10, "Only in a test row", "Unseen", "Fay"),
    ]
    columns = ("id", "department", "job", "name")
    crew_df = table(spark, "movie_crew", [dict(zip(columns, row)) for row in rows])
    predictions = dict(
        impute_departments(crew_df).predictions.select("id", "predicted").collect()
    )
    assert [predictions[credit_id] for credit_id in (7, 8, 9, 10)] == [
        "Camera",
        "Sound",
        "Sound",
        "Sound",
    ]

    untrained_predictions = impute_departments(
        crew_df.where("id > 6")
    ).predictions.collect()
    assert [(row.predicted, row.confidence) for row in untrained_predictions] == [
        (None, None)
    ] * 4


def test_segments_are_compact_and_independent_of_partitioning(catalog):
    predictions = (
        segment_movies(catalog.movies)
        .predictions.toPandas()
        .set_index("id")
        .sort_index()
    )
    movies = (
        get_dated_movies(catalog.movies)
        .toPandas()
        .set_index("movie_id")
        .loc[predictions.index]
    )
    years = [released.year for released in movies.released]
    features = np.c_[
        np.log1p(movies.popularity), movies.rating, np.log1p(movies.votes), years
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[predictions.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    assert list(predictions.distance) == pytest.approx(
        np.choose(predictions.segment, distances.T), abs=1e-6
    )
    assert (distances.argmin(axis=1) == predictions.segment).mean() >= 0.95
    assert (predictions.distance**2).mean() <= 1.6
    rerun_df = segment_movies(catalog.movies.repartition(5)).predictions
    assert (
        dict(rerun_df.select("id", "segment").collect())
        == predictions.segment.to_dict()
    )


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_actor_recommendations_match_brute_force_scoring(spark, request, folder):
    catalog = Catalog.open(spark, request.getfixturevalue(folder))
    director_movies = defaultdict(list)
    actor_movies = defaultdict(set)
    for row in get_directed_movies(catalog).orderBy("released", "movie_id").collect():
        director_movies[row.name].append(row.movie_id)
    for row in get_person_movie_links(catalog.cast, catalog.movies).collect():
        actor_movies[row.name].add(row.movie_id)
    holdout = {
        name: movies[-1] for name, movies in director_movies.items() if len(movies) >= 3
    }
    holdout_ids = set(holdout.values())
    train_movies = {
        actor: movies - holdout_ids
        for actor, movies in actor_movies.items()
        if movies - holdout_ids
    }
    max_movie_count = max(map(len, train_movies.values()))
    crew_links = get_person_movie_links(catalog.crew, catalog.movies).collect()
    crew_sizes = Counter(link.movie_id for link in crew_links)
    run = casting.recommend_actors(catalog)
    actual = defaultdict(list)
    *report, weight = run.report.first()

    def get_top_ten_actors(movies: list[int]) -> list[str]:
        scale = (
            crew_sizes[movies[-1]] / (crew_sizes.total() / len(crew_sizes))
            if movies
            else 1
        )

        def score(actor: str) -> float:
            popularity = len(train_movies[actor]) / max_movie_count
            return (
                len(train_movies[actor].intersection(movies))
                + weight * scale * popularity
            )

        return sorted(train_movies, key=lambda actor: (-score(actor), actor))[:10]

    def count_hits(recommendations: dict[str, list[str]]) -> int:
        return sum(
            holdout[name] in actor_movies[actor]
            for name in holdout
            for actor in recommendations[name]
        )

    for row in run.predictions.orderBy("place").collect():
        actual[row.director].append(row.actor)
    baseline_hits = count_hits(dict.fromkeys(holdout, get_top_ten_actors([])))
    assert actual == {
        name: get_top_ten_actors(director_movies[name]) for name in holdout
    }
    assert report == [len(holdout), count_hits(actual), baseline_hits]
    assert len(holdout) < 100 or count_hits(actual) >= 2 * baseline_hits
