"""Forecast a movie's daily popularity one observation ahead."""

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.models import ModelRun, ridge
from reelhouse.scratch import materialize_measured

TEST_DAYS = 7


def forecast_popularity(incoming: DataFrame) -> ModelRun:
    """Forecast each day of the last week and report the error against a no-change baseline.

    The target is the change in log popularity since the movie's previous observation. Features are
    the weekdays of both observations and the previous value's deviation from the movie's recent and
    long-term means. Each test day uses its own model, fitted on the preceding days.
    """
    daily_features, stats = materialize_measured(
        _build_daily_features(incoming), last_day="coalesce(max(day), 0)"
    )
    test_days = range(stats["last_day"] - TEST_DAYS + 1, stats["last_day"] + 1)

    # Monday is the reference category.
    weekday_exprs = {
        f"weekday_{day}": f"double(weekday(seen_on) = {day}) - double(last_weekday = {day})"
        for day in range(1, 7)
    }
    features = ["below_recent", "below_usual", *weekday_exprs]
    daily_features = daily_features.filter("baseline IS NOT NULL").select(
        "*", *named(**weekday_exprs)
    )
    moments = ridge.compute_moment_matrices(
        daily_features, features, "change", f"greatest(day, {test_days[0] - 1})"
    )
    when_clauses = " ".join(
        f"WHEN {test_day} THEN "
        + ridge.fit_ridge_expression(
            [moments[day] for day in sorted(moments) if day < test_day],
            features,
            penalty=0.5,
        )
        for test_day in test_days
    )

    # Round so that Spark's floating-point summation order does not affect the result.
    prediction_expr = (
        f"greatest(expm1(log1p(baseline) + round(CASE day {when_clauses} END, 6)), 0)"
    )
    predictions = daily_features.filter(f"day >= {test_days[0]}").select(
        "id", "seen_on", "actual", "baseline", *named(predicted=prediction_expr)
    )
    metrics = named(
        forecasts="count(*)",
        rmsle="sqrt(avg(pow(log1p(predicted) - log1p(actual), 2)))",
        baseline_rmsle="sqrt(avg(pow(log1p(baseline) - log1p(actual), 2)))",
    )
    return ModelRun(predictions, predictions.agg(*metrics))


def _build_daily_features(incoming: DataFrame) -> DataFrame:
    """Return one row per movie and day, with lag and moving-average features.

    Each movie's window partition is bounded by the number of calendar days.
    """
    window_spec = "PARTITION BY id ORDER BY seen_on"
    previous_level = f"lag(level) OVER ({window_spec})"

    def build_deviation_expr(lookback: str) -> str:
        frame = f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        return f"avg(level) OVER ({window_spec} {frame}) - {previous_level}"

    return (
        incoming.filter("id IS NOT NULL AND popularity >= 0")
        .selectExpr("arrival_id", "id", "date(seen_at) AS seen_on", "popularity")
        .distinct()
        .groupBy("id", "seen_on")
        .agg(*named(actual="avg(popularity)", level="log1p(avg(popularity))"))
        .select(
            "id",
            "seen_on",
            "actual",
            *named(
                day="unix_date(seen_on)",
                baseline=f"lag(actual) OVER ({window_spec})",
                last_weekday=f"weekday(lag(seen_on) OVER ({window_spec}))",
                change=f"level - {previous_level}",
                below_recent=build_deviation_expr("3"),
                below_usual=build_deviation_expr("UNBOUNDED"),
            ),
        )
    )
