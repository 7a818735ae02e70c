"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from reelhouse.analytics import sketches
from reelhouse.analytics.views import get_dated_movies
from reelhouse.plans import analysis
from reelhouse.sources.tables import read_table


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def has_name(credit) -> bool:
    return bool(credit.name and credit.name.strip(" "))


def test_approx_people_by_decade(spark, folder):
    movies = get_dated_movies(read_table(spark, folder, "movies")).collect()
    decades = {movie.movie_id: movie.released.year // 10 * 10 for movie in movies}
    names_by_group = defaultdict(list)
    for credit_type in ("cast", "crew"):
        for credit in filter(
            has_name, read_table(spark, folder, f"movie_{credit_type}").collect()
        ):
            if credit.movie_id in decades:
                names_by_group[decades[credit.movie_id], credit_type].append(
                    credit.name
                )
                names_by_group[decades[credit.movie_id], "any"].append(credit.name)
    actual = analysis.approx_people_by_decade(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        key: (len(names), approx_count(len(set(names))))
        for key, names in names_by_group.items()
    }


def test_approx_popularity_quantiles(spark, folder):
    popularity_by_decade = defaultdict(list)
    for movie in (
        get_dated_movies(read_table(spark, folder, "movies"))
        .orderBy("popularity")
        .collect()
    ):
        if movie.popularity is not None:
            popularity_by_decade[movie.released.year // 10 * 10].append(
                movie.popularity
            )
    actual = analysis.approx_popularity_quantiles(spark, folder).collect()
    assert len(actual) == 5 * len(popularity_by_decade)
    for row in actual:
        sorted_values = popularity_by_decade[row.decade]
        min_rank = bisect_left(sorted_values, row.popularity) + 1
        max_rank = bisect_right(sorted_values, row.popularity)
        tolerance = 0.001 * len(sorted_values) + 1
        assert row.movies == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_frequent_cast_names(spark, folder):
    cast = read_table(spark, folder, "movie_cast").collect()
    counts = Counter(credit.name for credit in filter(has_name, cast))
    total = counts.total()
    actual = {
        row.name: row for row in analysis.frequent_cast_names(spark, folder).collect()
    }
    assert actual.keys() >= {
        name for name, count in counts.items() if count >= 0.001 * total
    }
    for name, row in actual.items():
        assert counts[name] >= 0.0005 * total and row.total_credits == total
        assert abs(row.credits - counts[name]) <= 0.0005 * total


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = (
        "CASE WHEN id % 3 = 0 THEN 'Hot' WHEN id % 3000 IN (1, 2, 4) THEN 'Just enough'"
    )
    name_expr += " WHEN id % 3000 = 5 THEN 'Too rare' ELSE string(id) END AS name"
    actual = sketches.find_frequent_names(
        spark.range(900_000).selectExpr(name_expr)
    ).collect()
    assert {row.name: row.credits for row in actual} == pytest.approx(
        {"Hot": 300_000, "Just enough": 900}, abs=450
    )


def test_approx_feed_reach(spark, folder):
    ids_by_day = defaultdict(list)
    for record in read_table(spark, folder, "incoming_movies").distinct().collect():
        if record.id is not None:
            ids_by_day[record.seen_at.date()].append(record.id)

    def expected_reach(end_date, num_days: int):
        return approx_count(
            len(
                {
                    m
                    for day in ids_by_day
                    if 0 <= (end_date - day).days < num_days
                    for m in ids_by_day[day]
                }
            )
        )

    assert {
        row[0]: row[1:] for row in analysis.approx_feed_reach(spark, folder).collect()
    } == {
        day: (
            len(ids_by_day[day]),
            *(expected_reach(day, num_days) for num_days in (1, 7, 999)),
        )
        for day in ids_by_day
    }
