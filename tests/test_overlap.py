"""Test cast similarity joins against brute force, on inputs that would blow up an all-pairs join."""

from itertools import combinations
from random import Random

from reelhouse.analytics import pairs
from reelhouse.sources.tables import Catalog
from tests.building import make_catalog, table
from tests.comparing import assert_same_rows


def assert_five_most_similar(spark, casts: dict[int, set[str]]) -> None:
    expected = []
    for movie_id, cast in casts.items():
        ranked = sorted(
            (
                -len(cast & other_cast) / len(cast | other_cast),
                other_id,
                len(cast & other_cast),
            )
            for other_id, other_cast in casts.items()
            if other_id != movie_id and len(cast & other_cast) >= 3
        )
        for rank, (neg_jaccard, other_id, shared_count) in enumerate(
            ranked[:5], start=1
        ):
            expected.append((movie_id, rank, other_id, shared_count, -neg_jaccard))
    assert_same_rows(
        pairs.find_similar_movies(make_catalog(spark, casts)).collect(), expected
    )


def test_similar_movies_with_many_near_duplicate_casts(spark):
    rng = Random(3)
    casts = {
        movie_id: {
            *rng.sample(["Hot 1", "Hot 2", "Hot 3", "Hot 4"], rng.choice([2, 3, 4])),
            *(f"Extra {rng.randrange(150)}" for _ in range(rng.randrange(4))),
        }
        for movie_id in range(200)
    }
    assert_five_most_similar(spark, casts)


def test_similar_movies_with_small_actor_pool(spark):
    rng = Random(4)
    actor_pool = [f"Actor {i}" for i in range(16)]
    casts = {
        movie_id: set(rng.sample(actor_pool, rng.randint(3, 6)))
        for movie_id in range(900)
    }
    assert_five_most_similar(spark, casts)


def test_small_actor_pool_needs_no_extra_pass_over_large_catalog(spark, written_plans):
    dense_casts = combinations("abcdefg", 3)
    sparse_casts = (
        [f"Extra {movie_id + offset}" for offset in range(6)] for movie_id in range(400)
    )
    assert_five_most_similar(
        spark, dict(enumerate(map(set, [*dense_casts, *sparse_casts])))
    )
    assert sum("AS crowded#" in plan for plan in written_plans) == 1


def test_similar_movies_ignore_blank_orphaned_and_duplicate_credits(spark):
    casts = {1: "abcd", 2: "abc", 3: "ab", 9: "abc", None: "abc"}
    credits = [
        {"id": 1, "movie_id": movie_id, "name": name}
        for movie_id, cast in casts.items()
        for name in [*cast, None, "", "  "]
    ]
    catalog = Catalog(
        table(
            spark, "movies", [{"id": movie_id} for movie_id in (1, 1, 2, 3, 4, None)]
        ),
        table(spark, "movie_cast", credits * 2),
        table(spark, "movie_crew", credits),
    )
    expected = [(1, 1, 2, 3, 0.75), (2, 1, 1, 3, 0.75)]
    assert_same_rows(pairs.find_similar_movies(catalog).collect(), expected)


def test_near_duplicate_threshold_is_inclusive(spark):
    casts = {
        1: "abcdefghij",
        2: "abcdefgh",
        3: "abcdefg",
        4: "vwxyz",
        5: "vwxy",
        6: "vwxyz",
    }
    actual = pairs.find_near_duplicate_movies(make_catalog(spark, casts)).collect()
    assert_same_rows(actual, [(1, 2, 8, 0.8), (2, 3, 7, 7 / 8), (4, 6, 5, 1.0)])
