"""Test incremental merges, their idempotency, and the audit tables they write."""

import pytest

from reelhouse.jobs import merges
from reelhouse.schemas import CATALOG_TABLES
from reelhouse.sources.tables import Catalog
from tests.building import timestamp_at, make_catalog, write_tables, table


@pytest.fixture
def catalog(spark, store):
    store.replace(
        make_catalog(spark, {1: ["Old 1"], 2: ["Old 2"]}, {1: ["Noor Penn"]}).tables()
    )
    return store


def make_movie_records(spark, *rows: tuple):
    """Build an ``incoming_movies`` DataFrame from ``(arrival_id, hour, id, title)`` tuples."""
    records = [
        {
            "arrival_id": arrival_id,
            "seen_at": timestamp_at(hour),
            "id": movie_id,
            "title": title,
        }
        for arrival_id, hour, movie_id, title in rows
    ]
    return table(spark, "incoming_movies", records)


def make_credit_deliveries(spark, *rows: tuple):
    """Build a cast-only ``incoming_credits`` DataFrame from ``(arrival_id, hour, movie_id, actors)`` tuples."""
    records = [
        {
            "arrival_id": arrival_id,
            "seen_at": timestamp_at(hour),
            "movie_id": movie_id,
            "cast_members": [{"name": name, "character_name": ""} for name in names],
        }
        for arrival_id, hour, movie_id, names in rows
    ]
    return table(spark, "incoming_credits", records)


def read(store, table_name: str, *columns: str) -> list[tuple]:
    df = store.current().table(table_name).select(*columns or "*")
    return [tuple(row) for row in df.orderBy(df.columns[0]).collect()]


def test_insert_is_idempotent_and_logs_counts(spark, catalog):
    incoming_df = make_movie_records(
        spark, (1, 0, 1, "No"), (2, 9, 3, "First"), (3, 0, 3, ""), (4, 0, None, "")
    )
    for _ in range(2):
        merges.insert_absent_movies(catalog, incoming_df.union(incoming_df))
    assert read(catalog, "movies", "id", "title") == [
        (1, "Film 1"),
        (2, "Film 2"),
        (3, "First"),
    ]
    assert [row[1:] for row in read(catalog, "insert_log")] == [(1, 2), (0, 3)]
    assert read(catalog, "refused_movies", "arrival_id", "reason") == [(4, "null_id")]


def test_insert_creates_missing_table(spark, store):
    merges.insert_absent_movies(store, make_movie_records(spark, (1, 0, 7, None)))
    assert read(store, "movies", "id", "title") == [(7, "")]


def test_empty_input_writes_nothing(spark, catalog):
    initial_version = catalog.current()
    merges.insert_absent_movies(catalog, make_movie_records(spark))
    merges.append_credits(catalog, make_credit_deliveries(spark))
    merges.append_rows(
        catalog, {name: table(spark, name, []) for name in CATALOG_TABLES}
    )
    assert catalog.current().number == initial_version.number


def test_upsert_does_not_overwrite_newer_row_with_late_record(spark, catalog):
    merges.upsert_movies(catalog, make_movie_records(spark, (1, 5, 1, "Newest")))
    merges.upsert_movies(
        catalog, make_movie_records(spark, (2, 4, 1, "Late"), (3, 4, 2, "Only"))
    )
    assert read(catalog, "movies", "id", "title") == [(1, "Newest"), (2, "Only")]


def test_append_credits_continues_id_sequence_across_jobs(spark, catalog):
    merges.append_credits(
        catalog, make_credit_deliveries(spark, (2, 0, 2, "ab"), (1, 0, 9, "x"))
    )
    merges.append_credits(
        catalog,
        make_credit_deliveries(spark, (3, 0, None, "c"), (4, 0, 1, ["y", None])),
    )
    assert read(catalog, "movie_cast", "id", "name") == [
        (1, "Old 1"),
        (4, "Old 2"),
        (5, "a"),
        (6, "b"),
        (7, "c"),
    ]
    assert read(catalog, "credits_saved") == [(None, 1, 0), (2, 2, 0)]
    rejected = read(catalog, "refused_lists", "arrival_id", "reason")
    assert rejected == [(1, "unknown_movie"), (4, "bad_member")]


def test_only_newer_valid_list_replaces_credits(spark, catalog):
    first_batch_df = make_credit_deliveries(
        spark, (1, 5, 1, "ab"), (2, 6, 1, ""), (3, 7, 1, [None])
    )
    merges.replace_credits(catalog, first_batch_df)
    merges.replace_credits(
        catalog,
        first_batch_df.union(
            make_credit_deliveries(spark, (4, 4, 1, "x"), (5, 0, 2, "c"))
        ),
    )
    assert read(catalog, "movie_cast", "id", "movie_id", "name") == [
        (5, 1, "a"),
        (6, 1, "b"),
        (7, 2, "c"),
    ]
    assert read(catalog, "movie_crew", "name") == [("Noor Penn",)]
    assert read(catalog, "refused_lists", "arrival_id") == [(3,)]


def test_failed_merge_leaves_table_unchanged(spark, catalog):
    original_rows = read(catalog, "movies")
    failing_df = (
        make_movie_records(spark, (1, 0, 1, "New"))
        .repartition(2)
        .filter("raise_error('lost') IS NULL")
    )
    with pytest.raises(Exception, match="lost"):
        merges.upsert_movies(catalog, failing_df)
    assert read(catalog, "movies") == original_rows


@pytest.mark.parametrize(
    ("merge", "incoming", "sizes"),
    [
        (merges.insert_absent_movies, make_movie_records, [3, 1, 1]),
        (merges.upsert_movies, make_movie_records, [3, 1, 1]),
        (merges.append_credits, make_credit_deliveries, [2, 2, 1]),
        (merges.replace_credits, make_credit_deliveries, [2, 2, 1]),
    ],
)
def test_merge_into_unversioned_tables_preserves_existing_rows(
    spark, store, merge, incoming, sizes
):
    credit = {"id": 1, "movie_id": 1, "name": "Old"}
    write_tables(
        store.location,
        movies=[{"id": 1}, {"id": 2}],
        movie_cast=[credit],
        movie_crew=[credit],
    )
    merge(store, incoming(spark, (1, 0, 2, "a"), (2, 0, 3, "b")))
    assert [
        df.count() for df in Catalog.open(spark, store.location).tables().values()
    ] == sizes


def test_deliveries_are_deduplicated_across_appends_and_replacements(spark, catalog):
    def merge_and_read_cast(merge, *rows: tuple) -> list[str]:
        merge(catalog, make_credit_deliveries(spark, *rows))
        cast = read(catalog, "movie_cast", "movie_id", "name")
        return sorted(name for movie_id, name in cast if movie_id == 1)

    first, second = (1, 0, 1, "a"), (2, 1, 1, "b")
    assert merge_and_read_cast(merges.append_credits, first) == ["Old 1", "a"]
    assert merge_and_read_cast(merges.append_credits, first) == ["Old 1", "a"]
    assert merge_and_read_cast(merges.replace_credits, first) == ["a"]
    assert merge_and_read_cast(merges.replace_credits, second) == ["b"]
    assert merge_and_read_cast(merges.append_credits, first, second) == ["b"]


def test_append_rows_preserves_existing_rows(spark, catalog):
    merges.append_rows(catalog, {"movies": table(spark, "movies", [{"id": 3}])})
    assert read(catalog, "movies", "id") == [(1,), (2,), (3,)]
