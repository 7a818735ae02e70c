"""Tests that exported data round-trips without loss."""

import json
from pathlib import Path

import pytest

from reelhouse.jobs.extracts import extract_json
from reelhouse.jobs.reports import (
    publish_clean_credits,
    publish_reports,
    build_report_index,
)
from reelhouse.plans import sql
from reelhouse.schemas import CATALOG_TABLES
from reelhouse.sources.archive import ResponseArchive
from reelhouse.sources.jdbc import Database, DatabaseUnavailable
from reelhouse.sources.tables import Catalog, LandingZone
from tests.building import timestamp_at, write_tables, table
from tests.comparing import assert_matches_sql, assert_same_rows, connect


def test_archive_round_trips_responses_and_quarantines_corrupt_records(
    spark, odd_dir, tmp_path, store
):
    landing = LandingZone(spark, odd_dir)
    archive = ResponseArchive(spark, str(tmp_path / "archive"))
    archive.add(landing)
    # Write an intentionally truncated record.
    Path(archive.location, "source=page/run_id=2/torn.json").write_text(
        '{"page":9,"status":2'
    )

    assert_same_rows(
        archive.pages().collect(), landing.table("page_responses").collect()
    )
    assert_same_rows(
        archive.credits().collect(), landing.table("credit_responses").collect()
    )
    (corrupt_row,) = archive.audit(store).table("torn_lines").collect()
    assert (corrupt_row.source, corrupt_row.run_id, corrupt_row.text) == (
        "page",
        2,
        '{"page":9,"status":2',
    )
    assert corrupt_row.file.endswith("torn.json")


def test_audit_scans_and_aggregates_in_a_single_pass(
    spark, odd_dir, tmp_path, store, written_plans
):
    archive = ResponseArchive(spark, str(tmp_path / "archive"))
    archive.add(LandingZone(spark, odd_dir))
    archive.audit(store)
    (scan_plan,) = [plan for plan in written_plans if "FileScan json" in plan]
    assert [plan for plan in written_plans if "Aggregate" in plan] == [scan_plan]


def test_audit_keeps_all_corrupt_records_including_duplicates(spark, tmp_path, store):
    response = {
        "run_id": 1,
        "page": 1,
        "pos": 0,
        "status": 200,
        "body": "🎬",
        "fetched_at": timestamp_at(),
    }
    source = write_tables(
        tmp_path / "source", page_responses=[{}], credit_responses=[response, response]
    )
    archive = ResponseArchive(spark, str(tmp_path / "archive"))
    archive.add(LandingZone(spark, source))
    # Synthetic lines that are truncated or contain a value of the wrong type.
    corrupt_lines = [
        '{"page"',
        '{"page"',
        '{"page":2,"id":"x"}',
        '{"page":2,"fetched_at":"soon"}',
    ]
    locations = [(1, "a.json"), (1, "b.json"), (2, "a.json")]
    for run_id, name in locations:
        file = Path(archive.location, f"source=credits/run_id={run_id}/{name}")
        file.parent.mkdir(exist_ok=True)
        file.write_text("\n".join(corrupt_lines))

    version = archive.audit(store)
    corrupt_rows = version.table("torn_lines").collect()
    assert_same_rows(
        [
            (row.source, row.run_id, Path(row.file).name, row.text)
            for row in corrupt_rows
        ],
        [
            ("credits", *location, line)
            for location in locations
            for line in corrupt_lines
        ],
    )
    assert_same_rows(
        version.table("inventory").collect(),
        [
            ("page", None, 1, 0, 1, 1, 1, 0, None),
            ("credits", 1, 2, 8, 1, 0, 0, 1, timestamp_at()),
            ("credits", 2, 0, 4, 0, 0, 0, 0, None),
        ],
    )


def test_database_load_is_idempotent_for_any_connection_count(spark, odd_dir):
    catalog = Catalog.open(spark, odd_dir)
    url = "jdbc:derby:memory:two_loads;create=true"
    for connections in (1, 5):
        database = Database(spark, url, connections=connections)
        database.write_catalog(catalog)
        for name, df in database.read_catalog().tables().items():
            assert_same_rows(df.collect(), catalog.tables()[name].collect())


@pytest.mark.parametrize(
    ("movies", "cast", "error"),
    [
        ([{"id": 1}, {"id": 1}], [], "duplicate key"),
        ([{"id": 1}], [{"id": 1, "movie_id": 2}], "foreign key"),
        ([{"id": 1, "release_date": "9" * 101}], [], "truncation"),
    ],
)
def test_strict_database_enforces_key_and_length_constraints(
    spark, movies, cast, error
):
    def make_catalog(*table_rows: list) -> Catalog:
        return Catalog(
            *(
                table(spark, *name_and_rows)
                for name_and_rows in zip(CATALOG_TABLES, table_rows)
            )
        )

    database = Database(spark, "jdbc:derby:memory:strict;create=true", strict=True)
    database.write_catalog(make_catalog([{"id": 2**40, "title": "🎬" * 255}], [], []))
    assert database.read_catalog().movies.first()[:3] == (2**40, "🎬" * 255, None)
    with pytest.raises(Exception, match=error):
        database.write_catalog(make_catalog(movies, cast, []))


def test_connection_error_does_not_leak_jdbc_url(spark, odd_dir):
    # The password is a dummy value.
    database = Database(spark, "jdbc:derby:memory:absent;password=made-up")
    with pytest.raises(
        DatabaseUnavailable, match="^Cannot connect to the jdbc:derby database$"
    ):
        database.write_catalog(Catalog.open(spark, odd_dir))


def test_rerun_overwrites_reports(spark, odd_dir, empty_dir, store):
    empty_version = publish_reports(Catalog.open(spark, empty_dir), store)
    location = {
        row.report: row.location for row in build_report_index(empty_version).collect()
    }["actor_stats"]
    assert "lead_roles" in spark.read.parquet(location).columns

    index = build_report_index(
        publish_reports(Catalog.open(spark, odd_dir), store)
    ).collect()
    assert len(index) == 8
    for entry in index:
        report_df = spark.read.parquet(entry.location)
        assert report_df.count() == entry.row_count
        assert_matches_sql(report_df, sql.load_query(entry.report), odd_dir)


def test_clean_and_removed_credits_reconcile_with_source(spark, odd_dir, store):
    catalog = Catalog.open(spark, odd_dir)
    version = publish_clean_credits(catalog, store)
    clean_rows = version.table("movie_cast").collect()
    removed_rows = version.table("movie_cast_removed").collect()
    assert sorted(row.id for row in clean_rows + removed_rows) == sorted(
        r.id for r in catalog.cast.collect()
    )
    assert {row.reason for row in removed_rows} == {"nameless", "orphaned", "repeated"}
    assert sum(row.reason == "repeated" for row in removed_rows) == sum(
        row.copies - 1 for row in clean_rows
    )
