"""Test audit logging and failure recovery in the jobs that load full pulls."""

import pytest

from reelhouse.jobs import guarded, snapshots
from reelhouse.sources.jdbc import Database
from reelhouse.sources.tables import LandingZone
from reelhouse.streaming.refresh import CatalogRefresher
from tests.building import backdate_files, make_credits, write_tables, make_pull_tables

A = make_credits("Ari Vale")
B = make_credits("Bo Lind", "Cy Ames")


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(
        spark,
        write_tables(
            tmp_path / "landing", **make_pull_tables([(1, A), (2, A)], run_id=1)
        ),
    )


def collect_movie_ids(movies_df) -> list[int]:
    return sorted(row.id for row in movies_df.collect())


def raise_error(*_):
    raise RuntimeError("made to fail")


def test_backfill_resumes_after_last_completed_run(landing, store, monkeypatch):
    write_tables(landing.location, **make_pull_tables([(2, B)], run_id=2))
    original_write = snapshots.StagedSnapshots.write
    attempted_run_ids = []

    def fail_on_second_write(pulls, *args):
        attempted_run_ids.extend(pulls.run_ids)
        return (
            raise_error()
            if len(attempted_run_ids) == 2
            else original_write(pulls, *args)
        )

    monkeypatch.setattr(snapshots.StagedSnapshots, "write", fail_on_second_write)
    with pytest.raises(RuntimeError):
        snapshots.backfill(landing, store, runs_per_pass=1)
    assert [row.run_id for row in store.current().table("loaded_runs").collect()] == [1]

    version = snapshots.backfill(landing, store)
    assert attempted_run_ids == [1, 2, 2]
    assert [
        collect_movie_ids(snapshots.read_snapshot(version, run_id).movies)
        for run_id in (1, 2)
    ] == [[1, 2], [2]]
    assert version.table("loaded_runs").count() == 2


def test_outage_preserves_last_valid_catalog_unless_empty_pulls_are_allowed(
    landing, store
):
    write_tables(landing.location, **make_pull_tables([], run_id=2))
    write_tables(
        landing.location, **make_pull_tables([(5, A)], run_id=3, finished=False)
    )

    version = guarded.publish_valid_pulls(landing, store)
    assert collect_movie_ids(version.table("movies")) == [1, 2]
    assert sorted(map(tuple, guarded.read_decisions(version).collect())) == [
        (1, "published", 1, 2),
        (2, "empty", 1, 2),
        (3, "unfinished", 1, 2),
    ]

    version = guarded.publish_valid_pulls(landing, store, allow_empty=True)
    assert version.table("movies").isEmpty() and version.table("movie_cast").isEmpty()
    assert sorted(map(tuple, guarded.read_decisions(version).collect())) == [
        (1, "published", 1, 2),
        (2, "published", 2, 0),
        (3, "unfinished", 2, 0),
    ]


def test_stream_ignores_late_and_duplicate_run_records_across_restarts(landing, store):
    latest_pull = make_pull_tables([(5, B)], run_id=5)
    write_tables(landing.location, **latest_pull)
    CatalogRefresher(landing, store).catch_up()

    write_tables(landing.location, **make_pull_tables([(4, A)], run_id=4))
    write_tables(landing.location, pull_runs=latest_pull["pull_runs"])
    CatalogRefresher(landing, store, files_per_batch=1).catch_up()

    assert collect_movie_ids(store.current().table("movies")) == [5]
    assert [row.run_id for row in store.current().table("load_log").collect()] == [5]


def test_stream_syncs_run_to_database_regardless_of_file_age(spark, landing, store):
    database = Database(spark, "jdbc:derby:memory:followed;create=true", strict=True)
    CatalogRefresher(landing, store, database=database).catch_up()
    write_tables(landing.location, **make_pull_tables([(3, B)], run_id=2))
    backdate_files(landing.location, days=365)
    CatalogRefresher(landing, store, database=database).catch_up()
    assert collect_movie_ids(database.read_catalog().movies) == [3]
    assert sorted(
        row.total for row in store.current().table("coverage_log").collect()
    ) == [1, 2]
