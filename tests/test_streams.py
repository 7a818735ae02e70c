"""Test that streaming results do not depend on arrival order, batch boundaries or restarts."""

from pathlib import Path

import pytest

from reelhouse.jobs.extracts import extract_json
from reelhouse.plans import sql
from reelhouse.session import override_settings
from reelhouse.sources.tables import Catalog
from reelhouse.streaming import base
from reelhouse.streaming.responses import CreditMatcher, FetchHealth, RepeatCounter
from reelhouse.streaming.sightings import (
    MovieUpserter,
    PresenceSessions,
    TrendingMovies,
)
from tests.building import timestamp_at, write_tables, assign_ids
from tests.comparing import assert_matches_sql, assert_same_rows

JOBS = {
    "stream_fetch_health": FetchHealth,
    "stream_attach_credits": CreditMatcher,
    "stream_classify_repeats": RepeatCounter,
    "stream_movies_upsert": MovieUpserter,
    "stream_trending_movies": TrendingMovies,
    "stream_presence_spells": PresenceSessions,
}
STREAMED_TABLES = ("page_responses", "credit_responses", "incoming_movies")


def delete_last_commit(store, job) -> None:
    """Delete the last checkpoint commit to simulate a crash just after publishing that batch."""
    commits_dir = Path(store.location, "_checkpoints", job.name, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_streaming_upsert_is_visible_to_catalog_readers(spark, tmp_path, store):
    movie = {"id": 1, "title": "Film 1"}
    credit = {"id": 1, "movie_id": 1}
    write_tables(store.location, movies=[movie], movie_cast=[credit])
    renamed_movie = {
        "arrival_id": 1,
        "seen_at": timestamp_at(),
        "id": 1,
        "title": "Renamed",
    }
    MovieUpserter(
        write_tables(tmp_path / "source", incoming_movies=[renamed_movie]), store
    ).catch_up()
    assert '"title":"Renamed"' in extract_json(spark, store.location, "movies")
    assert Catalog.open(spark, store.location).cast.count() == 1


def test_late_event_merges_two_sessions_within_48_hour_gap(tmp_path, store):
    timestamps = [
        timestamp_at(0),
        timestamp_at(96),
        timestamp_at(144, microseconds=1),
        timestamp_at(48),
    ]
    events = assign_ids(({"id": 1, "seen_at": ts} for ts in timestamps), "arrival_id")
    job = PresenceSessions(
        write_tables(tmp_path / "source", incoming_movies=events[:3]), store
    )
    assert job.catch_up().count() == 3
    write_tables(job.source, incoming_movies=events[3:])
    assert sorted(row[1:4] for row in job.catch_up().collect()) == [
        (timestamps[0], timestamps[1], 3),
        (timestamps[2], timestamps[2], 1),
    ]


def make_popularity_records(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("arrival_id", "seen_at", "id", "popularity"), row)) for row in rows
    ]


def test_events_are_exploded_into_windows_after_shuffle(odd_dir, store, written_plans):
    TrendingMovies(odd_dir, store).catch_up()
    (plan,) = [plan for plan in written_plans if "Generate" in plan]
    after_explode, _, before_explode = plan.partition("Generate")
    assert (before_explode.count("Exchange"), after_explode.count("Exchange")) == (1, 0)


def test_event_uses_one_state_row_for_all_its_windows(tmp_path, store):
    source = write_tables(
        tmp_path / "source",
        incoming_movies=make_popularity_records((1, timestamp_at(7), 1, 1.0)),
    )
    query = TrendingMovies(source, store).start()
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_trending_windows_ignore_daylight_saving(spark, tmp_path, store):
    # Daylight saving time begins in New York early on the 34th day after the base timestamp.
    events = make_popularity_records(
        *((hour, timestamp_at(33 * 24 + hour), 1, float(hour)) for hour in range(48))
    )
    source = write_tables(tmp_path / "source", incoming_movies=events)
    with override_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        ranked_df = TrendingMovies(source, store).catch_up()
        assert_matches_sql(ranked_df, sql.load_query("stream_trending_movies"), source)


def test_late_events_update_gains_only_in_affected_windows(tmp_path, store):
    initial_events = make_popularity_records(
        (1, timestamp_at(0), 1, 1.0),
        (2, timestamp_at(19), 1, 5.0),
        (3, timestamp_at(41), 1, 9.0),
        (4, timestamp_at(19), 2, 3.0),
    )
    job = TrendingMovies(
        write_tables(tmp_path / "source", incoming_movies=initial_events), store
    )
    job.catch_up()
    write_tables(
        job.source,
        incoming_movies=make_popularity_records(
            (5, timestamp_at(18), 1, 8.0), (6, timestamp_at(19), 1, 2.0)
        )
        + initial_events,
    )
    assert_same_rows(
        job.catch_up().collect(),
        [(timestamp_at(0), 1, 1, 1.0, 4), (timestamp_at(18), 1, 1, 1.0, 4)],
    )

    updated_rows = [(timestamp_at(hours), 1, 1.0, 4) for hours in (0, 18)]
    updated_rows += [(timestamp_at(hours), 1, -6.0, 3) for hours in (6, 12)]
    unchanged_rows = [
        (timestamp_at(hours), 1, 0.0, 1) for hours in (-18, -12, -6, 24, 30, 36)
    ]
    unchanged_rows += [(timestamp_at(hours), 2, 0.0, 1) for hours in (0, 6, 12, 18)]
    version = store.current()
    assert_same_rows(job.gains.read(version).collect(), updated_rows + unchanged_rows)
    assert version.table(job.gains.name).count() == 2 * len(updated_rows) + len(
        unchanged_rows
    )


def test_trending_ignores_invalid_and_duplicate_events(tmp_path, store):
    invalid_events = make_popularity_records(
        (1, None, 1, 50.0),
        (2, timestamp_at(1), None, 50.0),
        (3, timestamp_at(2), 1, None),
        (4, timestamp_at(0), 1, -1.0),
    )
    job = TrendingMovies(
        write_tables(tmp_path / "source", incoming_movies=invalid_events), store
    )
    assert job.catch_up().isEmpty()
    write_tables(
        job.source,
        incoming_movies=make_popularity_records(
            (6, timestamp_at(1), 1, 4.0), (5, timestamp_at(1), 1, 0.0)
        )
        * 2,
    )
    expected = [(timestamp_at(hours), 1, 1, 4.0, 2) for hours in (-18, -12, -6, 0)]
    assert_same_rows(job.catch_up().collect(), expected)
    write_tables(job.source, incoming_movies=invalid_events)
    assert_same_rows(job.catch_up().collect(), expected)


def test_uses_rocksdb_state_store_on_cluster(spark, odd_dir, store, monkeypatch):
    monkeypatch.setattr(base, "is_local", lambda _: False)
    job = FetchHealth(odd_dir, store)
    query = job.start()
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert_matches_sql(job.result(), sql.load_query("stream_fetch_health"), odd_dir)
    assert [spark.conf.get(name, None) for name in base.ROCKSDB_STATE_SETTINGS] == [
        None,
        None,
    ]


def test_each_rejected_record_is_written_once(tmp_path, store):
    invalid_records = assign_ids(
        [{}, {}, {"id": 1, "release_date": "9" * 51}], "arrival_id"
    )
    source = write_tables(tmp_path / "source", movies=[])
    for _ in range(2):
        write_tables(
            source,
            incoming_movies=[
                {**record, "seen_at": timestamp_at()} for record in invalid_records
            ],
        )
    assert MovieUpserter(source, store, files_per_batch=1).catch_up().isEmpty()
    reasons = [row.reason for row in store.current().table("refused_movies").collect()]
    assert sorted(reasons) == ["long_date", "null_id", "null_id"]
