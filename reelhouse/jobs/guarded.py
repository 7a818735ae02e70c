"""Validate pulls before publishing them, so that an upstream outage cannot empty the catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from reelhouse.jobs.refresh import create_catalog, is_superseded, served_run
from reelhouse.jobs.snapshots import RUNS_PER_BATCH, StagedSnapshots, split_into_batches
from reelhouse.scratch import scratch_scope
from reelhouse.sources.store import TableFiles, TableStore, Snapshot
from reelhouse.sources.tables import LandingZone, create_small_table

_DECISION_SCHEMA = (
    "run_id bigint, decision string, served_run_id bigint, served_movies bigint"
)

# A decision stays open until a later run is served, because an unfinished pull may still finish.
_CLOSED = "closed_decisions"
_OPEN = "open_decisions"


@dataclass(frozen=True)
class _CandidateSnapshot:
    """The staged tables of one pull and their validation counts."""

    tables: dict[str, TableFiles]
    movies: int = 0
    broken_ids: int = 0


def read_decisions(version: Snapshot) -> DataFrame:
    """Return the decision for each pull, with the run id and movie count served after it."""
    return version.table(_CLOSED).unionByName(version.table(_OPEN))


def publish_valid_pulls(
    landing: LandingZone,
    store: TableStore,
    allow_empty: bool = False,
    reserve_real_ids: bool = False,
) -> Snapshot:
    """Validate every pull newer than the served one, in order, and publish those that pass.

    A pull is rejected as 'unfinished', as 'empty' if it has no movies (unless ``allow_empty``), or
    as 'invalid' if its staged tables violate a primary or foreign key. Otherwise it is 'published'.
    """
    version = create_catalog(store).create_missing(
        {_CLOSED: _DECISION_SCHEMA, _OPEN: _DECISION_SCHEMA}
    )
    runs = [
        run for run in landing.list_runs() if not is_superseded(run.run_id, version)
    ]
    if not runs:
        return version
    finished_ids = [run.run_id for run in runs if run.finished]
    candidates = _stage_candidates(landing, store, finished_ids, reserve_real_ids)
    return _publish_decisions(
        _evaluate_runs(runs, candidates, version, allow_empty), candidates, version
    )


def _stage_candidates(
    landing: LandingZone,
    store: TableStore,
    run_ids: Sequence[int],
    reserve_real_ids: bool,
) -> dict[int, _CandidateSnapshot]:
    candidates = {}
    for batch_ids in split_into_batches(run_ids, RUNS_PER_BATCH):
        with scratch_scope(store.spark):
            snapshots = StagedSnapshots.write(
                landing.only(*batch_ids), store, reserve_real_ids
            )
        counts = {
            row.run_id: (row.total, row.broken_ids)
            for row in snapshots.census().collect()
        }
        for run_id in batch_ids:
            candidates[run_id] = _CandidateSnapshot(
                snapshots.tables_of(run_id), *counts.get(run_id, ())
            )
    return candidates


def _evaluate_runs(
    runs: Sequence[Row],
    candidates: dict[int, _CandidateSnapshot],
    version: Snapshot,
    allow_empty: bool,
) -> list[dict]:
    served_id = served_run(version)
    served_movies = version.table("movies").count()
    decisions = []
    for run in runs:
        candidate = candidates.get(run.run_id)
        if candidate is None:
            decision = "unfinished"
        elif candidate.broken_ids:
            decision = "invalid"
        elif not candidate.movies and not allow_empty:
            decision = "empty"
        else:
            decision = "published"
            served_id = run.run_id
            served_movies = candidate.movies
        served_state = {"served_run_id": served_id, "served_movies": served_movies}
        decisions.append({"run_id": run.run_id, "decision": decision, **served_state})
    return decisions


def _publish_decisions(
    decisions: list[dict], candidates: dict[int, _CandidateSnapshot], version: Snapshot
) -> Snapshot:
    """Publish one version per decision, with its record and, if the pull passed, its tables."""
    store = version.store
    df = create_small_table(store.spark, decisions, _DECISION_SCHEMA)
    staged = store.stage(
        "decisions", df.selectExpr("*", "run_id AS run"), split_by="run"
    )
    open_decisions = empty_table = TableFiles(df.schema)
    for record in decisions:
        run_id = record["run_id"]
        open_decisions = open_decisions.followed_by(store.part(staged, "run", run_id))
        if record["decision"] == "published":
            replacements = {**candidates[run_id].tables, _OPEN: empty_table}
            version = version.publish(
                replacements, {_CLOSED: open_decisions}, notes={"run_id": run_id}
            )
            open_decisions = empty_table
        else:
            version = version.publish(replace={_OPEN: open_decisions})
    return version
