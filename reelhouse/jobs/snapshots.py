"""Load multiple pulls in one pass, writing a separate snapshot for each."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelhouse.operators.integrity import census
from reelhouse.operators.load import Load
from reelhouse.operators.repeats import count_classifications
from reelhouse.schemas import CATALOG_TABLES
from reelhouse.scratch import scratch_scope
from reelhouse.sources.store import StagedTable, TableFiles, TableStore, Snapshot
from reelhouse.sources.tables import Catalog, LandingZone

RUNS_PER_BATCH = 48

_LOADED_RUNS_SCHEMA = (
    "run_id bigint, occurrences bigint, duplicates bigint, variants bigint, movies bigint,"
    " cast_rows bigint, crew_rows bigint,"
    " with_both bigint, cast_only bigint, crew_only bigint, neither bigint"
)


@dataclass(frozen=True)
class StagedSnapshots:
    """The three catalog tables for a batch of pulls, staged but not yet published."""

    store: TableStore
    load: Load
    staged: dict[str, StagedTable]

    @classmethod
    def write(
        cls, landing: LandingZone, store: TableStore, reserve_real_ids: bool
    ) -> StagedSnapshots:
        load = Load.decide(landing.pages(), landing.credits(), reserve_real_ids)
        return cls(
            store, load, store.stage_all(load.catalog().tables(), split_by="run_id")
        )

    def census(self) -> DataFrame:
        """Return row counts and integrity metrics for each run that has staged rows."""
        catalog = Catalog(
            *(self.store.read(self.staged[name]) for name in CATALOG_TABLES)
        )
        return census(catalog, by=["run_id"])

    def tables_of(self, run_id: int) -> dict[str, TableFiles]:
        return {
            name: self.store.part(staged, "run_id", run_id)
            for name, staged in self.staged.items()
        }


def split_into_batches(runs: Sequence, batch_size: int) -> Iterator[Sequence]:
    return (
        runs[start : start + batch_size] for start in range(0, len(runs), batch_size)
    )


def read_snapshot(version: Snapshot, run_id: int) -> Catalog:
    """Return the catalog that ``backfill`` built from the given pull."""
    return Catalog(
        *(version.table(_snapshot_table_name(name, run_id)) for name in CATALOG_TABLES)
    )


def backfill(
    landing: LandingZone,
    store: TableStore,
    reserve_real_ids: bool = False,
    runs_per_pass: int = RUNS_PER_BATCH,
) -> Snapshot:
    """Create a snapshot and a ``loaded_runs`` row for every finished pull not yet loaded.

    Both are published in the same version, so a listed run is always complete, and a restart
    reprocesses at most the interrupted batch.
    """
    store.check_writable()
    version = store.current().create_missing({"loaded_runs": _LOADED_RUNS_SCHEMA})
    pending_ids = [
        run.run_id
        for run in landing.list_runs()
        if run.finished
        and _snapshot_table_name("movies", run.run_id) not in version.tables
    ]
    for run_ids in split_into_batches(pending_ids, runs_per_pass):
        batch = landing.only(*run_ids)
        with scratch_scope(store.spark):
            snapshots = StagedSnapshots.write(batch, store, reserve_real_ids)
            report = store.stage("loaded_runs", _build_load_report(snapshots, batch))
        tables = {
            _snapshot_table_name(name, run_id): files
            for run_id in run_ids
            for name, files in snapshots.tables_of(run_id).items()
        }
        version = version.publish(replace=tables, append={"loaded_runs": report})
    return version


def _snapshot_table_name(name: str, run_id: int) -> str:
    return f"{name}@{run_id}"


def _build_load_report(snapshots: StagedSnapshots, landing: LandingZone) -> DataFrame:
    counts = count_classifications(
        snapshots.load.classified, landing.runs().select("run_id")
    )
    return (
        counts.join(snapshots.census(), "run_id", "left")
        .selectExpr(
            "run_id",
            "bases + duplicates + variants AS occurrences",
            "duplicates",
            "variants",
            "total AS movies",
            "cast_rows",
            "crew_rows",
            "with_both",
            "cast_only",
            "crew_only",
            "neither",
        )
        .fillna(0)
    )
