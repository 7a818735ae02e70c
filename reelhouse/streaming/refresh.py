"""Streaming job that keeps the served catalog in sync with the latest finished pull."""

import logging
from dataclasses import dataclass, field
from threading import Event, Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions import named
from reelhouse.jobs.refresh import (
    LoadStopped,
    create_catalog,
    is_superseded,
    refresh_catalog,
    utc_now,
)
from reelhouse.sources.jdbc import Database
from reelhouse.sources.store import TableStore
from reelhouse.sources.tables import (
    FILES_PER_BATCH,
    LandingZone,
    create_small_table,
    stream_table,
)
from reelhouse.streaming.base import start_foreach_batch

logger = logging.getLogger(__name__)

REFRESH_INTERVAL = "30 minutes"


@dataclass
class CatalogRefresher:
    """Watches ``pull_runs`` and loads the latest finished pull.

    It streams run completion records rather than responses, so a batch never contains a partial
    pull. A failed load is recorded in ``load_failures`` and the next most recent pull is tried.
    Failed or interrupted loads remain pending and are retried on the next batch or restart.
    """

    landing: LandingZone
    store: TableStore
    reserve_real_ids: bool = False
    files_per_batch: int = FILES_PER_BATCH
    database: Database | None = None
    _query: StreamingQuery | None = field(default=None, init=False)
    _stopping: Event = field(default_factory=Event, init=False)
    _loading: Lock = field(default_factory=Lock, init=False)

    def start(self, every: str | None = REFRESH_INTERVAL) -> StreamingQuery:
        """Poll for finished runs at an interval. If None, process those available and stop."""
        create_catalog(self.store)
        if self.database:
            self.database.create_tables()
        self._stopping.clear()
        self._serve_newest(set())
        finished_runs_df = stream_table(
            self.store.spark, self.landing.location, "pull_runs", self.files_per_batch
        ).filter("finished_at IS NOT NULL")
        checkpoint = f"{self.store.location}/_checkpoints/refresh"
        self._query = start_foreach_batch(
            finished_runs_df, self._on_batch, checkpoint, every
        )
        return self._query

    def catch_up(self) -> None:
        self.start(every=None).awaitTermination()

    def stop(self) -> None:
        """Stop the query once any in-progress load publishes or reaches a cancellation point."""
        self._stopping.set()
        with self._loading:
            logger.info("No load is under way; stopping")
        if self._query is not None:
            self._query.stop()

    def _on_batch(self, finished_runs_df: DataFrame, _batch_id: int) -> None:
        self._serve_newest(
            {row.run_id for row in finished_runs_df.select("run_id").collect()}
        )

    def _serve_newest(self, finished_run_ids: set[int]) -> None:
        with self._loading:
            candidates = finished_run_ids.union(
                self.store.current().notes.get("due_runs", [])
            )
            for run_id in sorted(candidates, reverse=True):
                if self._stopping.is_set() or self._try_to_load(run_id):
                    break
            snapshot = self.store.current()
            pending = sorted(
                run_id for run_id in candidates if not is_superseded(run_id, snapshot)
            )
            if pending != snapshot.notes.get("due_runs", []):
                snapshot.publish(notes={"due_runs": pending})

    def _try_to_load(self, run_id: int) -> bool:
        try:
            options = self.reserve_real_ids, self._stopping, self.database
            refresh_catalog(self.landing, self.store, run_id, *options)
        except LoadStopped:
            return False
        except Exception as error:
            logger.exception("Loading run %s failed", run_id)
            self._record_failure(run_id, error)
            return False
        return True

    def _record_failure(self, run_id: int, error: Exception) -> None:
        failure = {"run_id": run_id, "error": f"{type(error).__name__}: {error}"}
        df = create_small_table(
            self.store.spark, [failure], "run_id bigint, error string"
        )
        staged = self.store.stage(
            "load_failures", df.select("*", *named(failed_at=utc_now()))
        )
        self.store.current().publish(append={"load_failures": staged})
