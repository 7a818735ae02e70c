"""Shared streaming infrastructure: query startup, checkpoint recovery and exactly-once commits.

Late rows and duplicates can arrive with unbounded delay, so these jobs do not set watermarks.
To compensate, state rows are kept small, and on a cluster state is stored on disk.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions import named
from reelhouse.scratch import is_local, scratch_scope
from reelhouse.session import override_settings
from reelhouse.sources.store import StagedTable, TableFiles, TableStore, Snapshot
from reelhouse.sources.tables import FILES_PER_BATCH, stream_table

MAX_DELTA_DIRS = 16
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query.

    ``every`` is a trigger interval such as '30 minutes', or None to use ``availableNow``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    with override_settings(
        rows.sparkSession, _get_state_store_settings(rows.sparkSession)
    ):
        return writer.start(checkpointLocation=checkpoint_path)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the overrides to apply while a starting query copies the session config.

    On a cluster, use RocksDB unless the session already configures a state store. In local mode,
    cap shuffle partitions at the core count: streaming partitions are never coalesced, and each
    commits its own state files in every micro-batch.
    """
    if not is_local(spark):
        unset_keys = [
            key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        return {key: ROCKSDB_STATE_SETTINGS[key] for key in unset_keys}
    key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    return {key: str(num_cores)} if int(spark.conf.get(key)) > num_cores else {}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Each batch is written as a delta, and readers select the latest revision of each key. Once there
    are more than ``MAX_DELTA_DIRS`` directories, they are compacted into one.
    """

    name: str
    key: tuple[str, ...]
    schema: str

    def read(self, version: Snapshot) -> DataFrame:
        df = version.table(self.name, extra="revision bigint")
        if len(version.tables[self.name].folders) > 1:
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY revision DESC)"
            df = df.select("*", *named(age=rank_expr)).filter("age = 1")
        return df.drop("revision", "age")

    def stage(self, version: Snapshot, changes_df: DataFrame) -> StagedTable:
        revision = named(revision=f"{version.number + 1}L")
        return version.store.stage(self.name, changes_df.select("*", *revision))

    def touched_groups(
        self, version: Snapshot, delta: StagedTable, *group_cols: str
    ) -> DataFrame:
        """Return all rows of the groups affected by the staged delta, with the delta applied.

        The first group column should increase over time so that the scan can skip older files.
        """
        delta_df = version.store.read(delta).drop("revision")
        if not version.tables[self.name].folders:
            return delta_df
        is_recent = col(group_cols[0]) >= delta_df.agg(F.min(group_cols[0])).scalar()
        df = self._read_with(version, delta).filter(is_recent)
        return df.join(
            delta_df.select(*group_cols).distinct(), list(group_cols), "left_semi"
        )

    def files_with(self, version: Snapshot, delta: StagedTable) -> TableFiles:
        """Return the table's files with the delta appended, compacting them if over the limit."""
        files = version.tables[self.name].followed_by(delta)
        if len(files.folders) <= MAX_DELTA_DIRS:
            return files
        return self.stage(version, self._read_with(version, delta))

    def updated(
        self, version: Snapshot, changes_df: DataFrame
    ) -> dict[str, TableFiles]:
        """Stage an upsert and return the table files to publish."""
        return {self.name: self.files_with(version, self.stage(version, changes_df))}

    def _read_with(self, version: Snapshot, delta: StagedTable) -> DataFrame:
        return self.read(version.preview(append={self.name: delta}))


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that stream from the tables at ``source`` to tables in ``store``.

    The checkpoint is kept in the store and each snapshot records its batch id, so restarting a job
    on the same store neither loses nor duplicates rows.
    """

    source: str
    store: TableStore
    files_per_batch: int = FILES_PER_BATCH

    name = ""
    output_mode = "update"

    @abstractmethod
    def schemas(self) -> dict[str, str]:
        """Return the DDL schema of each output table, keyed by table name."""

    @abstractmethod
    def changes(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: Snapshot) -> dict[str, TableFiles]:
        """Stage a micro-batch, reading it exactly once, and return the table files to publish."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output from the latest snapshot."""

    def prepare(self) -> None:
        self.store.check_writable()
        self.store.current().create_missing(self.schemas())

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like '1 minute', or ``availableNow`` if None."""
        self.prepare()
        checkpoint = f"{self.store.location}/_checkpoints/{self.name}"
        return start_foreach_batch(
            self.changes(), self._publish, checkpoint, every, self.output_mode
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def read_stream(self, table: str) -> DataFrame:
        return stream_table(self.store.spark, self.source, table, self.files_per_batch)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.store.current()
        batch_key = f"{self.name}_batch"
        last_batch_id = snapshot.notes.get(batch_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {self.name} is older than its tables"
            )
        if batch_id == last_batch_id:
            # This batch was published just before the query stopped. Spark must still execute it
            # to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.store.spark):
            snapshot.publish(
                replace=self.apply(batch_df, snapshot), notes={batch_key: batch_id}
            )


def stage_append(
    version: Snapshot, name: str, rows: DataFrame
) -> dict[str, TableFiles]:
    """Stage an append, compacting if needed, and return the table files to publish."""
    files = version.tables[name].followed_by(version.store.stage(name, rows))
    return {name: version.store.compacted(name, files)}
