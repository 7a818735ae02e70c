"""Versioned Parquet storage with atomic multi-table commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable, and cannot
span multiple tables. Instead, every write goes to a new directory, and a versioned JSON manifest
lists the directories that make up each table. Readers use the latest manifest, so commits are
atomic and a job that fails midway leaves only unreferenced directories. Each location supports one
writer at a time.

::

    location/_versions/0000000007.json
    location/movies/<unique name>/part-*.parquet
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelhouse.functions import named
from reelhouse.session import run_concurrently
from reelhouse.sources.files import SharedPath

MAX_APPENDED_FOLDERS = 32

_UUID_GLOB = "[0-9a-f]" * 32


class UnreachableLocation(OSError):
    """Raised when the output location is not writable."""


@dataclass(frozen=True)
class TableFiles:
    """A table's read schema and its Parquet directories, relative to the store location."""

    schema: StructType
    folders: tuple[str, ...] = ()

    def followed_by(self, other: TableFiles) -> TableFiles:
        return TableFiles(self.schema, self.folders + other.folders)


@dataclass(frozen=True)
class StagedTable(TableFiles):
    """Table files that are written but not yet published, with their row count."""

    rows: int = 0


class TableStore:
    """A storage location that holds versioned tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{relative_path}")

    def listing(self, version: int) -> SharedPath:
        return self.path(f"_versions/{version:010d}.json")

    def paths(self, files: TableFiles) -> list[str]:
        return [f"{self.location}/{folder}" for folder in files.folders]

    def check_writable(self) -> None:
        """Fail fast with ``UnreachableLocation`` if the location is not writable."""
        try:
            probe = self.path(f"_probe-{uuid4().hex}")
            probe.make_folder()
            probe.remove()
        except (Py4JError, PySparkException, OSError) as error:
            raise UnreachableLocation(f"Cannot write to {self.location}") from error

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or an empty version 0 if there is none."""
        manifest = self.path("_versions").last_match("*.json")
        return (
            Snapshot(self)
            if manifest is None
            else Snapshot.from_json(self, manifest.read_text())
        )

    def stage(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> StagedTable:
        """Write rows to a new directory that is not yet visible to readers.

        ``split_by`` is an optional partition column. Use ``part`` to select a single partition.
        """
        folder = f"{name}/{uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(observation, *named(rows="count(*)"))
        observed_df.write.parquet(f"{self.location}/{folder}", partitionBy=split_by)
        return StagedTable(df.schema, (folder,), observation.get["rows"])

    def stage_all(
        self, tables: Mapping[str, DataFrame], split_by: str | None = None
    ) -> dict[str, StagedTable]:
        """Stage multiple tables concurrently."""
        writes = {
            name: partial(self.stage, name, df, split_by) for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def part(self, staged: StagedTable, split_by: str, value: object) -> TableFiles:
        """Return one partition of a staged table, without the partition column."""
        folders = (f"{folder}/{split_by}={value}" for folder in staged.folders)
        schema = StructType(
            [column for column in staged.schema if column.name != split_by]
        )
        return TableFiles(
            schema, tuple(name for name in folders if self.path(name).exists())
        )

    def read(self, files: TableFiles) -> DataFrame:
        if not files.folders:
            null_cols = [
                lit(None).cast(col.dataType).alias(col.name) for col in files.schema
            ]
            return self.spark.range(0).select(*null_cols)
        return self.spark.read.schema(files.schema).parquet(*self.paths(files))

    def compacted(self, name: str, files: TableFiles) -> TableFiles:
        """Compact a table if it has more than ``MAX_APPENDED_FOLDERS`` directories.

        Leading directories that are larger than all later ones combined are skipped, so each row is
        rewritten only a logarithmic number of times.
        """
        if len(files.folders) <= MAX_APPENDED_FOLDERS:
            return files
        sizes = [self.path(folder).size() for folder in files.folders]
        cutoff = 0
        while cutoff < MAX_APPENDED_FOLDERS // 2 and sizes[cutoff] > sum(
            sizes[cutoff + 1 :]
        ):
            cutoff += 1
        tail_df = self.spark.read.parquet(*self.paths(files)[cutoff:], mergeSchema=True)
        return TableFiles(
            files.schema, files.folders[:cutoff] + self.stage(name, tail_df).folders
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories that no retained snapshot references, for a retention job to delete.

        The result includes directories that an active writer has staged but not yet published.
        """
        latest_version = self.current().number
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        snapshots = [
            Snapshot.from_json(self, self.listing(v).read_text())
            for v in retained_versions
        ]
        tables = [files for snapshot in snapshots for files in snapshot.tables.values()]
        referenced = {
            "/".join(name.split("/")[:2]) for files in tables for name in files.folders
        }
        folders = SharedPath(self.spark, self.location).matches(f"[!_]*/{_UUID_GLOB}")
        return [
            f"{self.location}/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def replace(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite the given tables in a single atomic commit."""
        return self.current().publish(replace=self.stage_all(tables))


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a store's tables, with writer-supplied metadata in ``notes``."""

    store: TableStore
    number: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def table(self, name: str, extra: str | None = None) -> DataFrame:
        """Read a table.

        Files may contain metadata columns that are not in the table schema. Pass their DDL as
        ``extra`` to read them too; they are null for rows that were written without them.
        """
        files = self.tables[name]
        if extra:
            schema = StructType([*files.schema, *StructType.fromDDL(extra)])
            files = TableFiles(schema, files.folders)
        return self.store.read(files)

    def create_missing(self, schemas: Mapping[str, str]) -> Snapshot:
        """Create the tables missing from this snapshot, leaving existing tables unchanged.

        If an unversioned ``<name>.parquet`` table exists at the location, it is registered in
        place. Otherwise the new table is empty.
        """
        missing = {}
        for name in schemas.keys() - self.tables.keys():
            unversioned_path = f"{name}.parquet"
            folders = (
                (unversioned_path,)
                if self.store.path(unversioned_path).exists()
                else ()
            )
            missing[name] = TableFiles(StructType.fromDDL(schemas[name]), folders)
        return self.publish(replace=missing) if missing else self

    def preview(
        self,
        replace: Mapping[str, TableFiles] | None = None,
        append: Mapping[str, TableFiles] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Build the next snapshot without committing it or making it visible to readers."""
        tables = dict(self.tables)
        for name, files in (replace or {}).items():
            tables[name] = TableFiles(self._definition(name, files), files.folders)
        for name, files in (append or {}).items():
            existing = tables[name].folders if name in tables else ()
            tables[name] = TableFiles(
                self._definition(name, files), existing + files.folders
            )
        return Snapshot(
            self.store, self.number + 1, tables, {**self.notes, **(notes or {})}
        )

    def publish(
        self,
        replace: Mapping[str, TableFiles] | None = None,
        append: Mapping[str, TableFiles] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit staged tables. Raises ``FileExistsError`` if another writer committed first."""
        updated = self.preview(replace, append).tables
        compacted = {
            name: self.store.compacted(name, updated[name]) for name in append or {}
        }
        snapshot = self.preview({**updated, **compacted}, notes=notes)
        self.store.listing(snapshot.number).create_text(snapshot.to_json())
        return snapshot

    def _definition(self, name: str, files: TableFiles) -> StructType:
        """Return the table's schema, fixed at creation. New files must contain all its columns."""
        if name not in self.tables:
            return files.schema
        table_schema = self.tables[name].schema
        incoming_cols = {column.simpleString() for column in files.schema}
        missing_cols = sorted(
            {column.simpleString() for column in table_schema} - incoming_cols
        )
        if missing_cols:
            raise ValueError(
                f"Rows for {name} lack the columns {', '.join(missing_cols)}"
            )
        return table_schema

    def to_json(self) -> str:
        tables = {
            name: {"folders": files.folders, "schema": files.schema.jsonValue()}
            for name, files in self.tables.items()
        }
        return json.dumps(
            {"number": self.number, "notes": self.notes, "tables": tables}
        )

    @classmethod
    def from_json(cls, store: TableStore, text: str) -> Snapshot:
        manifest = json.loads(text)
        tables = {
            name: TableFiles(
                StructType.fromJson(files["schema"]), tuple(files["folders"])
            )
            for name, files in manifest["tables"].items()
        }
        return cls(store, manifest["number"], tables, manifest["notes"])
