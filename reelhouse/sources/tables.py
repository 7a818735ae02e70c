"""Batch and streaming readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.schemas import (
    CAST,
    CATALOG_TABLES,
    OCCURRENCE_KEY,
    PAGE_KEY,
    SCHEMAS,
    CreditType,
)
from reelhouse.sources.store import TableStore, Snapshot

FILES_PER_BATCH = 10_000
# By default, the file source ignores files more than a week older than the newest one it has seen.
# That would skip moved or restored files, which keep their original modification times.
UNLIMITED_FILE_AGE = "365000d"


def table_path(location: str, name: str) -> str:
    """Return the path of an unversioned table, which is a Parquet file or directory."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def open_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from the latest snapshot, falling back to the unversioned Parquet table."""
    return _read_published_or_plain(TableStore(spark, location).current(), name)


def _read_published_or_plain(snapshot: Snapshot, name: str) -> DataFrame:
    if name in snapshot.tables:
        return snapshot.table(name)
    return read_table(snapshot.store.spark, snapshot.store.location, name)


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream."""
    # The file source treats a literal path as a directory; a glob also matches a single file.
    glob_pattern = table_path(location, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(glob_pattern, recursiveFileLookup=True)
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few log or parameter rows without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class Catalog:
    """A consistent view of the movie, cast and crew tables."""

    movies: DataFrame
    cast: DataFrame
    crew: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Catalog:
        """Read the catalog from the latest snapshot, falling back to unversioned Parquet tables."""
        snapshot = TableStore(spark, location).current()
        return cls(
            *(_read_published_or_plain(snapshot, name) for name in CATALOG_TABLES)
        )

    @classmethod
    def of(cls, snapshot: Snapshot) -> Catalog:
        return cls(*(snapshot.table(name) for name in CATALOG_TABLES))

    def credits(self, side: CreditType) -> DataFrame:
        return self.cast if side is CAST else self.crew

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(CATALOG_TABLES, (self.movies, self.cast, self.crew)))


@dataclass(frozen=True)
class LandingZone:
    """Reader for the raw responses that feed pulls have written to a location.

    If set, ``repairs`` is the output location of ``jobs.repair``, and credits responses are read
    from there instead.
    """

    spark: SparkSession
    location: str
    run_ids: Sequence[int] | None = None
    repairs: str | None = None

    def only(self, *run_ids: int) -> LandingZone:
        return replace(self, run_ids=run_ids)

    def table(self, name: str) -> DataFrame:
        """Read a raw table, filtered to the selected runs."""
        if self.repairs and name == "credit_responses":
            df = open_table(self.spark, self.repairs, name)
        else:
            df = read_table(self.spark, self.location, name)
        return (
            df if self.run_ids is None else df.where(col("run_id").isin(*self.run_ids))
        )

    def runs(self) -> DataFrame:
        return self.table("pull_runs")

    def pages(self) -> DataFrame:
        """Return the page responses, partitioned for parsing. May contain duplicates."""
        return self._ready_for_parsing("page_responses", PAGE_KEY)

    def credits(self) -> DataFrame:
        """Return the credits responses, partitioned for parsing. May contain duplicates."""
        return self._ready_for_parsing("credit_responses", OCCURRENCE_KEY)

    def list_runs(self) -> list[Row]:
        """Collect sorted ``(run_id, finished)`` rows, one per pull regardless of its size."""
        runs_df = self.runs().selectExpr(
            "run_id", "finished_at IS NOT NULL AS finished"
        )
        return sorted(runs_df.collect())

    def latest_finished_runs(self, count: int) -> list[int]:
        """Return the ids of the latest ``count`` finished runs, newest first."""
        finished_df = self.runs().where("finished_at IS NOT NULL")
        return [run.run_id for run in finished_df.orderBy(desc("run_id")).take(count)]

    def latest_finished_run(self) -> int | None:
        return next(iter(self.latest_finished_runs(1)), None)

    def _ready_for_parsing(self, name: str, key_cols: Sequence[str]) -> DataFrame:
        """Read a table, repartitioning it if the scan has too few partitions.

        JSON compresses well but is slow to parse, so size-based splits can leave cores idle.
        """
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        if 2 * df.rdd.getNumPartitions() > parallelism:
            return df
        return df.repartition(parallelism, *key_cols)
