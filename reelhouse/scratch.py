"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it against executor loss, and gives
downstream steps accurate size statistics and column pruning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from reelhouse.functions import named
from reelhouse.session import override_settings
from reelhouse.sources.files import SharedPath

_LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a folder that does not exist yet, under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


@cache
def _create_session_dir(spark: SparkSession, root: str) -> str:
    """Create a directory for tables backing returned DataFrames, deleted when Spark exits."""
    session_dir = SharedPath(spark, f"{root}/session-{uuid4().hex}")
    session_dir.make_folder()
    session_dir.remove_on_exit()
    return str(session_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary directory and delete it on exit.

    Intended for jobs that write their results elsewhere before the block ends.
    """
    scratch_dir = SharedPath(spark, new_scratch_path(spark, "job"))
    scratch_dir.make_folder()
    token = _active_scope.set(str(scratch_dir))
    try:
        yield
    finally:
        _active_scope.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so that it is computed only once."""
    spark = rows.sparkSession
    path = f"{_active_scope.get() or _create_session_dir(spark, _get_checkpoint_root(spark))}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *named(**aggregates)))
    return materialized_df, observation.get


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a step's result and delete all of its intermediate data.

    Shuffle files are deleted as soon as the table they feed is written. Intermediate tables are
    deleted when the step finishes.
    """
    outer_context = copy_context()
    with override_settings(spark, _LOW_DISK_SETTINGS), scratch_scope(spark):
        return outer_context.run(materialize, step())
