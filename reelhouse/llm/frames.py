"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelhouse.operators.skew import (
    SkewAwareGrouping,
    assign_range_blocks,
    with_preceding_totals,
)
from reelhouse.scratch import materialize, materialize_measured, scratch_scope
from reelhouse.session import override_settings

BROADCAST_BYTES = 8 << 20
ARROW_BATCH_BYTES = 7 << 20

_CHECKPOINT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are never read again once the checkpoint is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint directory and clean up their upstream shuffle files."""
    with override_settings(rows.sparkSession, _CHECKPOINT_CONF):
        return materialize(rows)


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows and compute aggregates over them in the same pass."""
    with override_settings(rows.sparkSession, _CHECKPOINT_CONF):
        return materialize_measured(rows, **aggregates)


def with_checkpoint_cleanup(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to checkpoint its result and then delete its intermediate checkpoints."""

    @wraps(func)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(rows.sparkSession):
            return outer_context.run(checkpoint, func(rows, *args, **kwargs))

    return wrapper


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default size is meant for narrow
    rows. The setting is not restored, because results are evaluated after the operator returns.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, ARROW_BATCH_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a flat lookup table with few rows per key.

    The lookup table is broadcast if its estimated size is within ``BROADCAST_BYTES``. Otherwise a
    shuffle join is used, with hot keys handled separately.
    """
    var_width_cols = [
        name for name, dtype in lookup.dtypes if dtype in ("string", "binary")
    ]
    size_exprs = [
        str(8 + 8 * len(lookup.columns)),
        *(f"nvl(octet_length({c}), 0)" for c in var_width_cols),
    ]
    table, metrics = checkpoint_with_metrics(
        lookup, bytes=f"nvl(sum({' + '.join(size_exprs)}), 0)"
    )
    if metrics["bytes"] <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, how)
    return SkewAwareGrouping.of(rows, key).join(rows, table, how)


def wrap_rows(rows: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add temporary columns, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unwrap_rows(rows: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Undo ``wrap_rows`` and add result columns, overwriting columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in _get_wrapped_columns(rows)
    }
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return rows.select(*columns.values())


def _get_wrapped_columns(rows: DataFrame) -> list[str]:
    return rows.schema["row"].dataType.names


def has_duplicates(rows: DataFrame, key: str) -> bool:
    """Return whether the ``key`` column contains duplicate values. Reads only that column."""
    return (
        rows.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").count() > 0
    )


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id and keep the maximum row per id, by struct ordering.

    Ids are usually unique, so the id column is checked first to avoid shuffling full rows.
    """
    non_null = rows.filter(col(key).isNotNull())
    if not has_duplicates(non_null, key):
        return non_null
    max_rows = (
        wrap_rows(non_null, id=col(key)).groupBy("id").agg(F.max("row").alias("row"))
    )
    return checkpoint(unwrap_rows(max_rows))


def with_global_position(rows: DataFrame, *order_by: str) -> DataFrame:
    """Add a zero-based global row number, ``position``, without a single-partition sort."""
    blocks = assign_range_blocks(rows.withColumn("whole", lit(0)), *order_by)
    numbered = with_preceding_totals(
        blocks, ["whole"], order_by, "block", position=("sum", "1")
    )
    return numbered.drop("whole", "block")


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the given values."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)
