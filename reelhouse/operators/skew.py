"""Skew-aware windows, joins and running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, explode, expr, spark_partition_id

from reelhouse.functions import named
from reelhouse.scratch import materialize
from reelhouse.session import run_concurrently

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 5_000
PROBED_FRACTION = 0.01
ROWS_PER_SALT = 5_000
MAX_SALTS = 8_192
FIXED_SALTS = 1_024

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates that combine the total of the preceding blocks with that of the current block.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "bit_or": "coalesce({}, 0) | coalesce({}, 0)",
    "bit_xor": "coalesce({}, 0) ^ coalesce({}, 0)",
    "max": "greatest({}, {})",
}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewAwareGrouping:
    """Grouping columns and the hashes of their hot keys, which have too many rows for one task.

    Cold keys use a regular window or join, which costs one shuffle. Hot keys use partial
    aggregation and a broadcast join of the small result, so their rows are never shuffled. Both
    paths produce the same output: the set of hot keys affects performance only.
    """

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, *keys: str, at_most: float = inf) -> SkewAwareGrouping:
        """Detect hot keys by sampling. Any key beyond the top ``MAX_HOT_KEYS`` has a tiny share.

        ``at_most`` is an optional upper bound on the rows per key. Sampling is skipped if it rules
        out hot keys.
        """
        if at_most < HOT_KEY_ROWS:
            return cls(keys)
        hot_key_counts = (
            rows.selectExpr(f"xxhash64({', '.join(keys)}) AS hash")
            .sample(PROBED_FRACTION, seed=0)
            .groupBy("hash")
            .count()
            .filter(f"count >= {HOT_KEY_ROWS * PROBED_FRACTION}")
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(keys, tuple(row.hash for row in hot_key_counts))

    @classmethod
    def of_each(cls, rows: DataFrame, *keys: str) -> list[SkewAwareGrouping]:
        """Detect hot keys for several single-column groupings concurrently."""
        sampling_tasks = {key: partial(cls.of, rows, key) for key in keys}
        return list(run_concurrently(rows.sparkSession, sampling_tasks).values())

    def on(self, *keys: str) -> SkewAwareGrouping:
        """Return a grouping with the same hot keys on other columns of the same types."""
        return SkewAwareGrouping(keys, self.hot_hashes)

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if there are hot keys, to avoid recomputing it for each path."""
        return materialize(rows) if self.hot_hashes else rows

    def with_totals(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Add aggregates computed over each row's entire group."""
        keys_sql = ", ".join(self.keys)
        window_exprs = {
            name: f"{sql} OVER (PARTITION BY {keys_sql})"
            for name, sql in aggregates.items()
        }

        def add_broadcast_totals(hot_df: DataFrame) -> DataFrame:
            keyed_df = hot_df.select("*", *named(_group=f"struct({keys_sql})"))
            totals_df = keyed_df.groupBy("_group").agg(*named(**aggregates))
            return keyed_df.join(broadcast(totals_df), "_group").drop("_group")

        return self.apart(
            rows,
            lambda cold_df: cold_df.select("*", *named(**window_exprs)),
            add_broadcast_totals,
        )

    def with_totals_before(
        self, rows: DataFrame, order: Sequence[str], **totals: tuple[str, str]
    ) -> DataFrame:
        """Like ``with_preceding_totals``, but split only the hot groups into blocks."""
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME}"
        window_exprs = {
            name: _COMBINE_TEMPLATES[agg_func].format(
                "NULL", f"{agg_func}({value_expr}) OVER ({window_spec})"
            )
            for name, (agg_func, value_expr) in totals.items()
        }

        def add_blockwise_totals(hot_df: DataFrame) -> DataFrame:
            blocked_df = assign_range_blocks(hot_df, *self.keys, *order)
            return with_preceding_totals(
                blocked_df, self.keys, order, "block", **totals
            ).drop("block")

        return self.apart(
            rows,
            lambda cold_df: cold_df.select("*", *named(**window_exprs)),
            add_blockwise_totals,
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a lookup table that has one row per key and matching key types.

        Adaptive query execution splits a skewed join only if both sides come directly from a
        shuffle, which is not the case for a lookup table just aggregated on the join keys.
        """
        join_keys = list(self.keys)
        return self.apart(
            rows,
            lambda cold_df: cold_df.join(lookup_df, join_keys, how),
            lambda hot_df: hot_df.join(
                broadcast(lookup_df.filter(self._is_hot())), join_keys, how
            ),
        )

    def apart(
        self, rows: DataFrame, cold_transform: Transform, hot_transform: Transform
    ) -> DataFrame:
        """Transform cold-key rows and any hot-key rows separately, then union the results."""
        if not self.hot_hashes:
            return cold_transform(rows)
        return cold_transform(self.cold_rows(rows)).unionByName(
            hot_transform(self.hot_rows(rows))
        )

    def cold_rows(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"NOT {self._is_hot()}")

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self._is_hot())

    def _is_hot(self) -> str:
        hash_literals = ", ".join(f"{value}L" for value in self.hot_hashes)
        return (
            f"xxhash64({', '.join(self.keys)}) IN ({hash_literals})"
            if hash_literals
            else "false"
        )


def with_group_totals(
    rows: DataFrame, key: str | SkewAwareGrouping, **aggregates: str
) -> DataFrame:
    """Materialize ``rows`` and add aggregates over all rows with the same key.

    Passing a ``SkewAwareGrouping`` skips sampling, and also materialization if it has no hot keys.
    """
    if isinstance(key, SkewAwareGrouping):
        return key.with_totals(key.reusable(rows), **aggregates)
    materialized_df = materialize(rows)
    return SkewAwareGrouping.of(materialized_df, key).with_totals(
        materialized_df, **aggregates
    )


def with_salted_totals(
    rows: DataFrame, key: str, spread_by: str, **aggregates: str
) -> DataFrame:
    """Add per-key aggregates using a salted join, without detecting hot keys first.

    Totals use partial aggregation and are replicated only to the salts in which their key occurs,
    so rare keys add no overhead. ``rows`` is read twice, and keys must not be null.
    """
    salted_df = rows.select(
        "*", *named(_salt=f"pmod(xxhash64({spread_by}), {FIXED_SALTS})")
    )
    totals_df = salted_df.groupBy(key).agg(
        *named(_salt="collect_set(_salt)", **aggregates)
    )
    replicated_df = totals_df.withColumn("_salt", explode("_salt"))
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def assign_range_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` into roughly equal blocks and add the partition id as ``block``.

    The result is materialized because Spark may choose different boundaries on each evaluation.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def with_preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    **totals: tuple[str, str],
) -> DataFrame:
    """Add an exclusive running total within each group for each ``name=(aggregate, expression)``.

    A regular window would sort each group in a single task. Instead, groups are split by ``block``,
    which must be non-decreasing in ``order``: blocks are scanned independently, and only one
    subtotal per block is accumulated across the group. ``rows`` is read twice, and keys and blocks
    must not be null.
    """
    keys_sql = ", ".join(keys)
    cross_block_window = (
        f"OVER (PARTITION BY {keys_sql} ORDER BY _block {_PRECEDING_ROWS_FRAME})"
    )
    in_block_window = f"OVER (PARTITION BY {keys_sql}, _block ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME})"

    subtotal_exprs = {}
    offset_exprs = {}
    total_exprs = {}
    for name, (agg_func, value_expr) in totals.items():
        subtotal_exprs[name] = f"{agg_func}({value_expr})"
        offset_exprs[f"_{name}"] = f"{agg_func}({name}) {cross_block_window}"
        total_exprs[name] = _COMBINE_TEMPLATES[agg_func].format(
            f"_{name}", f"{subtotal_exprs[name]} {in_block_window}"
        )

    blocked_df = rows.select("*", *named(_block=block))
    offsets_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*named(**subtotal_exprs))
        .select(*keys, "_block", *named(**offset_exprs))
    )
    return blocked_df.join(offsets_df, [*keys, "_block"]).select(
        *rows.columns, *named(**total_exprs)
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    k: int,
    flag_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark also applies the rank limit before the shuffle, so a task receives at most ``k`` rows per
    group from each input partition.

    If ``flag_col`` is set, all rows are kept and that column is true for the top ``k``. Tasks then
    receive entire groups, so use it only when there are no hot keys.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    if flag_col:
        return rows.withColumn(flag_col, expr(rank_expr) <= k)
    return rows.select("*", *named(place=rank_expr)).filter(f"place <= {k}")


def salted_join(
    rows: DataFrame, other_df: DataFrame, key: str, size: str, spread_by: str
) -> DataFrame:
    """Join on a salted key. Both sides must have the key's row count in the ``size`` column.

    The number of salts per key scales with that count. Each row of ``rows`` gets one salt by
    hashing ``spread_by``, and each row of ``other_df`` is replicated to all salts of its key.
    """
    num_salts = f"least(ceil({size} / {ROWS_PER_SALT}), {MAX_SALTS})"
    salted_df = rows.select(
        "*", *named(_salt=f"pmod(xxhash64({spread_by}), {num_salts})")
    )
    replicated_df = other_df.select(
        "*", *named(_salt=f"explode(sequence(0, {num_salts} - 1))")
    )
    return salted_df.join(replicated_df.drop(size), [key, "_salt"]).drop("_salt")
