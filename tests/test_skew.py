"""Test that skew-aware operators match standard Spark results and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelhouse.operators.skew import (
    SkewAwareGrouping,
    assign_range_blocks,
    salted_join,
    with_preceding_totals,
)

NUM_ROWS = 300_000


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key", "id % 7 AS v"
    )


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_dataframes_equal(actual_df, expected_df) -> None:
    assert (
        actual_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(actual_df))
        .isEmpty()
    )


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 0)"])
def test_group_totals(skewed, hot_key):
    df = skewed.selectExpr("id", f"{hot_key} AS key", "v")
    expected_df = df.selectExpr("*", "sum(v) OVER (PARTITION BY key) AS total")
    actual_df = SkewAwareGrouping.of(df, "key").with_totals(df, total="sum(v)")
    assert_dataframes_equal(actual_df, expected_df)
    assert (
        largest_partition_share(actual_df.filter("total > 0"))
        < 0.2
        < largest_partition_share(expected_df.filter("total > 0"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_aggregated_lookup(skewed, how):
    lookup_df = skewed.groupBy("key").count().filter("key < 900")
    expected_df = skewed.join(lookup_df, "key", how)
    actual_df = SkewAwareGrouping.of(skewed, "key").join(skewed, lookup_df, how)
    assert_dataframes_equal(actual_df, expected_df)
    assert (
        largest_partition_share(actual_df.filter("count > 0"))
        < 0.2
        < largest_partition_share(expected_df.filter("count > 0"))
    )


def test_salted_join(skewed):
    key_counts_df = skewed.groupBy("key").count()
    left_df = skewed.join(key_counts_df, "key")
    right_df = key_counts_df.selectExpr("*", "explode(array(1, 2)) AS w")
    salted_df = salted_join(left_df, right_df, "key", size="count", spread_by="id")
    assert_dataframes_equal(salted_df, left_df.join(right_df.drop("count"), "key"))
    assert largest_partition_share(salted_df) < 0.25


def test_preceding_totals(skewed):
    aggregates = {
        "total": ("sum", "v"),
        "previous": ("max", "id"),
        "mixed": ("bit_xor", "id"),
    }
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = skewed.selectExpr(
        "*",
        f"nvl(sum(v) {window}, 0)",
        f"max(id) {window}",
        f"nvl(bit_xor(id) {window}, 0)",
    )
    blocks_df = assign_range_blocks(skewed, "key", "id")
    assert (
        blocks_df.groupBy("key", "block").count().agg(F.max("count")).first()[0]
        < 0.15 * NUM_ROWS
    )
    assert_dataframes_equal(
        with_preceding_totals(blocks_df, ["key"], ["id"], "block", **aggregates).drop(
            "block"
        ),
        expected_df,
    )
    assert_dataframes_equal(
        SkewAwareGrouping.of(skewed, "key").with_totals_before(
            skewed, ["id"], **aggregates
        ),
        expected_df,
    )
