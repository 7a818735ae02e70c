"""Tests for the corpus queries on sample and empty tables."""

import duckdb
import pytest

from reelhouse.llm import queries, sql
from reelhouse.llm.frames import join_lookup
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_dataframe


@pytest.mark.parametrize("name", sql.get_sql_definitions())
def test_query_matches_sql_definition(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql.get_sql_definitions()[name])
    result_df = getattr(queries, name)(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize("limit", [0, 1_000])
def test_broadcasts_lookup_only_below_size_limit(
    spark, as_on_a_cluster, monkeypatch, capsys, limit
):
    monkeypatch.setattr("reelhouse.llm.frames.BROADCAST_BYTES", limit)
    lookup_df = make_dataframe(
        spark, "id bigint, name string", [(1, "one"), (7, "seven")]
    )
    joined_df = join_lookup(spark.range(3), lookup_df, "id", "left")
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == bool(limit)
    assert_same_rows(joined_df.collect(), [(0, None), (1, "one"), (2, None)])
