"""Test physical plan properties that do not show in results but determine cost at scale."""

import re

import pytest

from reelhouse import plans
from reelhouse.session import override_settings
from reelhouse.sources.tables import LandingZone


@pytest.fixture
def explain(spark, capsys, as_on_a_cluster):
    def get_physical_plan(df) -> str:
        with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_classify_occurrences_scans_credits_once(spark, odd_dir, monkeypatch):
    scans, original_table = [], LandingZone.table
    monkeypatch.setattr(
        LandingZone,
        "table",
        lambda self, name: scans.append(name) or original_table(self, name),
    )
    plans.repeats.classify_occurrences(spark, odd_dir)
    assert scans.count("credit_responses") == 1


def test_small_scan_preserves_duplicates_like_large_scan(spark, odd_dir):
    landing = LandingZone(spark, odd_dir)
    raw_df = landing.table("credit_responses")
    assert landing.credits().count() == raw_df.count() > raw_df.distinct().count()


def test_run_id_filter_is_pushed_down_to_scan(spark, data_dir, explain):
    assert "EqualTo(run_id,108)" in explain(
        LandingZone(spark, data_dir).only(108).credits()
    )


def test_coverage_reads_only_key_columns_and_shuffles_once(spark, data_dir, explain):
    plan = explain(plans.quality.credit_coverage(spark, data_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "id:bigint",
        "movie_id:bigint",
    }
    assert plan.count("Exchange hashpartitioning") == 1
