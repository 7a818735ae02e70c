"""Test table publishing and the scratch directories used by jobs."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from reelhouse.scratch import materialize, new_scratch_path, scratch_scope
from reelhouse.sources.store import TableStore, UnreachableLocation


def values(version, table_name: str) -> list[int]:
    return sorted(row.id for row in version.table(table_name).collect())


def test_reader_has_snapshot_isolation_when_tables_are_replaced(spark, store):
    old_version = store.replace({"a": spark.range(2), "b": spark.range(3)})
    store.replace({"a": spark.range(5, 6)})
    new_version = store.current()
    assert (
        values(old_version, "a"),
        values(new_version, "a"),
        values(new_version, "b"),
    ) == ([0, 1], [5], [0, 1, 2])


def test_publish_is_atomic_when_one_write_fails(spark, store):
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(3).selectExpr(
        "IF(id = 2, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException):
        store.replace({"a": spark.range(9), "b": failing_df})
    assert values(store.current(), "a") == values(store.current(), "b") == [0]


def test_publish_from_stale_version_fails(spark, store):
    stale_version = store.current()
    store.replace({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_version.publish(replace={"a": store.stage("a", spark.range(2))})
    assert values(store.current(), "a") == [0]


def test_table_schema_is_enforced_and_preserved(spark, store):
    initial_version = store.current().create_missing({"a": "id bigint"})
    assert initial_version.create_missing({"a": "other string"}) is initial_version
    with pytest.raises(ValueError, match="lack the columns id:bigint"):
        store.replace({"a": spark.range(1).selectExpr("string(id)")})
    extra_column_version = store.replace(
        {"a": spark.range(1).selectExpr("id", "'x' AS note")}
    )
    assert extra_column_version.table("a").columns == ["id"]
    assert extra_column_version.table("a", extra="note string").first().note == "x"


def test_unused_folders_include_only_expired_versions_and_failed_writes(spark, store):
    first_version, _, _ = (
        store.replace({"a": spark.range(size)}) for size in (1, 2, 3)
    )
    uncommitted = store.stage("a", spark.range(4))
    partitioned = store.stage(
        "b", spark.range(2).selectExpr("id", "id AS part"), split_by="part"
    )
    store.current().publish(replace={"b": store.part(partitioned, "part", 1)})
    Path(store.location, "notes/not-written-by-the-store").mkdir(parents=True)
    expected = store.paths(first_version.tables["a"]) + store.paths(uncommitted)
    assert sorted(store.unused_folders(keep_versions=3)) == sorted(expected)


def test_check_writable_raises_for_unreachable_location(spark, tmp_path):
    (tmp_path / "file").touch()
    for location in (str(tmp_path / "file" / "store"), "nosuchscheme://bucket/store"):
        with pytest.raises(UnreachableLocation):
            TableStore(spark, location).check_writable()


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_never_falls_back_to_local_directory_on_cluster(master):
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "output")
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs://shared/work/"
    assert new_scratch_path(mock_spark, "output").startswith(
        "hdfs://shared/work/output-"
    )


def test_small_appends_are_compacted_without_rewriting_large_base_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr("reelhouse.sources.store.MAX_APPENDED_FOLDERS", 3)
    first_version = version = store.replace({"log": spark.range(50_000)})
    for i in range(4):
        entry_df = spark.sql(f"SELECT {50_000 + i}L AS id, 'kept' AS note")
        version = version.publish(append=store.stage_all({"log": entry_df}))
    folders = store.current().tables["log"].folders
    assert len(folders) <= 3 and folders[:1] == first_version.tables["log"].folders
    log_df = version.table("log", "note string")
    assert log_df.selectExpr("count(*)", "count(note)").first() == (50_004, 4)
