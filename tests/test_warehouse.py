"""Tests for warehouse commits, keyed tables and staging folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from formloom.errors import CommitConflict
from formloom.sources import warehouse as store
from formloom.sources.scratch import shared_folder, staging_folder
from formloom.sources.tables import local_table
from tests.support import assert_same_rows


def test_write_is_invisible_until_committed(spark, warehouse):
    namespace = warehouse.namespace("N")
    snapshot_df = namespace.publish("numbers", spark.range(2))
    uncommitted = namespace.written("numbers", spark.range(5))
    reopened = store.Warehouse(spark, warehouse.root)
    assert reopened.namespace("N").read("numbers").count() == 2
    assert reopened.unused_folders() == [warehouse.path(uncommitted.folders[0])]
    namespace.commit({"numbers": uncommitted})
    assert (reopened.namespace("N").read("numbers").count(), snapshot_df.count()) == (
        5,
        2,
    )


def test_ignores_unmanaged_files_under_root(spark, tmp_path):
    (tmp_path / "other" / "data" / "2024").mkdir(parents=True)
    (tmp_path / "notes.txt").touch()
    shared_warehouse = store.Warehouse(spark, str(tmp_path))
    assert (shared_warehouse.namespaces(), shared_warehouse.unused_folders()) == (
        [],
        [],
    )


def test_stale_writer_raises_commit_conflict(warehouse):
    writer = warehouse.namespace("N")
    stale_writer = warehouse.namespace("N")
    writer.commit({}, {"by": "one"})
    with pytest.raises(CommitConflict):
        stale_writer.commit({}, {"by": "other"})
    assert warehouse.namespace("N").marks == {"by": "one"}


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden"])
def test_rejects_unsafe_namespace_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.namespace(name)


@pytest.mark.parametrize("bulk", [0, 3000])
def test_upserts_and_deletes_apply_in_order_across_compaction(
    spark, warehouse, monkeypatch, bulk
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    namespace, expected, base_folders = warehouse.namespace("N"), {}, set()
    initial_changes = {"a": 1, None: 1, "x": None, "y": 1} | {
        f"key {i}": i + 1 for i in range(bulk)
    }
    for changes in (
        initial_changes,
        {"a": None, "b": 2, "y": None},
        {None: 3},
        {"a": 4, "b": None},
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        batch_df = local_table(
            spark, rows, f"key string, value int, {store.DELETED_COLUMN} boolean"
        )
        namespace.commit({"t": namespace.upserted("t", batch_df.coalesce(1), ["key"])})
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(namespace.read("t"), expected.items())
        assert len(namespace.tables["t"].folders) <= 2
        base_folders.add(namespace.tables["t"].folders[0])
    assert (len(base_folders) == 1) == bool(bulk)


def test_compaction_preserves_appended_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    namespace = warehouse.namespace("N")
    for number in range(3):
        batch_df = local_table(
            spark, [("a", number), ("b", number)], "part string, number int"
        )
        namespace.commit({"t": namespace.appended("t", batch_df, ["part"])})
    assert len(namespace.tables["t"].folders) == 1
    assert_same_rows(namespace.read("t", "b"), [("b", 0), ("b", 1), ("b", 2)])


def test_supports_arbitrary_strings_as_partition_values(spark, warehouse):
    partition_values = [
        "plain",
        "007",
        "",
        "a/b",
        "..",
        "*",
        "é" * 300,
        "x" * 250,
        "line\n",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    namespace = warehouse.namespace("N")
    namespace.publish(
        "t",
        local_table(
            spark, [(value, "v") for value in partition_values], "a string, b string"
        ),
        ["a", "b"],
    )
    for value in partition_values:
        assert_same_rows(namespace.read("t", value, "v"), [(value, "v")])
    assert namespace.read("t", "absent").isEmpty()


def test_staging_folder_is_under_shared_folder_and_removed_on_exit(spark):
    with staging_folder(spark) as folder:
        assert folder.startswith(shared_folder(spark))
        spark.range(1).write.parquet(folder)
    assert not Path(folder.removeprefix("file:")).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
