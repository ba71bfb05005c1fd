"""Tests for atomic commits, table versioning and time travel."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    list_data_files,
    failing,
    collect_sorted_rows,
)
from tillhouse.operators.changes import replay_changes
from tillhouse.operators.mutations import Assign, merge, take
from tillhouse.operators.schemas import SchemaMismatchError
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.history import ChangeHistory, VersionExpired
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table
from tillhouse.sources.versions import VersionedTable

NOON = dt.datetime(2026, 6, 1, 12)


def reopen_store(store):
    return TableStore(store.spark, store.root)


def test_failed_commit_leaves_tables_and_notes_unchanged(spark, store):
    with store.commit(step=1) as commit:
        assert commit.append("a", spark.range(2)) == 2
    with pytest.raises(Exception, match="stopped for the test"), store.commit(
        step=2
    ) as commit:
        commit.overwrite("a", spark.range(5))
        commit.append("b", failing(spark.range(5)))

    for reader in (store, reopen_store(store)):
        assert (
            collect_sorted_rows(reader.read("a")),
            reader.has("b"),
            reader.notes(),
        ) == ([(0,), (1,)], False, {"step": 1})


def test_overwriting_table_from_itself_preserves_old_versions(spark, store):
    store.seed({"a": spark.range(2)})
    with store.commit() as commit:
        commit.overwrite("a", store.read("a").selectExpr("id + 10 AS id"))
        assert collect_sorted_rows(commit.read("a")) == [(10,), (11,)]
        assert collect_sorted_rows(store.read("a")) == [(0,), (1,)]
    store.seed({"a": spark.range(9)})
    assert collect_sorted_rows(store.read("a")) == [(10,), (11,)]
    assert collect_sorted_rows(store.read("a", version=0)) == [(0,), (1,)]


def test_concurrent_writer_is_rejected(spark, store):
    concurrent_writer = reopen_store(store)
    store.seed({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        concurrent_writer.seed({"a": spark.range(7)})
    assert reopen_store(store).read("a").count() == 1


def test_read_prunes_partitions(spark, store):
    with store.commit() as commit:
        commit.append(
            "a",
            spark.range(6).selectExpr("id", "id % 3 - 1 AS part"),
            partition_by=["part"],
        )
    pruned_df = store.read("a", only=lambda partition: partition["part"] == -1)
    assert collect_sorted_rows(pruned_df) == [(0, -1), (3, -1)]
    assert all("part=-1" in path for path in pruned_df.inputFiles())


def test_schema_evolution_is_opt_in_and_preserves_existing_files(store, table):
    store.seed({"a": table("id int, city string", (1, "Ulm"))})
    old_files = list_data_files(store.root)
    new_schema_df = table("degree string, id int", ("BSc", 2))
    for write_method in ("append", "overwrite"):
        with pytest.raises(SchemaMismatchError), store.commit() as commit:
            getattr(commit, write_method)("a", new_schema_df)
    assert list_data_files(store.root) == old_files

    with store.commit() as commit:
        commit.append("a", new_schema_df, evolve=True)
    assert collect_sorted_rows(store.read("a")) == [(1, "Ulm", None), (2, None, "BSc")]
    assert list_data_files(store.root) > old_files

    with store.commit() as commit:
        commit.overwrite("a", new_schema_df, replace_schema=True)
    assert_same_rows(store.read("a"), new_schema_df)


def test_store_supports_special_characters_in_path(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a b[1]" / "day=3"))
    store.seed({"a": spark.range(1).selectExpr("'x' AS write")})
    assert collect_sorted_rows(reopen_store(store).read("a")) == [("x",)]


def test_lookups_on_open_are_logarithmic_in_commit_count(store, monkeypatch):
    original_exists = FileSystem.exists
    checked_paths = []
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    for commit_count in range(70):
        checked_paths.clear()
        assert reopen_store(store).version == commit_count - 1
        assert len(checked_paths) <= 2 * commit_count.bit_length() + 1
        with store.commit():
            pass


def test_notes_by_version_excludes_commits_after_store_snapshot(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a b[1]" / "day=3"))
    assert collect_sorted_rows(store.notes_by_version("step int")) == []
    for notes in ({"other": [1]}, {"step": 5}, {}):
        with store.commit(**notes):
            pass
    with reopen_store(store).commit(step=6):
        pass
    assert collect_sorted_rows(store.notes_by_version("step int")) == [
        (0, None),
        (1, 5),
        (2, 5),
    ]


def test_each_operation_creates_one_readable_version(store, table):
    staff = VersionedTable(store, ["id"])
    staff.overwrite(table("id int, pay int", (1, 10), (2, None)), NOON)
    staff.update(col("id") > 0, {"pay": col("pay") + 1}, NOON)
    staff.delete(col("pay") > 0, NOON)
    with pytest.raises(Exception, match="stopped for the test"):
        staff.upsert(failing(table("id int, pay int", (9, 9))), NOON)
    staff.upsert(table("id int, pay int", (2, 5), (3, 6)), NOON)
    staff.restore(0, NOON)
    staff.delete(lit(False), NOON)

    initial = [(1, 10), (2, None)]
    for version, expected in enumerate(
        [initial, [(1, 11), (2, None)], [(2, None)], [(2, 5), (3, 6)], initial, initial]
    ):
        assert collect_sorted_rows(staff.read(version)) == expected
        assert (
            collect_sorted_rows(
                replay_changes(
                    staff.changes().where(col("commit_version") <= version), ["id"]
                )
            )
            == expected
        )
    operations = ["WRITE", "UPDATE", "DELETE", "MERGE", "RESTORE", "DELETE"]
    assert collect_sorted_rows(staff.versions()) == [
        (version, name, NOON) for version, name in enumerate(operations)
    ]
    with pytest.raises(ValueError, match="key"):
        staff.update(lit(True), {"id": lit(1)}, NOON)


def test_versioned_table_supports_schema_evolution_merge_and_time_travel(store, table):
    staff = VersionedTable(store, ["id"])
    hour = dt.timedelta(hours=1)
    staff.overwrite(table("id int, pay int", (1, 10)), NOON)
    with pytest.raises(SchemaMismatchError):
        staff.upsert(table("id int, degree string", (2, "BSc")), NOON + hour)
    staff.upsert(table("id int, degree string", (2, "BSc")), NOON + hour, evolve=True)
    degrees_df = table("id int, degree string", (1, "MSc"))
    clauses = [Assign(take("degree"))]
    staff.apply(
        "MERGE",
        lambda df: merge(df, degrees_df, ["id"], matched=clauses),
        NOON + 2 * hour,
    )

    assert collect_sorted_rows(staff.read()) == [(1, 10, "MSc"), (2, None, "BSc")]
    assert [
        collect_sorted_rows(staff.read_at(NOON + offset))
        for offset in (-hour, hour / 2)
    ] == [[], [(1, 10)]]
    assert collect_sorted_rows(
        staff.changes(since=1).select("commit_version", "id").distinct()
    ) == [(1, 2), (2, 1)]


@pytest.fixture
def history(spark, store, awkward_data):
    history = ChangeHistory(store, ["order_id"])
    history.record(read_table(spark, awkward_data, "order_changes"))
    return history


def test_record_is_idempotent_and_incremental_read_prunes_old_versions(
    spark, history, awkward_data
):
    changes_df = read_table(spark, awkward_data, "order_changes")
    history.record(changes_df)
    assert_same_rows(history.feed(), changes_df)
    assert all("commit_version=30" in path for path in history.since(26).inputFiles())


def test_as_of_time_resolves_to_latest_preceding_version(history):
    assert_same_rows(
        history.as_of_time(dt.datetime(2026, 6, 8, 23)), history.as_of_version(10)
    )
    assert history.as_of_time(dt.datetime(2020, 1, 1)).isEmpty()


def test_restore_creates_new_version_and_preserves_history(history):
    latest_snapshot = history.as_of_version(30).toArrow()
    assert history.restore(9, NOON) == 31
    assert_same_rows(history.as_of_version(31), history.as_of_version(9))
    assert_same_rows(history.as_of_version(30), latest_snapshot)
    assert collect_sorted_rows(
        history.since(31).select("commit_operation").distinct()
    ) == [("RESTORE",)]


def test_record_raises_on_version_conflict_with_restore(spark, history, awkward_data):
    changes_df = read_table(spark, awkward_data, "order_changes")
    history.restore(9, NOON)
    history.record(changes_df)
    assert history.latest_version == 31
    with pytest.raises(ValueError, match="version 31"):
        history.record(
            changes_df.withColumn("commit_version", col("commit_version") + 1)
        )


def test_expiry_preserves_retained_snapshots_and_rejects_expired_versions(history):
    retained_snapshots = {
        version: history.as_of_version(version).toArrow() for version in (24, 25, 30)
    }
    history.expire(dt.datetime(2026, 6, 29))
    for version, snapshot in retained_snapshots.items():
        assert_same_rows(history.as_of_version(version), snapshot)
    with pytest.raises(VersionExpired):
        history.as_of_version(23)
    with pytest.raises(VersionExpired):
        history.as_of_time(NOON)
    with pytest.raises(VersionExpired):
        history.since(24)


def test_superseded_folders_are_exactly_those_unreferenced_by_retained_versions(
    spark, store
):
    df = spark.range(4).selectExpr("id", "int(id % 2) AS part")
    store.seed({"whole": df})
    with store.commit() as commit:
        commit.append("split", df, partition_by=["part"])
    with store.commit() as commit:
        commit.overwrite("whole", df)
        commit.drop_partitions("split", lambda partition: partition["part"] == 0)
        assert store.superseded_folders() == []

    superseded_files = {
        file
        for folder in store.superseded_folders()
        for file in list_data_files(folder)
    }
    current_files = {
        file.removeprefix("file://")
        for table in ("whole", "split")
        for file in store.read(table).inputFiles()
    }
    assert (
        set(map(str, list_data_files(store.root) - superseded_files)) == current_files
    )
    assert len(store.superseded_folders()) == 2
    assert store.superseded_folders(keep_versions=2) == []
