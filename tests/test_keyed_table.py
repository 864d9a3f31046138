"""Tests for KeyedTable guarantees: one row per key, idempotent writes and non-destructive setup."""

import re

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.messages import message_version, get_valid_messages
from rosterflow.plans.loading import (
    backfill_column,
    load_imports,
    prepare_and_scan_table,
    open_rejected_import_journal,
)
from rosterflow.plans.merging import apply_patches, merge_if_newer
from rosterflow.schema import USER_COLUMNS, USER_FIELDS
from rosterflow.sinks.keyed import DROPPED, KeyedTable
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.streaming.consumer import apply_tombstones, consume_users_to_table
from tests.support import (
    at,
    create_data_folder,
    create_df,
    message,
    explain_plan,
    collect_sorted_tuples,
    uid,
    user,
)


def write(table, *rows):
    """Upsert (id, email, version) rows, treating the email "gone" as a delete marker."""
    df = table.spark.createDataFrame(rows, "id string, email string, version bigint")
    table.upsert(df, F.array("version"), deleted=F.col("email") == "gone")


def read_emails(table):
    return collect_sorted_tuples(table.read(), "id", "email")


def drop_from_catalog(table):
    """Drop the table's catalog entries to simulate a new session without a metastore."""
    table.spark.sql(f"DROP VIEW {table.name}")
    table.spark.sql(f"DROP TABLE {table.name}_versions")


def test_sql_view_returns_highest_version_regardless_of_write_order(spark, workspace):
    table = workspace.table()
    write(table, ("a", None, 5), ("a", "old", 1), ("b", "gone", 3), ("c", "gone", 1))
    write(table, ("a", "late", 4), ("b", "late", 2), ("c", "back", 2))
    result_df = spark.sql(f"SELECT * FROM {table.name}")
    assert tuple(result_df.columns) == USER_FIELDS
    assert collect_sorted_tuples(result_df, "id", "email") == [
        ("a", None),
        ("c", "back"),
    ]


def test_ensure_creates_namespace_with_replication_factor(spark, tmp_path):
    KeyedTable(
        spark, "elsewhere.people", str(tmp_path / "it's here" / "people")
    ).ensure()
    assert (
        "(replication_factor,1)"
        in dict(spark.sql("DESCRIBE NAMESPACE EXTENDED elsewhere").collect())[
            "Properties"
        ]
    )


def test_ensure_recovers_existing_table_when_catalog_is_empty(spark, workspace):
    table = workspace.table()
    write(table, *((str(i), "old", 1) for i in range(20)))
    table.compact()
    drop_from_catalog(table)
    extended_columns = USER_COLUMNS | {"dob": "string"}
    reopened_table = KeyedTable(
        spark.newSession(), table.name, table.location, extended_columns, buckets=7
    ).ensure()
    write(reopened_table, *((str(i), "new", 2) for i in range(10)))
    assert tuple(reopened_table.read().columns) == USER_FIELDS
    assert read_emails(reopened_table) == sorted(
        (str(i), "new" if i < 10 else "old") for i in range(20)
    )


def test_reader_sees_writes_from_another_session(spark, workspace):
    table = workspace.table()
    assert read_emails(table) == []
    write(
        KeyedTable(spark.newSession(), table.name, table.location).ensure(),
        ("a", "new", 1),
    )
    assert read_emails(table) == [("a", "new")]


def test_ensure_rejects_name_registered_at_different_location(spark, workspace):
    with pytest.raises(ValueError, match="not stored under"):
        KeyedTable(spark, workspace.table().name, workspace.path("other")).ensure()


@pytest.mark.parametrize("keep_history", [False, True])
def test_compacted_table_preserves_current_rows_and_ignores_stale_writes(
    workspace, keep_history
):
    table = workspace.table(keep_history=keep_history)
    for version in (1, 2, 3):
        write(
            table,
            ("a", f"v{version}", version),
            ("b", "gone" if version == 3 else "here", version),
        )
        table.compact()
    assert collect_sorted_tuples(table.versions(), "id", DROPPED) == [
        ("a", 2),
        ("b", 2),
    ]
    assert len(unused_folders := table.unused_folders()) == 3
    assert not any(
        f"{folder}/" in file
        for folder in unused_folders
        for file in table.versions().inputFiles()
    )
    write(table, ("a", "stale", 2), ("b", "stale", 2))
    assert read_emails(table) == [("a", "v3")]


def test_compaction_adds_buckets_and_other_writers_use_new_layout(spark, workspace):
    table = workspace.table(buckets=2)
    other_writer = KeyedTable(spark, f"{table.name}_elsewhere", table.location).ensure()
    write(table, *((str(i), "old", 1) for i in range(500)))
    table.compact(bucket_bytes=1_000)
    write(other_writer, ("7", "new", 2))
    assert read_emails(table) == sorted(
        (str(i), "new" if i == 7 else "old") for i in range(500)
    )
    filtered_df = table.read().where("id = '7'")
    assert collect_sorted_tuples(filtered_df, "email") == [("new",)]
    assert (
        int(
            re.search(
                r"SelectedBucketsCount: 1 out of (\d+)", explain_plan(filtered_df)
            )[1]
        )
        > 2
    )


def test_shared_alias_points_to_table_of_most_recent_job(spark, tmp_path):
    input_dir = create_data_folder(
        tmp_path,
        stored_users=[user(1), user(2)],
        topic_messages=[message(0, {"id": uid(3)})],
    )
    steps = [
        (consume_users_to_table, [3]),
        (prepare_and_scan_table, [1, 2]),
        (apply_tombstones, [1, 2]),
    ]
    for job, expected_ids in [*steps, steps[0]]:
        job(spark, input_dir)
        assert collect_sorted_tuples(
            spark.sql("SELECT * FROM spark_streams.created_users"), "id"
        ) == [(uid(n),) for n in expected_ids]


def test_alias_cannot_replace_existing_table(workspace):
    with pytest.raises(ValueError, match="in its own right"):
        workspace.table("first").show_as(workspace.table("second").name)


def test_interrupted_compaction_leaves_table_readable(workspace, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    table = workspace.table(keep_history=True)
    write(table, ("a", "old", 1), ("a", "new", 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("rosterflow.storage.SharedPath.create_text", interrupt)
        table.compact()
    assert (read_emails(table.ensure()), table.versions().count()) == (
        [("a", "new")],
        2,
    )
    table.compact()
    assert (read_emails(table), table.versions().count()) == ([("a", "new")], 1)


def test_writer_detects_compaction_by_another_application(spark, workspace):
    table = workspace.table()
    write(table, ("a", "before", 1))
    other_writer = KeyedTable(spark, f"{table.name}_elsewhere", table.location).ensure()
    other_writer.compact()
    write(table, ("b", "after", 1))
    assert (
        read_emails(table)
        == read_emails(other_writer)
        == [("a", "before"), ("b", "after")]
    )


def test_concurrent_write_aborts_compaction_and_is_preserved(
    spark, workspace, monkeypatch
):
    table = workspace.table()
    other_writer = KeyedTable(spark, f"{table.name}_elsewhere", table.location).ensure()

    def read_versions_with_concurrent_write():
        versions_df = KeyedTable.versions(table)
        write(other_writer, ("a", "meanwhile", 1))
        return versions_df

    monkeypatch.setattr(table, "versions", read_versions_with_concurrent_write)
    with pytest.raises(RuntimeError, match="during its compaction"):
        table.compact()
    assert read_emails(table) == [("a", "meanwhile")]


def test_backfill_is_idempotent_and_does_not_override_later_messages(spark, workspace):
    table = workspace.restored_table(
        create_df(spark, "stored_users", [user(1, email="kept"), user(2)])
    )
    payloads = [
        {"id": uid(1), "dob": "1990"},
        {"id": uid(1)},
        {"id": uid(3), "dob": "x"},
    ]
    messages = [message(offset, payload) for offset, payload in enumerate(payloads, 1)]
    for _ in range(2):
        backfill_column(table, create_df(spark, "topic_messages", messages), "dob")
        assert collect_sorted_tuples(table.read(), "id", "email", "dob") == [
            (uid(1), "kept", "1990"),
            (uid(2), None, None),
        ]
        assert table.versions().count() == 3
    update_df = create_df(
        spark,
        "topic_messages",
        [message(4, {"id": uid(1), "email": "new"}, time=at(days=-30_000))],
    )
    table.upsert(get_valid_messages(update_df), message_version())
    assert read_emails(table) == [(uid(1), "new"), (uid(2), None)]


def test_loading_and_patching_are_idempotent(spark, awkward_data, workspace):
    table = workspace.restored_table(read_table(spark, awkward_data, "stored_users"))
    imports_df = read_table(spark, awkward_data, "user_imports")
    reject_journal = open_rejected_import_journal(spark, workspace.path("refused"))
    messages_df = open_user_topic(spark, awkward_data).read()
    for step in (
        lambda: apply_patches(table, messages_df),
        lambda: load_imports(imports_df, table, reject_journal),
    ):
        step()
        first_run_state = collect_sorted_tuples(table.read()), collect_sorted_tuples(
            reject_journal.read()
        )
        step()
        assert (
            collect_sorted_tuples(table.read()),
            collect_sorted_tuples(reject_journal.read()),
        ) == first_run_state
    assert set(collect_sorted_tuples(reject_journal.read(), "reason")) == {
        ("missing_key",),
        ("invalid_key",),
    }


def test_merge_if_newer_is_idempotent(spark, awkward_data):
    messages_df = open_user_topic(spark, awkward_data).read()
    merged_df = merge_if_newer(
        read_table(spark, awkward_data, "stored_users"), messages_df
    )
    assert set(collect_sorted_tuples(merged_df, "action")) == {
        ("inserted",),
        ("updated",),
        ("skipped",),
        ("untouched",),
    }
    assert set(
        collect_sorted_tuples(merge_if_newer(merged_df, messages_df), "action")
    ) == {("skipped",), ("untouched",)}
