"""Tests that micro-batch cost scales with batch size, not with the size of the tables the stream maintains."""

import re

import pytest

from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming import (
    activity,
    cutoff,
    derived,
    monitors,
    patching,
    producer,
    resends,
)
from rosterflow.streaming.dedup import get_dedup_settings
from rosterflow.streaming.memory import union_decisions_and_rows, chosen_rows
from rosterflow.streaming.runtime import StreamRunner
from tests.support import (
    create_data_folder,
    append_parquet_file,
    message,
    explain_plan,
    collect_sorted_tuples,
    uid,
    user,
)

BATCH_KEYS = 5_000


def get_input_rows_by_stage(spark) -> dict[int, int]:
    """Return input row counts by stage ID for up to 200 stages retained in Spark's status store."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    context.listenerBus().waitUntilEmpty()
    empty_list = jvm.java.util.ArrayList()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(empty_list, False, False, no_quantiles, empty_list)
        .take(200)
    )
    return {
        stages.apply(i).stageId(): stages.apply(i).inputRecords()
        for i in range(stages.size())
    }


@pytest.mark.parametrize(
    "job",
    [
        activity.stream_new_users,
        derived.stream_email_lookup,
        derived.stream_users_per_country,
        patching.stream_partial_updates,
    ],
)
def test_second_batch_reads_only_new_messages(spark, workspace, tmp_path, job):
    def make_messages(user_numbers: range, first_offset: int) -> list[dict]:
        return [
            message(
                first_offset + n,
                {"id": uid(n), "email": f"{first_offset + n}@mail.example"},
            )
            for n in user_numbers
        ]

    all_users = range(10 * BATCH_KEYS)
    data_dir = create_data_folder(
        tmp_path,
        stored_users=map(user, all_users),
        topic_messages=make_messages(all_users, 0),
    )
    job(spark, data_dir, workspace.root)
    append_parquet_file(
        tmp_path / "topic_messages.parquet",
        "topic_messages",
        make_messages(all_users[::10], len(all_users)),
    )
    last_stage = max(get_input_rows_by_stage(spark))
    job(spark, data_dir, workspace.root)
    assert (
        BATCH_KEYS
        <= sum(
            rows
            for stage, rows in get_input_rows_by_stage(spark).items()
            if stage > last_stage
        )
        < 3 * BATCH_KEYS
    )


def test_large_batch_is_forwarded_by_more_tasks_than_state_partitions(
    spark, workspace, tmp_path
):
    session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "32k")
    for partition in range(2):
        messages = (
            message(n, {"id": uid(n)}, partition=partition) for n in range(BATCH_KEYS)
        )
        append_parquet_file(tmp_path, "topic_messages", messages)
    source = FolderTopic(session, str(tmp_path))
    sink = workspace.topic("clean")
    forwarded_df = resends.stream_drop_resends(
        session, str(tmp_path), workspace.root, source, sink
    )
    assert collect_sorted_tuples(forwarded_df, "id") == [
        (uid(n),) for n in range(BATCH_KEYS)
    ]
    rows_per_task = [
        count
        for _, count in collect_sorted_tuples(
            sink.read().groupBy("msg_partition").count()
        )
    ]
    assert sum(rows_per_task) == BATCH_KEYS and max(rows_per_task) < BATCH_KEYS / 10


def test_chosen_rows_uses_single_shuffle_with_map_side_deduplication(spark):
    rows_df = spark.createDataFrame(
        [*[(1, "a"), (2, "b"), (None, "c")] * 50, (3, "d")], "key int, payload string"
    )
    decisions_df = spark.createDataFrame(
        [(1, "x"), (3, None), (4, "y"), (None, "z")], "key int, note string"
    )
    with chosen_rows(
        union_decisions_and_rows(decisions_df, rows_df), ["key"]
    ) as selected_df:
        plan = explain_plan(selected_df, "simple")
        assert (selected_df.columns, collect_sorted_tuples(selected_df)) == (
            ["key", "payload", "note"],
            [(1, "a", "x"), (3, "d", None)],
        )
    assert re.findall("Exchange|WindowGroupLimit", plan) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]


def test_email_lookup_prunes_to_one_bucket(spark, awkward_data):
    lookup_df = derived.stream_email_lookup(spark, awkward_data).where(
        "email_key = 'u1@mail.example'"
    )
    assert "SelectedBucketsCount: 1 out of" in explain_plan(lookup_df)


@pytest.mark.parametrize(
    ("job", "uses_bitmaps"),
    [
        (cutoff.stream_late_cutoff, True),
        (derived.stream_email_lookup, False),
        (monitors.stream_topic_throughput, True),
        (producer.bounded_ingest_runs, False),
        (resends.stream_drop_resends, False),
    ],
)
def test_payloads_stay_in_jvm_and_only_bitmap_jobs_need_dedup_settings(
    spark, empty_data, monkeypatch, job, uses_bitmaps
):
    streams = []
    monkeypatch.setattr(
        StreamRunner, "run", lambda _, stream, *__: streams.append(stream)
    )
    job(spark, empty_data)
    python_operators = re.findall(
        "(?:MapInArrow|InPandas).*",
        streams[0]._jdf.queryExecution().analyzed().toString(),
    )
    assert not re.search("msg_value|body|address", "".join(python_operators))
    assert bool(get_dedup_settings(streams[0])) == uses_bitmaps
