"""Tests for topics, dumps and shared storage. Kafka and Cassandra are tested only up to the connector call."""

import json
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from rosterflow.schema import MESSAGE_COLUMNS, USER_FIELDS
from rosterflow.sinks import dumps
from rosterflow.sinks.cassandra import (
    WRITE_TIME,
    CassandraTable,
    build_setup_statements,
)
from rosterflow.sources.recorded import stream_user_messages
from rosterflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
    to_kafka_columns,
)
from rosterflow.storage import get_shared_root
from rosterflow.streaming.runtime import StreamRunner
from rosterflow.streaming.takeover import resume_from_commits
from tests.support import (
    at,
    append_parquet_file,
    create_df,
    message,
    records,
    collect_sorted_tuples,
    user,
)


def create_payloads_df(spark, *payloads):
    return spark.createDataFrame(
        [(payload.encode(),) for payload in payloads], "msg_value binary"
    ).coalesce(1)


def test_folder_topic_preserves_order_and_ignores_duplicate_delivery(spark, workspace):
    topic = workspace.topic()
    topic.publish(create_payloads_df(spark, "c", "b"), delivery="first")
    topic.publish(create_payloads_df(spark, "c", "b"), delivery="first")
    topic.publish(create_payloads_df(spark, "a"))
    assert [
        value
        for _, value in collect_sorted_tuples(topic.read(), "msg_offset", "msg_value")
    ] == [b"c", b"b", b"a"]


def test_folder_topic_limits_files_per_batch(spark, workspace, tmp_path):
    for offset in range(3):
        append_parquet_file(
            tmp_path,
            "topic_messages",
            [message(offset, "x"), message(offset, "x", topic="other")],
        )
    batch_sizes = []
    stream = FolderTopic(spark, str(tmp_path), files_per_batch=2).stream()
    StreamRunner(workspace.path("checkpoint")).run(
        stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == [2, 1]


def test_kafka_options(spark):
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        messages_per_batch=5,
        options={"kafka.client.id": "test"},
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.client.id": "test",
    }
    read_options = {
        "subscribe": "users_created",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.read_options() == common_options | read_options | {
        "minPartitions": "4",
        "includeHeaders": "true",
    }
    write_options = {
        "topic": "users_created",
        "kafka.acks": "all",
        "kafka.max.block.ms": "10000",
    }
    assert topic.write_options() == common_options | write_options
    resumed_topic = KafkaTopic(
        spark, "broker.example:9092", start_offsets={0: 7, 1: -2}
    )
    assert json.loads(resumed_topic.read_options()["startingOffsets"]) == {
        "users_created": {"0": 7, "1": -2}
    }


def test_resume_from_commits_subscribes_at_committed_offsets(
    spark, awkward_data, empty_data, monkeypatch
):
    requested_offsets = []

    def fake_stream(topic):
        requested_offsets.append(json.loads(topic.read_options()["startingOffsets"]))
        return stream_user_messages(spark, empty_data)

    monkeypatch.setattr(KafkaTopic, "stream", fake_stream)
    resume_from_commits(
        spark,
        awkward_data,
        source=KafkaTopic(spark, "broker.example:9092"),
        partitions=3,
    )
    assert requested_offsets == [{"users_created": {"0": 300, "1": 2**31, "2": -2}}]


def test_from_kafka_columns_maps_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, "
    schema += "timestamp timestamp, timestampType int, headers array<struct<key: string, value: binary>>"
    messages_df = from_kafka_columns(
        spark.createDataFrame(
            [(b"k", b"v", "users_created", 3, 9, at(9), 0, None)], schema
        )
    )
    assert messages_df.dtypes == list(MESSAGE_COLUMNS.items())
    assert records(messages_df) == [message(9, "v", partition=3, key="k")]


def test_forwarded_message_preserves_key_and_timestamp(spark, workspace):
    original_df = create_df(spark, "topic_messages", [message(9, "v", key="k")])
    broker_metadata = {
        "topic": "retry",
        "partition": 0,
        "offset": 0,
        "timestamp": at(days=9),
        "timestampType": 0,
    }
    kafka_df = to_kafka_columns(original_df).withColumns(
        {name: F.lit(value) for name, value in broker_metadata.items()}
    )
    folder_topic = workspace.topic("retry")
    folder_topic.publish(original_df)
    for forwarded_df in (from_kafka_columns(kafka_df), folder_topic.read()):
        assert collect_sorted_tuples(
            forwarded_df, "msg_key", "msg_value", "msg_timestamp"
        ) == [(b"k", b"v", at(9))]


def test_cassandra_setup_is_create_only_and_uses_uuid_primary_key(spark):
    columns_ddl = ", ".join(f'"{field}" text' for field in USER_FIELDS[1:])
    assert build_setup_statements(replication_factor=3) == [
        'CREATE KEYSPACE IF NOT EXISTS "spark_streams" '
        "WITH replication = {'class': 'SimpleStrategy', 'replication_factor': 3}",
        f'CREATE TABLE IF NOT EXISTS "spark_streams"."created_users" ("id" uuid PRIMARY KEY, {columns_ddl})',
    ]
    table = CassandraTable(spark, "store.example")
    assert (
        table.catalog_settings()[
            "spark.sql.catalog.cassandra.spark.cassandra.connection.host"
        ]
        == "store.example"
    )


def test_cassandra_rows_are_deduplicated_and_aligned_to_schema_with_write_time(spark):
    input_df = spark.createDataFrame(
        [("a", "new", 2), ("a", "old", 1)], "id string, email string, version bigint"
    )
    output_df = CassandraTable(spark, "store.example").rows_to_write(
        input_df, F.array("version")
    )
    assert tuple(output_df.columns) == (*USER_FIELDS, WRITE_TIME)
    assert collect_sorted_tuples(output_df, "id", "email", "phone", WRITE_TIME) == [
        ("a", "new", None, 2)
    ]


def test_verify_round_trip_detects_missing_or_changed_rows(spark):
    users_df = create_df(spark, "stored_users", [user(1, email="x"), user(2)])
    with pytest.raises(dumps.DumpMismatchError, match="counts differ by 1"):
        dumps.verify_round_trip(users_df, users_df.where("email IS NULL"))
    with pytest.raises(dumps.DumpMismatchError, match="values differ"):
        dumps.verify_round_trip(
            users_df, create_df(spark, "stored_users", [user(1, username="x"), user(2)])
        )


@pytest.mark.parametrize("file_format", dumps.DUMP_FORMATS)
def test_restore_fails_on_malformed_record(spark, tmp_path, file_format):
    users_df = create_df(spark, "stored_users", [user(1)]).coalesce(1)
    dumps.dump(users_df, str(tmp_path / "dump"), file_format)
    [part_file] = (tmp_path / "dump").glob("part-*")
    corrupt_file = tmp_path / f"damaged.{file_format}"
    corrupt_file.write_text(part_file.read_text() + "made up for the test\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        dumps.restore(spark, str(corrupt_file), file_format, users_df.schema).collect()


def test_workspace_is_under_shared_checkpoint_dir(spark, workspace):
    assert workspace.root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
