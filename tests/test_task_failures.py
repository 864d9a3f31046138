"""Verify that results stay correct when tasks fail partway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rosterflow.functions.ids import random_id
from rosterflow.operators.messages import decode_payloads
from rosterflow.plans import history, identity, responses
from rosterflow.schema import FIELD_PATHS, MESSAGE_FIELDS
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.streaming import consumer, monitors
from rosterflow.streaming.producer import Producer
from tests.support import assert_same, run_sql, collect_sorted_tuples


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing each task's first attempt after it emits partial output."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, 10)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made up for the test: the executor is gone")
            yield batch.slice(10)

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def topic(spark, awkward_data):
    return open_user_topic(spark, awkward_data)


def test_producer_publishes_each_profile_once_with_unique_random_id(
    spark, awkward_data, workspace
):
    producer = Producer(workspace.topic(), workspace.rejected_responses(), random_id)
    producer.publish(
        fail_first_task_attempt(read_table(spark, awkward_data, "api_responses"))
    )
    published = decode_payloads(producer.topic.read(), MESSAGE_FIELDS).toArrow()
    assert collect_sorted_tuples(published, *FIELD_PATHS) == collect_sorted_tuples(
        run_sql(responses.FLAT_RECORDS_SQL, awkward_data), *FIELD_PATHS
    )
    assert (
        len(set(collect_sorted_tuples(published, "id")))
        == len(set(collect_sorted_tuples(published, "msg_partition", "msg_offset")))
        == published.num_rows
    )


def test_failed_publish_attempt_leaves_no_partial_output(topic, workspace):
    target_topic = workspace.topic()
    target_topic.publish(fail_first_task_attempt(topic.read()))
    assert collect_sorted_tuples(
        target_topic.read(), "msg_key", "msg_value"
    ) == collect_sorted_tuples(topic.read(), "msg_key", "msg_value")


def test_consumer_stores_every_user(awkward_data, topic, workspace):
    job = consumer.Consumer(workspace.table(), workspace.dead_letters())
    job.run(fail_first_task_attempt(topic.stream()), workspace.runner())
    assert_same(job.table.read(), run_sql(consumer.LATEST_USERS_SQL, awkward_data))


def test_stateful_aggregation_does_not_double_count_messages(
    awkward_data, topic, workspace
):
    throughput_df = fail_first_task_attempt(
        monitors.topic_throughput(fail_first_task_attempt(topic.stream()))
    )
    table = workspace.table("windows", dict(throughput_df.dtypes), ["window_start"])
    workspace.runner().maintain(throughput_df, table)
    assert_same(table.read(), run_sql(monitors.TOPIC_THROUGHPUT_SQL, awkward_data))


def test_multi_step_jobs_depend_only_on_input_and_checkpoint_dir(
    spark, awkward_data, topic
):
    users_df = fail_first_task_attempt(read_table(spark, awkward_data, "stored_users"))
    for result_df, expected_sql in [
        (
            history.build_version_history(fail_first_task_attempt(topic.read())),
            history.VERSION_HISTORY_SQL,
        ),
        (
            identity.cluster_users(users_df, identity.get_contact_match_keys()),
            identity.IDENTITY_CLUSTERS_SQL,
        ),
    ]:
        assert_same(result_df, run_sql(expected_sql, awkward_data))
        intermediate_files = [
            file for file in result_df.inputFiles() if awkward_data not in file
        ]
        assert intermediate_files and all(
            spark.conf.get("spark.checkpoint.dir") in file
            for file in intermediate_files
        )
