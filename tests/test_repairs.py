"""Tests for jobs that repair or rewrite data, verified through the downstream jobs that read their output."""

import json

import pytest

from rosterflow import crosscheck
from rosterflow.operators.messages import get_latest_messages
from rosterflow.plans.delivery_audits import find_undelivered_responses
from rosterflow.plans.lifecycle import roll_back_user_topic
from rosterflow.plans.merging import merge_partial_updates
from rosterflow.plans.privacy import erase_deleted_users
from rosterflow.plans.refetching import resend_lost_profiles, retry_failed_requests
from rosterflow.plans.republishing import (
    compact_user_topic,
    redrive_dead_letters,
    rekey_user_topic,
)
from rosterflow.sources.http import Fetcher
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.streaming.consumer import (
    SURVIVING_USERS_SQL,
    Consumer,
    apply_tombstones,
)
from rosterflow.streaming.patching import stream_partial_updates
from tests import awkward
from tests.support import (
    assert_same,
    at,
    create_data_folder,
    message,
    profile,
    records,
    request,
    response,
    run_sql,
    collect_sorted_tuples,
    uid,
    user,
)


def test_consuming_rollback_restores_table_to_point_in_time(
    spark, awkward_data, workspace, tmp_path
):
    as_of = at(3_600)
    rollback_topic = workspace.topic("rollback")
    actions_df = roll_back_user_topic(spark, awkward_data, as_of, rollback_topic)
    table = workspace.restored_table(read_table(spark, awkward_data, "stored_users"))
    consumer = Consumer(table, workspace.dead_letters(), apply_deletions=True)
    consumer.write(open_user_topic(spark, awkward_data).read())
    consumer.write(rollback_topic.read())

    tables = awkward.tables()
    tables["topic_messages"] = [
        row for row in tables["topic_messages"] if row["msg_timestamp"] <= as_of
    ]
    assert_same(
        table.read(),
        run_sql(SURVIVING_USERS_SQL, create_data_folder(tmp_path, **tables)),
    )
    assert {("revert",), ("recreate",)} <= set(
        collect_sorted_tuples(actions_df, "action")
    )


def test_compacted_topic_builds_same_table_as_full_topic(
    spark, awkward_data, workspace
):
    compacted_topic = workspace.topic("compacted")
    compact_user_topic(spark, awkward_data, compacted_topic)
    assert_same(
        apply_tombstones(spark, awkward_data, source=compacted_topic),
        run_sql(SURVIVING_USERS_SQL, awkward_data),
    )


def test_rekey_keeps_each_users_full_history_ordered_in_one_partition(spark, data_dir):
    rekeyed = rekey_user_topic(spark, data_dir).toArrow()
    history_sql = f"""WITH {crosscheck.MESSAGES_CTE}, {crosscheck.WRITES_CTE}
        SELECT id, row_number() OVER (PARTITION BY id ORDER BY {crosscheck.OLDEST_FIRST}),
            msg_timestamp, sha256(msg_value)
        FROM writes"""
    assert collect_sorted_tuples(
        rekeyed, "id", "seq_no", "msg_timestamp", "payload_sha256"
    ) == collect_sorted_tuples(run_sql(history_sql, data_dir))
    user_partitions = set(collect_sorted_tuples(rekeyed, "id", "new_partition"))
    assert len(user_partitions) == len(dict(user_partitions)) and 8 < len(
        set(dict(user_partitions).values()) & set(range(16))
    )
    assert (
        len(set(collect_sorted_tuples(rekeyed, "new_partition", "new_offset")))
        == rekeyed.num_rows
    )


def test_redriven_dead_letter_does_not_overwrite_later_update(
    spark, workspace, tmp_path
):
    payloads = [[{"id": uid(1), "email": "old"}], {"id": uid(1), "email": "new"}]
    payloads += [{"id": uid(2), "email": "old"}, [{"id": uid(2), "email": "new"}]]
    input_dir = create_data_folder(
        tmp_path,
        topic_messages=[
            message(offset, payload) for offset, payload in enumerate(payloads)
        ],
    )
    retry_topic = workspace.topic("retry")
    redrive_dead_letters(spark, input_dir, retry_topic)
    users_df = get_latest_messages(
        open_user_topic(spark, input_dir).read().union(retry_topic.read())
    )
    assert collect_sorted_tuples(users_df, "id", "email") == [
        (uid(1), "new"),
        (uid(2), "new"),
    ]


def test_resending_lost_profiles_leaves_no_undelivered_responses(
    spark, recorded_data, workspace
):
    retry_topic = workspace.topic("retry")
    assert not resend_lost_profiles(spark, recorded_data, retry_topic).isEmpty()
    api_dfs = (
        read_table(spark, recorded_data, table)
        for table in ("api_requests", "api_responses")
    )
    assert find_undelivered_responses(
        *api_dfs, open_user_topic(spark, recorded_data).read().union(retry_topic.read())
    ).isEmpty()


def test_erasure_removes_deleted_users_and_preserves_others(
    spark, recorded_data, workspace
):
    deleted_ids = {
        user_id
        for (user_id,) in collect_sorted_tuples(
            erase_deleted_users(spark, recorded_data, workspace.root), "id"
        )
    }
    payloads = [
        row["msg_value"] or b""
        for row in records(read_table(spark, workspace.root, "topic_messages"))
    ]
    tables = ("stored_users", "user_imports", "pair_reviews")
    rows = [records(read_table(spark, workspace.root, table)) for table in tables]
    output_text = f"{payloads} {rows}".lower()
    assert deleted_ids and not any(user_id in output_text for user_id in deleted_ids)
    assert_same(
        apply_tombstones(spark, workspace.root),
        run_sql(SURVIVING_USERS_SQL, recorded_data),
    )


def test_erasure_matches_profiles_in_any_result_and_ids_on_either_side_of_pair(
    spark, workspace, tmp_path
):
    deleted_profile = profile(location=None)
    other_profile = profile(location=None, email="other@mail.example")
    payload = {
        "id": uid(1),
        "username": "zoe7",
        "email": deleted_profile["email"],
        "registered_date": deleted_profile["registered"]["date"],
    }
    pairs = [(1, 2), (2, 1), (2, 3)]
    input_dir = create_data_folder(
        tmp_path,
        topic_messages=[
            message(0, payload),
            message(1, {"id": uid(1)}),
            message(2, None, key=uid(1)),
        ],
        api_responses=[
            response(1, deleted_profile),
            response(2, other_profile, deleted_profile, status=500),
            response(3, other_profile, {}),
        ],
        typed_responses=[
            {"archive_id": 1, "results": [None, deleted_profile]},
            {"archive_id": 2, "results": [None, other_profile]},
        ],
        pair_reviews=[
            {"review_id": n, "id_a": uid(a), "id_b": uid(b)}
            for n, (a, b) in enumerate(pairs)
        ],
    )
    assert collect_sorted_tuples(
        erase_deleted_users(spark, input_dir, workspace.root)
    ) == [(uid(1), at(2), 2, 0, 0, 2, 2, 1)]
    tables = ("api_responses", "typed_responses", "pair_reviews")
    remaining = [
        collect_sorted_tuples(read_table(spark, workspace.root, table))
        for table in tables
    ]
    assert [[row[0] for row in rows] for rows in remaining] == [[3], [2], [2]]


def test_rollback_overrides_future_dated_write(spark, workspace, tmp_path):
    future_time = at(days=90_000)
    messages = [
        message(0, {"id": uid(1), "email": "good"}),
        message(1, {"id": uid(1), "email": "bad"}, time=future_time),
    ]
    input_dir = create_data_folder(tmp_path, topic_messages=messages)
    rollback_topic = workspace.topic("rollback")
    roll_back_user_topic(spark, input_dir, at(10), rollback_topic)
    assert collect_sorted_tuples(
        get_latest_messages(
            open_user_topic(spark, input_dir).read().union(rollback_topic.read())
        ),
        "email",
    ) == [("good",)]


@pytest.mark.parametrize("job", [merge_partial_updates, stream_partial_updates])
def test_non_strict_json_patch_updates_only_its_own_fields(spark, tmp_path, job):
    suffixes = [
        '"phone":"2","score":NaN}',
        "'phone':'2'}",
        '"phone":"2"} trailing',
        '"phone":"1","phone":"2"}',
    ]
    suffixes += ['"phone":"2","more":{"email":null,"a":1,"a":-Infinity}}']
    messages = [
        message(n, f'{{"id":"{uid(n)}",{suffix}') for n, suffix in enumerate(suffixes)
    ]
    stored_users = [user(n, email="kept", phone="old") for n in range(len(suffixes))]
    patched_df = job(
        spark,
        create_data_folder(
            tmp_path, topic_messages=messages, stored_users=stored_users
        ),
    )
    assert collect_sorted_tuples(patched_df, "email", "phone") == [("kept", "2")] * len(
        suffixes
    )


def test_redrive_skips_invalid_array_elements_and_rejects_trailing_text(
    spark, tmp_path
):
    valid_json = f'{{"id":"{uid(1)}"}}'
    duplicate_key_json = f'{{"id":"{uid(2)}","phone":"1","phone":"2"}}'
    double_encoded = json.dumps(valid_json)
    payloads = [
        f"[{valid_json},{duplicate_key_json},NaN,{double_encoded},[{valid_json}],null, {valid_json}] \n",
        double_encoded,
    ]
    payloads += [
        f'[{valid_json}], "x": 1',
        f"[{valid_json}]]",
        f"[{valid_json},",
        f'{double_encoded}, "x": "y"',
        double_encoded[:-1],
    ]
    input_dir = create_data_folder(
        tmp_path,
        topic_messages=[
            message(offset, payload) for offset, payload in enumerate(payloads)
        ],
    )
    recovered = collect_sorted_tuples(
        redrive_dead_letters(spark, input_dir),
        "msg_offset",
        "element_index",
        "id",
        "phone",
    )
    assert recovered == [
        (0, 0, uid(1), None),
        (0, 1, uid(2), "2"),
        (0, 6, uid(1), None),
        (1, 0, uid(1), None),
    ]


def test_retry_recovers_failed_requests_without_publishing_duplicates(
    spark, workspace, tmp_path
):
    existing_payload = {
        "id": uid(1),
        "username": "zoe7",
        "email": "3",
        "registered_date": profile()["registered"]["date"],
    }
    retryable = [
        response(2, error="reset"),
        response(3, status=429),
        response(4, status=503),
    ]
    non_retryable = [response(5, profile(), time=at(hours=1)), response(6, status=404)]
    input_dir = create_data_folder(
        tmp_path,
        api_requests=map(request, range(1, 7)),
        api_responses=retryable + non_retryable,
        topic_messages=[message(0, existing_payload)],
    )
    bodies = {
        request_id: response(0, profile(email=str(request_id)))["body"]
        for request_id in (1, 2, 3)
    }

    def fail_once_then_respond(api_request, timeout):
        if not api_request.get("tried"):
            api_request["tried"] = True
            raise TimeoutError
        return 200, bodies.get(api_request["request_id"], "cut {")

    topic = workspace.topic()
    retried_df = retry_failed_requests(
        spark, input_dir, Fetcher(fail_once_then_respond, attempts=2, backoff=0), topic
    )
    assert collect_sorted_tuples(retried_df.drop("run_id")) == [
        (1, "no_response", "published"),
        (2, "transport_error", "published"),
        (3, "throttled", "already_on_topic"),
        (4, "server_error", "malformed_json"),
    ]
    assert collect_sorted_tuples(get_latest_messages(topic.read()), "email") == [
        ("1",),
        ("2",),
    ]
