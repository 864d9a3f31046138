"""Decoding, repairing and republishing messages. The broken payloads are made up for the tests."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.functions.jsontext import encode_json
from rosterflow.operators.messages import (
    decode_payloads,
    validate_messages,
    get_valid_messages,
)
from rosterflow.plans import republishing, stages
from rosterflow.schema import MESSAGE_FIELDS, USER_FIELDS
from rosterflow.sources.recorded import read_table, open_user_topic
from tests.support import create_df, message, records, collect_sorted_tuples, uid


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        "topic_messages",
        [message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def test_decoding_is_lenient_but_never_partially_parses_malformed_payloads(spark):
    null_row = (None, None)
    cases = {
        '{"a": "007", "b": 123, "c": 1}': ("007", "123"),
        '{"a": 1.50, "b": false}': ("1.5", "false"),
        '{"a": 123.0, "b": {"k": [1, 2]}}': ("123.0", '{"k":[1,2]}'),
        '{"A": "x", "b": null}': null_row,
        '{"a": "1", "a": "2"}': ("2", None),
        "{'a': 'x'} tail": ("x", None),
        '{"a": "\\u00e9\\n", "_unreadable": "just a key"}': ("é\n", None),
        b'{"a": "x\xff"}': ("x�", None),
        '{"a": "x", "b": {"k":': null_row,
        '{"a": "x", "b": "y': null_row,
        **dict.fromkeys(
            [None, "", " ", "junk", "null", "42", '[{"a": "x"}]'], null_row
        ),
    }
    decoded_rows = collect_sorted_tuples(
        decode_payloads(create_messages_df(spark, cases), ["a", "b"]),
        "msg_offset",
        "a",
        "b",
    )
    assert [row[1:] for row in decoded_rows] == list(cases.values())


def test_validation_result_is_independent_of_requested_fields(spark):
    prefix = f'{{"id": "{uid(1)}", "email": '
    suffixes = ('"a"}', '"a\\x"}', '"a\nb"}', "[1,]}", "01}", '{"k": ', '"a"')
    messages_df = create_messages_df(spark, [prefix + suffix for suffix in suffixes])
    reasons = [
        collect_sorted_tuples(
            validate_messages(messages_df, fields), "msg_offset", "reason"
        )
        for fields in ((), ["email"])
    ]
    assert (
        reasons[0]
        == reasons[1]
        == [(0, None), *((offset, "malformed_json") for offset in range(1, 7))]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.text()),
        min_size=20,
        max_size=40,
    )
)
def test_json_round_trip_preserves_arbitrary_text(spark, pairs):
    encoded_df = spark.createDataFrame(pairs, "a string, b string").select(
        encode_json("a", "b").alias("msg_value")
    )
    assert [
        tuple(row)
        for row in decode_payloads(encoded_df, ["a", "b"]).select("a", "b").collect()
    ] == pairs


def test_dead_letter_recovery_unwraps_one_level_and_skips_truncated_payloads(spark):
    record = {"id": uid(1).upper().replace("-", ""), "post_code": 1.50, "dob": "1990"}
    text = json.dumps(record)
    payloads = [
        text,
        f" [7, {text}, {json.dumps(text)}, [{text}], {text}]",
        json.dumps(text),
        f"{text} tail",
    ]
    payloads += [f"[{text}, {text[:-1]}", f"[{text}"]
    payloads += [json.dumps(json.dumps(text)), json.dumps(f"[{text}]"), '{"id": "1"}']
    recovered_df = republishing.recover_records(create_messages_df(spark, payloads))
    expected = [
        (0, 0, "none"),
        (1, 1, "array"),
        (1, 4, "array"),
        (2, 0, "string"),
        (3, 0, "none"),
    ]
    assert (
        collect_sorted_tuples(recovered_df, "msg_offset", "element_index", "wrapping")
        == expected
    )
    assert set(collect_sorted_tuples(recovered_df, "id", "post_code", "dob")) == {
        (uid(1), "1.5", "1990")
    }


def test_recovered_records_are_valid_messages_on_retry_topic(
    spark, awkward_data, workspace
):
    retry_topic = workspace.topic("retry")
    recovered_df = republishing.redrive_dead_letters(spark, awkward_data, retry_topic)
    assert collect_sorted_tuples(
        get_valid_messages(retry_topic.read()), *USER_FIELDS
    ) == collect_sorted_tuples(recovered_df, *USER_FIELDS)


def test_republished_payloads_match_stored_values(spark, data_dir):
    users_by_id = {
        row["id"]: row for row in records(read_table(spark, data_dir, "stored_users"))
    }
    published_rows = records(republishing.republish_stored_users(spark, data_dir))
    assert sorted(row["id"] for row in published_rows) == sorted(users_by_id)
    for row in published_rows:
        expected_fields = [
            (field, users_by_id[row["id"]].get(field)) for field in MESSAGE_FIELDS
        ]
        assert list(json.loads(row["payload"]).items()) == expected_fields
        null_count = sum(value is None for _, value in expected_fields)
        assert (row["topic"], row["has_key"]) == ("users_created", False)
        assert (row["field_count"], row["null_count"]) == (12, null_count)


def test_new_subscription_replays_full_topic_backlog(spark, data_dir):
    raw_messages = collect_sorted_tuples(
        open_user_topic(spark, data_dir).read(),
        "msg_partition",
        "msg_offset",
        "msg_value",
    )
    expected = [
        (*position, value and value.decode(errors="replace"))
        for *position, value in raw_messages
        if value != b""
    ]
    replayed_df = stages.replayed_topic(spark, data_dir).where(
        "payload IS DISTINCT FROM ''"
    )
    assert (
        collect_sorted_tuples(replayed_df, "msg_partition", "msg_offset", "payload")
        == expected
    )
