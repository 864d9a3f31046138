"""Judging, flattening and publishing responses. The broken bodies are made up for the tests."""

import json
import random
import uuid
from collections import Counter
from contextlib import suppress
from functools import reduce
from operator import getitem

import pytest
from py4j.protocol import Py4JJavaError

from rosterflow.operators.profiles import validate_responses, validate_typed_responses
from rosterflow.plans import responses, stages
from rosterflow.schema import FIELD_PATHS, MESSAGE_FIELDS, PROFILE_PATHS
from rosterflow.sinks.journal import open_rejected_response_journal
from rosterflow.sources.recorded import read_table
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.producer import Producer, bounded_ingest_runs
from tests.support import (
    at,
    create_data_folder,
    create_df,
    profile,
    records,
    request,
    response,
    run_sql,
    collect_sorted_tuples,
)


def make_profile_without(path: str) -> dict:
    root = parent = profile()
    *parent_keys, leaf_key = path.split(".")
    for key in parent_keys:
        parent = parent[key]
    del parent[leaf_key]
    return root


def reference_flatten_profile(result) -> dict:
    """Return a profile's flattened fields. Raise ``LookupError`` or ``TypeError`` if a path is missing."""
    leaf_values = {
        field: [reduce(getitem, path.split("."), result) for path in FIELD_PATHS[field]]
        for field in FIELD_PATHS
    }
    string_values = {
        field: None if values[0] is None else str(values[0])
        for field, values in leaf_values.items()
    }
    return string_values | {
        "address": "{} {}, {}, {}, {}".format(*leaf_values["address"])
    }


def malformed_body(rng: random.Random) -> str:
    """Generate a body that may have wrongly typed values, have characters deleted or inserted, or be truncated."""

    def corrupt(value):
        if rng.random() < 0.02:
            return rng.choice(
                [None, "", 7, *([[value], {}] if isinstance(value, dict) else [])]
            )
        return (
            {key: corrupt(child) for key, child in value.items()}
            if isinstance(value, dict)
            else value
        )

    text = json.dumps(
        {
            "results": [corrupt(profile()) for _ in range(rng.randint(1, 3))],
            "info": {"page": 1},
        }
    )
    position = rng.randrange(len(text))
    mutated = (
        text[:position]
        + rng.choice(["", *"\"\\{}[],:0\n'"])
        + text[position + rng.randint(0, 1) :]
    )
    return rng.choice(
        [text, text, mutated, mutated, text[:position], text.replace(": 1}", ": NaN}")]
    )


def test_profiles_from_malformed_bodies_match_reference_parser(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        response(request_id, body=malformed_body(rng)) for request_id in range(3_000)
    ]
    strict_decoder = json.JSONDecoder(parse_constant=int)
    expected = {}
    for row in rows:
        for index in range(3):
            with suppress(ValueError, LookupError, TypeError):
                document, _ = strict_decoder.raw_decode(row["body"].lstrip())
                expected[row["request_id"], index] = reference_flatten_profile(
                    document["results"][index]
                )

    input_dir = create_data_folder(tmp_path, api_responses=rows)
    all_results = records(responses.explode_all_results(spark, input_dir))
    assert {
        (row.pop("request_id"), row.pop("result_index")): row for row in all_results
    } == expected
    first_results = {
        row.pop("request_id"): row
        for row in records(responses.flatten_responses(spark, input_dir).drop("id"))
    }
    assert first_results == {
        request_id: fields
        for (request_id, index), fields in expected.items()
        if index == 0
    }
    assert 500 < len(first_results) < 2_500


def test_validation_reports_first_matching_reject_reason(spark):
    cases = [
        (response(0, profile(), error=""), "transport_error", None),
        (response(0, profile(), status=None), "transport_error", None),
        (response(0, body="<html>", status=400), "http_error", None),
        (response(0, profile(), status=599), "http_error", None),
        *(
            (response(0, body=body), "malformed_json", None)
            for body in (None, "", " \n", '{"results": [', "{'a': 1}")
        ),
        *(
            (response(0, body=body), "no_result", None)
            for body in ("null", "[[1]]", "{}", '{"results": "text"}')
        ),
        (response(0), "no_result", None),
        *(
            (response(0, empty, profile()), "empty_result", None)
            for empty in (None, False, 0, -0.0, "", [], {})
        ),
        (response(0, body='{"results": [0e0]}'), "empty_result", None),
        *(
            (response(0, non_object), "missing_field", "name.first")
            for non_object in (True, 7, "0", [profile()])
        ),
        *(
            (response(0, make_profile_without(path)), "missing_field", path)
            for path in PROFILE_PATHS
        ),
        (
            response(0, profile(name={"First": "A"}, login=None)),
            "missing_field",
            "name.first",
        ),
        (
            response(0, profile(login='{"username": "in text"}')),
            "missing_field",
            "login.username",
        ),
        (
            response(
                0,
                profile(email=None, name={"first": None, "last": ""}),
                "junk",
                status=600,
            ),
            None,
            None,
        ),
    ]
    rows = [
        row | {"request_id": request_id} for request_id, (row, _, _) in enumerate(cases)
    ]
    actual = collect_sorted_tuples(
        validate_responses(create_df(spark, "api_responses", rows)).select(
            "request_id", "reason", "missing_path"
        )
    )
    assert actual == [
        (request_id, reason, path) for request_id, (_, reason, path) in enumerate(cases)
    ]


def test_message_preserves_field_order_nulls_and_post_code_type(spark, workspace):
    location = {
        "street": {"number": None, "name": " Row"},
        "city": None,
        "state": "",
        "country": "Ostia",
    }
    profiles = [
        profile(phone=None, location=location | {"postcode": code})
        for code in (4711, "007", None, [1])
    ]
    rows = [
        response(request_id, result) for request_id, result in enumerate(profiles)
    ] + [response(9, body="cut {", status=503)]
    producer = Producer(
        workspace.topic(),
        open_rejected_response_journal(spark, workspace.path("rejects")),
    )
    producer.publish(create_df(spark, "api_responses", rows * 2))

    messages = records(producer.topic.read())
    payloads = [json.loads(row["msg_value"]) for row in messages]
    assert {row["msg_key"] for row in messages} == {None}
    assert sorted(json.dumps(payload["post_code"]) for payload in payloads) == [
        '"007"',
        "4711",
        "[1]",
        "null",
    ]
    for payload in payloads:
        assert tuple(payload) == MESSAGE_FIELDS
        assert (payload["first_name"], payload["phone"]) == ("Zoë", None)
        assert payload["address"] == "None  Row, None, , Ostia"
    assert collect_sorted_tuples(producer.rejects.read()) == [
        (9, 503, "http_error", None, "cut {", None)
    ]


def test_unwritable_topic_fails_job(spark, awkward_data, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        responses.produce_user_messages(
            spark, awkward_data, FolderTopic(spark, str(tmp_path / "file" / "topic"))
        )


def test_produced_messages_match_flat_records_and_have_stable_random_uuids(
    spark, data_dir
):
    messages_df = responses.produce_user_messages(spark, data_dir)
    assert collect_sorted_tuples(messages_df, *FIELD_PATHS) == collect_sorted_tuples(
        run_sql(responses.FLAT_RECORDS_SQL, data_dir), *FIELD_PATHS
    )
    generated_ids = collect_sorted_tuples(messages_df, "id")
    assert len(set(generated_ids)) == len(generated_ids) and {
        uuid.UUID(user_id).version for (user_id,) in generated_ids
    } == {4}
    assert collect_sorted_tuples(messages_df, "id") == generated_ids
    assert set(collect_sorted_tuples(messages_df, "post_code_type")) == {
        ("string",),
        ("number",),
        ("null",),
    }


def test_encoded_messages_round_trip_to_flat_records(spark, data_dir):
    encoded = records(stages.encoded_messages(spark, data_dir))
    parsed = {
        row["request_id"]: json.loads(row["payload"], parse_int=str) for row in encoded
    }
    assert parsed == {
        row.pop("request_id"): row
        for row in run_sql(responses.FLAT_RECORDS_SQL, data_dir).to_pylist()
    }


def test_offered_profiles_returns_non_empty_first_results(spark, tmp_path):
    rows = [
        response(1, profile(), 5),
        response(2, {}),
        response(3, 7),
        response(4, profile(), status=500),
        response(5),
    ]
    actual = collect_sorted_tuples(
        stages.offered_profiles(
            spark, create_data_folder(tmp_path, api_responses=rows * 2)
        )
    )
    assert [
        (request_id, json.loads(profile_json)) for request_id, profile_json in actual
    ] == [(1, profile()), (3, 7)]


def test_typed_profiles_match_reference_flattening(spark, data_dir):
    expected = {}
    for row in records(read_table(spark, data_dir, "typed_responses")):
        with suppress(TypeError, IndexError):
            expected[row["archive_id"]] = reference_flatten_profile(row["results"][0])

    flattened = records(responses.flatten_typed_profiles(spark, data_dir))
    assert len({row.pop("id") for row in flattened}) == len(expected)
    assert {row.pop("archive_id"): row for row in flattened} == expected


def test_typed_rejects_have_reasons(spark, awkward_data):
    reasons_df = validate_typed_responses(
        read_table(spark, awkward_data, "typed_responses")
    ).select("reason")
    reason_counts = Counter(reason for (reason,) in collect_sorted_tuples(reasons_df))
    assert reason_counts == {
        None: 25,
        "no_result": 2,
        "empty_result": 1,
        "missing_field": 7,
    }


def test_run_duration_is_configurable(spark, tmp_path):
    input_dir = create_data_folder(
        tmp_path,
        ingest_runs=[{"run_id": 1, "run_type": "manual", "started_at": at(0)}],
        api_requests=[request(n, time=at(n)) for n in range(5)],
        api_responses=[response(n, profile(), time=at(99)) for n in range(5)],
    )
    assert collect_sorted_tuples(
        bounded_ingest_runs(spark, input_dir, seconds=2), "request_id"
    ) == [(0,), (1,)]
