"""Tests for query plan properties that matter at scale, where a regression would not change any result."""

import os
import re

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import (
    delivery_audits,
    loading,
    privacy,
    reports,
    responses,
    stages,
    topic_audits,
)
from rosterflow.sources.recorded import read_table
from rosterflow.sources.topics import FolderTopic
from tests.support import append_parquet_file, message, explain_plan


def parse_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, from the scans up."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "variant_parses"),
    [(stages.current_users, 0), (responses.flatten_responses, 1)],
)
def test_json_is_parsed_once_in_jvm_and_reduced_before_single_shuffle(
    spark, recorded_data, job, variant_parses
):
    plan = explain_plan(job(spark, recorded_data))
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, variant_parses)
    assert [
        operator
        for operator in parse_plan_operators(plan)
        if re.search("Aggregate|Limit|Exchange|Python|Arrow", operator)
    ] == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]


def test_erasure_partially_deduplicates_before_join_shuffle(spark, recorded_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    imports_df = read_table(session, recorded_data, "user_imports")
    erasure_keys_df = imports_df.limit(5).selectExpr("id AS clue", "id AS erased_id")
    operators = parse_plan_operators(
        explain_plan(
            privacy.erase_matching_rows(
                imports_df, ["import_seq"], F.array("id"), erasure_keys_df
            ).remaining
        )
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_delivery_trace_does_not_broadcast_requests_despite_small_size_estimate(
    spark, awkward_data, monkeypatch
):
    slice_by_sample = delivery_audits.slice_by_sample
    plans = []

    def capture_plan(events_df, *args):
        plans.append(explain_plan(events_df, "simple"))
        return slice_by_sample(events_df, *args)

    monkeypatch.setattr(delivery_audits, "slice_by_sample", capture_plan)
    delivery_audits.trace_profile_delivery(spark, awkward_data)
    assert re.findall(r"(\w+Join) \[request_id", plans[0]) == ["SortMergeJoin"]


def test_topic_filter_is_pushed_down_to_scan(spark, recorded_data):
    assert "EqualTo(topic,users_created)" in explain_plan(
        stages.current_users(spark, recorded_data)
    )


@pytest.mark.parametrize(
    ("job", "unneeded"),
    [
        (topic_audits.offset_gap_audit, "msg_value"),
        (topic_audits.late_message_audit, "msg_value"),
        (reports.top_cities_by_country, "street"),
    ],
)
def test_unused_columns_are_pruned(spark, recorded_data, job, unneeded):
    schemas = re.findall("ReadSchema: .*", explain_plan(job(spark, recorded_data)))
    assert schemas and not any(unneeded in schema for schema in schemas)


def test_user_table_scan_does_not_shuffle(spark, recorded_data):
    assert "Exchange" not in parse_plan_operators(
        explain_plan(loading.prepare_and_scan_table(spark, recorded_data))
    )


def test_lookup_by_id_prunes_buckets_and_columns(spark, recorded_data):
    plan = explain_plan(
        loading.prepare_and_scan_table(spark, recorded_data)
        .where("id = 'x'")
        .select("email")
    )
    assert "SelectedBucketsCount: 1 out of" in plan and "EqualTo(id,x)" in plan
    assert "address" not in re.search("ReadSchema: .*", plan)[0]


def test_topic_read_does_not_shuffle_at_any_size(spark, tmp_path):
    def has_shuffle(location) -> bool:
        return "Exchange" in parse_plan_operators(
            explain_plan(FolderTopic(spark, str(location)).read())
        )

    for megabytes in (0, 2, 20):
        append_parquet_file(
            tmp_path, "topic_messages", [message(0, os.urandom(megabytes << 20))]
        )
    assert not any(map(has_shuffle, [*tmp_path.iterdir(), tmp_path]))


def test_top_cities_applies_partial_group_limit_before_ranking(spark, recorded_data):
    assert (
        parse_plan_operators(
            explain_plan(reports.top_cities_by_country(spark, recorded_data))
        ).count("WindowGroupLimit")
        == 2
    )
