"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rosterflow import crosscheck
from rosterflow.operators.bloom import BloomTable
from rosterflow.plans import sketches
from rosterflow.plans.run_audits import approx_fetch_latency
from rosterflow.schema import USER_FIELDS
from rosterflow.sources.recorded import open_user_topic
from tests.support import records, run_sql, collect_sorted_tuples


@pytest.fixture
def valid(data_dir):
    return run_sql(f"WITH {crosscheck.MESSAGES_CTE} FROM valid", data_dir).to_pylist()


def approx_user_count(messages, start_date, end_date):
    user_ids = {
        row["id"]
        for row in messages
        if start_date <= row["msg_timestamp"].date() <= end_date
    }
    return pytest.approx(len(user_ids), rel=0.03, abs=1)


def test_distinct_users(spark, data_dir, valid):
    estimates = collect_sorted_tuples(sketches.approx_distinct_users(spark, data_dir))
    assert {day: message_count for day, message_count, *_ in estimates} == Counter(
        row["msg_timestamp"].date() for row in valid
    )
    for day, _, *user_counts in estimates:
        assert user_counts == [
            approx_user_count(valid, start_date, day)
            for start_date in (day, day - timedelta(6), date.min)
        ]


def test_daily_sketches_estimate_users_over_date_range(spark, data_dir, valid):
    date_range = date(2024, 3, 2), date(2024, 3, 16)
    [(user_count,)] = collect_sorted_tuples(
        sketches.estimate_users_between(
            sketches.build_daily_id_sketches(open_user_topic(spark, data_dir).read()),
            *date_range,
        )
    )
    assert user_count == approx_user_count(valid, *date_range)


def test_latency_quantiles(spark, data_dir):
    exact_sql = """SELECT run_id, list_sort(list(epoch_us(finished_at) - epoch_us(requested_at))) AS latencies
        FROM api_requests JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id) GROUP BY run_id"""
    latencies_by_run = dict(collect_sorted_tuples(run_sql(exact_sql, data_dir)))
    estimates = collect_sorted_tuples(approx_fetch_latency(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(latencies_by_run)
    for run_id, count, *quantiles, max_latency in estimates:
        latencies = latencies_by_run[run_id]
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            within_tolerance = latencies[
                max(math.floor((probability - 0.001) * count) - 1, 0) : math.ceil(
                    (probability + 0.001) * count
                )
                + 1
            ]
            assert within_tolerance[0] <= estimate <= within_tolerance[-1]


def assert_finds_frequent_values(rows, exact_counts: Counter, total: int):
    estimates = {(field, value): count for field, value, count, _ in rows}
    assert len(estimates) == len(rows) and {row[-1] for row in rows} == {total}
    assert {
        key for key, count in exact_counts.items() if count >= 0.004 * total
    } <= estimates.keys()
    for key, count in estimates.items():
        assert (
            exact_counts[key] >= 0.002 * total
            and abs(count - exact_counts[key]) <= 0.001 * total
        )


def test_hot_values(spark, data_dir, valid):
    exact_counts = Counter(
        (field, row[field])
        for row in valid
        for field in USER_FIELDS
        if row[field] is not None
    )
    assert_finds_frequent_values(
        collect_sorted_tuples(sketches.approx_hot_values(spark, data_dir)),
        exact_counts,
        len(valid),
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = F.when(id_col % 3 == 0, F.floor(F.sqrt(id_col % 10_000))).when(
        id_col % 3 == 1, id_col + 1_000
    )
    df = spark.range(0, 300_000, numPartitions=9).select(
        value_col.cast("string").alias("value")
    )
    exact_counts = Counter(
        ("value", value) for (value,) in collect_sorted_tuples(df.dropna())
    )
    assert_finds_frequent_values(
        collect_sorted_tuples(sketches.find_frequent_values(df, ["value"])),
        exact_counts,
        300_000,
    )


def test_known_id_filter(spark, data_dir, valid):
    stored_ids = {
        user_id
        for (user_id,) in collect_sorted_tuples(
            run_sql("SELECT id FROM stored_users", data_dir)
        )
    }
    results = records(sketches.approx_known_id_filter(spark, data_dir))
    assert {row["id"]: row["messages"] for row in results} == Counter(
        row["id"] for row in valid
    )
    assert all(row["maybe_stored"] for row in results if row["id"] in stored_ids)
    assert (
        sum(row["maybe_stored"] for row in results if row["id"] not in stored_ids)
        <= 0.005 * len(results) + 1
    )


def test_saved_bloom_filter_is_compact_with_low_false_positive_rate(spark, workspace):
    id_col = F.col("id")
    keys_df = spark.range(400_000).select(
        F.md5(id_col.cast("string")).alias("key"), (id_col < 200_000).alias("known")
    )
    BloomTable.build(keys_df.where("known"), "key", workspace.path("filter"))
    probed_df = BloomTable.load(spark, workspace.path("filter")).probe(
        keys_df, "key", "maybe"
    )
    positive_counts = dict(
        collect_sorted_tuples(probed_df.groupBy("known").agg(F.count_if("maybe")))
    )
    assert positive_counts[True] == 200_000 and positive_counts[False] < 400
    assert (
        sum(file.stat().st_size for file in Path(workspace.path("filter")).iterdir())
        < 2.5 * 200_000
    )
