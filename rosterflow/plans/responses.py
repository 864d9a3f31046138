"""Batch jobs that fetch, validate, flatten and publish the profile service's responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.ids import random_id, repeatable_id
from rosterflow.functions.jsontext import evaluate_once, json_type
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.operators.profiles import (
    extract_valid_profiles,
    get_fetch_failure_reason,
    flatten_profile,
    validate_responses,
    validate_typed_responses,
)
from rosterflow.operators.routing import accepted, rejected
from rosterflow.schema import MESSAGE_FIELDS, to_ddl, text_columns
from rosterflow.sinks.keyed import align_to_schema
from rosterflow.sources.http import REPLAY, Fetcher, replay, attach_recorded_responses
from rosterflow.sources.recorded import read_table
from rosterflow.sources.topics import Topic
from rosterflow.streaming.producer import Producer
from rosterflow.workspace import Workspace


def build_flat_records(responses: DataFrame) -> DataFrame:
    """Flatten each valid response into a record with a deterministic id. Duplicate responses are not removed."""
    user_id = repeatable_id(F.col("request_id")).alias("id")
    return accepted(validate_responses(responses)).select(
        "request_id", user_id, *flatten_profile(F.col("profile"))
    )


def fetch_profiles(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher = REPLAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Send each request once, in parallel, and save the outcomes. Recorded outcomes are replayed by default."""
    requests = read_table(spark, data_dir, "api_requests").select("request_id", "url")
    if fetcher.transport is replay:
        requests = attach_recorded_responses(
            requests, read_table(spark, data_dir, "api_responses")
        )
    responses = fetcher.fetch_into(
        requests, Workspace(spark, "fetch_profiles", work_dir).path("responses")
    )
    return responses.select(
        "request_id",
        "status",
        "body",
        "error",
        get_fetch_failure_reason().isNull().alias("fetched"),
    )


def response_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the responses the producer rejects, and return them with the rejection reason and first missing path."""
    rejects = Workspace(spark, "response_rejects", work_dir).rejected_responses()
    rejects.append(
        rejected(validate_responses(read_table(spark, data_dir, "api_responses")))
    )
    return rejects.read().select("request_id", "status", "reason", "missing_path")


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first profile of each valid response into the twelve-field record, with ``request_id`` for lineage."""
    return deduplicate_by_key(
        build_flat_records(read_table(spark, data_dir, "api_responses")), ["request_id"]
    )


def explode_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every complete profile in each response, not just the first."""
    responses = read_table(spark, data_dir, "api_responses")
    key_columns = ["request_id", "result_index"]
    return deduplicate_by_key(
        extract_valid_profiles(responses).select(
            *key_columns, *flatten_profile(F.col("profile"))
        ),
        key_columns,
    )


def flatten_typed_profiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten archived typed responses, assigning new random ids, and quarantine the invalid ones."""
    validated = validate_typed_responses(read_table(spark, data_dir, "typed_responses"))
    Workspace(spark, "flatten_typed_profiles", work_dir).save(
        rejected(validated).drop("profile"), "rejects"
    )
    user_id = random_id(F.col("archive_id")).alias("id")
    return accepted(validated).select(
        "archive_id", user_id, *flatten_profile(F.col("profile"))
    )


def produce_user_messages(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish each valid response as JSON with a new random id, and return the records read back from the topic."""
    workspace = Workspace(spark, "produce_user_messages", work_dir)
    topic = topic or workspace.topic()
    producer = Producer(topic, workspace.rejected_responses(), make_id=random_id)
    producer.publish(read_table(spark, data_dir, "api_responses"))
    schema = text_columns(MESSAGE_FIELDS)
    record = F.from_json(
        F.col("msg_value").cast("string"), to_ddl(schema | {"post_code": "variant"})
    )
    published = (
        topic.read().select(evaluate_once(record).alias("record")).select("record.*")
    )
    return published.select(
        *align_to_schema(published, schema),
        json_type(F.col("post_code")).alias("post_code_type"),
    )


FETCH_OUTCOMES_SQL = f"""
SELECT request_id, if(error IS NULL, r.status, NULL) AS status, if(error IS NULL, r.body, NULL) AS body,
    if(finished_at IS NULL, 'timeout', r.error) AS error, NOT {sql.FETCH_FAILED} AS fetched
FROM api_requests LEFT JOIN (SELECT DISTINCT * FROM api_responses) AS r USING (request_id)
"""

REJECTED_RESPONSES_SQL = f"""
WITH {sql.RESPONSES_CTE}
SELECT request_id, status, reason, if(reason = 'missing_field', absent_path, NULL) AS missing_path
FROM judged_responses WHERE reason IS NOT NULL
"""

FLAT_RECORDS_SQL = f"WITH {sql.RESPONSES_CTE} SELECT request_id, id, {sql.FLAT_COLUMNS_SQL} FROM records"

ALL_PROFILES_SQL = f"""
WITH {sql.RESPONSES_CTE},
lists AS (
    SELECT request_id, json_extract(document, '$.results[*]') AS results FROM responses WHERE NOT {sql.FETCH_FAILED}),
results AS (SELECT request_id, unnest(range(len(results)))::INT AS result_index, unnest(results) AS profile FROM lists)
SELECT request_id, result_index, {sql.FLATTEN_PROFILE_SQL} FROM results WHERE profile IS NOT NULL AND {sql.MISSING_PATH_EXPR} IS NULL
"""
