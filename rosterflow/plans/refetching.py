"""Recovery jobs that retry a producer run's failed requests and resend its undelivered messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.operators.messages import decode_payloads
from rosterflow.operators.profiles import validate_responses
from rosterflow.operators.routing import rejected
from rosterflow.plans.delivery_audits import (
    UNDELIVERED_RESPONSES_SQL,
    find_undelivered_responses,
)
from rosterflow.schema import MESSAGE_FIELDS
from rosterflow.sources.http import Fetcher
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.sources.topics import Topic
from rosterflow.streaming.producer import Producer
from rosterflow.workspace import Workspace


def find_retryable_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests with a transient failure, with their ``first_outcome``. A slow response is not a failure."""
    status = F.col("status")
    outcome = (
        F.when(F.isnotnull("error") | status.isNull(), "transport_error")
        .when(status == 429, "throttled")
        .when(status.between(500, 599), "server_error")
        .otherwise("answered")
    )
    outcomes = responses.select("request_id", outcome.alias("first_outcome")).distinct()
    request_outcomes = requests.join(outcomes, "request_id", "left").fillna(
        "no_response", ["first_outcome"]
    )
    return request_outcomes.where(F.col("first_outcome") != "answered")


def retry_failed_requests(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """List requests with a transient failure and, given a ``fetcher``, retry them and publish the profiles.

    ``second_outcome`` is ``not_sent`` without a fetcher. Otherwise it is ``published``, the new response's rejection
    reason, or ``already_on_topic`` if the profile is already on the user topic, in which case it is not resent.
    """
    workspace = Workspace(spark, "retry_failed_requests", work_dir)
    requests = read_table(spark, data_dir, "api_requests")
    responses = read_table(spark, data_dir, "api_responses")
    retryable = workspace.save(find_retryable_requests(requests, responses), "requests")
    first_outcomes = retryable.select("request_id", "run_id", "first_outcome")
    if fetcher is None:
        return first_outcomes.withColumn("second_outcome", F.lit("not_sent"))

    retry_responses = fetcher.fetch_into(retryable, workspace.path("responses"))
    undelivered_ids = workspace.save(
        find_undelivered_responses(
            retryable, retry_responses, open_user_topic(spark, data_dir).read()
        ),
        "new",
    ).select("request_id")
    producer = Producer(topic or workspace.topic(), workspace.rejected_responses())
    producer.rejects.append(rejected(validate_responses(retry_responses)))
    producer.publish(retry_responses.join(undelivered_ids, "request_id", "left_semi"))
    published = undelivered_ids.withColumn("reason", F.lit("published"))
    retry_outcomes = (
        producer.rejects.read().select("request_id", "reason").union(published)
    )
    second_outcome = F.coalesce("reason", F.lit("already_on_topic")).alias(
        "second_outcome"
    )
    return first_outcomes.join(retry_outcomes, "request_id", "left").select(
        *first_outcomes.columns, second_outcome
    )


def resend_lost_profiles(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish valid profiles that never reached the user topic, and return the records read back from ``topic``.

    Ids are deterministic, so a rerun does not create duplicate users. ``topic`` defaults to a new topic.
    """
    workspace = Workspace(spark, "resend_lost_profiles", work_dir)
    source = open_user_topic(spark, data_dir)
    responses = read_table(spark, data_dir, "api_responses")
    undelivered = workspace.save(
        find_undelivered_responses(
            read_table(spark, data_dir, "api_requests"), responses, source.read()
        ),
        "lost",
    )
    producer = Producer(
        topic or workspace.topic(f"{source.name}_retry"), workspace.rejected_responses()
    )
    producer.publish(
        deduplicate_by_key(responses, ["request_id"]).join(
            undelivered, "request_id", "left_semi"
        )
    )
    return decode_payloads(producer.topic.read(), MESSAGE_FIELDS).select(
        *MESSAGE_FIELDS
    )


RETRYABLE_REQUESTS_SQL = """
SELECT request_id, run_id,
    CASE WHEN finished_at IS NULL THEN 'no_response' WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
         WHEN status = 429 THEN 'throttled' WHEN status BETWEEN 500 AND 599 THEN 'server_error' END AS first_outcome,
    'not_sent' AS second_outcome
FROM api_requests LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id) WHERE first_outcome IS NOT NULL
"""

UNDELIVERED_RECORDS_SQL = f"""
WITH {sql.RESPONSES_CTE} SELECT id, {sql.FLAT_COLUMNS_SQL} FROM records SEMI JOIN ({UNDELIVERED_RESPONSES_SQL}) USING (request_id)
"""
