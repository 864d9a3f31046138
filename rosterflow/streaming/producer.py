"""A producer that converts profile service responses into one JSON message per valid profile."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow import crosscheck as sql
from rosterflow.functions.dates import MICROS_PER_SECOND, micros_between
from rosterflow.functions.ids import repeatable_id
from rosterflow.functions.jsontext import encode_json
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.operators.messages import decode_payloads
from rosterflow.operators.profiles import (
    REJECTED_RESPONSE_COLUMNS,
    flatten_profile,
    validate_responses,
)
from rosterflow.operators.routing import accepted, log_outcomes, rejected
from rosterflow.schema import MESSAGE_FIELDS
from rosterflow.session import cached
from rosterflow.sinks.journal import Journal
from rosterflow.sources.recorded import read_table, stream_table
from rosterflow.sources.topics import Topic
from rosterflow.streaming.memory import (
    union_decisions_and_rows,
    chosen_rows,
    emit_new_keys,
)
from rosterflow.streaming.runtime import StreamRunner
from rosterflow.workspace import Workspace

# How long a producer run keeps making requests.
RUN_SECONDS = 60


def build_user_payload(user_id: Column, profile: Column) -> Column:
    """Build the JSON payload for one profile. Numeric post codes stay numeric."""
    return encode_json(
        user_id.alias("id"), *flatten_profile(profile, keep_type={"post_code"})
    )


@dataclass(frozen=True)
class Producer:
    """Publishes valid responses to ``topic`` and appends invalid ones to ``rejects``.

    ``make_id`` maps a request ID to a user ID. The default is deterministic, so a batch that is resent after a crash
    only overwrites its own rows downstream.
    """

    topic: Topic
    rejects: Journal
    make_id: Callable[[Column], Column] = repeatable_id

    def publish(self, responses: DataFrame, delivery: str | None = None) -> None:
        """Publish one batch, deduplicated by request ID. Blocks until all writes finish and raises if any fails."""
        self._send(
            deduplicate_by_key(self._outcomes(responses), ["request_id"]), delivery
        )

    def started(
        self, responses: DataFrame, runner: StreamRunner
    ) -> AbstractContextManager[StreamingQuery]:
        """Publish a stream statelessly within a ``with`` block. Responses are not deduplicated across batches."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.publish(batch_df, runner.batch_name(batch_df, batch_id))

        return runner.started(responses, write_batch)

    def run_once_each(
        self, responses: DataFrame, requests: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        """Publish the streamed responses that match ``requests``, deduplicated across all batches and restarts."""
        request_ids = runner.seed(requests.select("request_id"), every_start=True)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with chosen_rows(batch_df, ["request_id"]) as new_responses:
                self._send(
                    self._outcomes(new_responses), runner.batch_name(batch_df, batch_id)
                )

        return runner.run(
            union_decisions_and_rows(
                emit_new_keys(responses, ["request_id"], request_ids), responses
            ),
            write_batch,
            "update",
        )

    def _outcomes(self, responses: DataFrame) -> DataFrame:
        """Map each response to a message or a reject. Only rejects keep their large bodies, to reduce shuffle size."""
        is_valid = F.col("reason").isNull()
        payload = build_user_payload(
            self.make_id(F.col("request_id")), F.col("profile")
        )
        return (
            validate_responses(responses)
            .withColumns(
                {
                    "msg_value": F.when(is_valid, payload),
                    "body": F.when(~is_valid, F.col("body")),
                }
            )
            .select(*REJECTED_RESPONSE_COLUMNS, "msg_value")
        )

    def _send(self, outcomes: DataFrame, delivery: str | None) -> None:
        with cached(outcomes):
            self.rejects.append(rejected(outcomes))
            self.topic.publish(accepted(outcomes), delivery)
            log_outcomes(outcomes, "Responses")


def filter_requests_within_deadline(
    runs: DataFrame, requests: DataFrame, seconds: float = RUN_SECONDS
) -> DataFrame:
    """Return the ``run_id`` and ``request_id`` of the requests made within the first ``seconds`` of their run."""
    elapsed_micros = micros_between(F.col("started_at"), F.col("requested_at"))
    within_deadline = (elapsed_micros >= 0) & (
        elapsed_micros < seconds * MICROS_PER_SECOND
    )
    joined = lookup_join(
        requests,
        runs.select("run_id", "started_at"),
        ["run_id"],
        spread_by="request_id",
    )
    return joined.where(within_deadline).select("run_id", "request_id")


def bounded_ingest_runs(
    spark: SparkSession,
    data_dir: str,
    seconds: float = RUN_SECONDS,
    topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish the profiles that each run requested before its deadline, then stop and return the published records."""
    workspace = Workspace(spark, "bounded_ingest_runs", work_dir)
    topic = topic or workspace.topic()
    runs = read_table(spark, data_dir, "ingest_runs")
    requests = read_table(spark, data_dir, "api_requests")
    eligible_requests = filter_requests_within_deadline(runs, requests, seconds)

    producer = Producer(topic, workspace.rejected_responses())
    producer.run_once_each(
        stream_table(spark, data_dir, "api_responses"),
        eligible_requests,
        workspace.runner(),
    )

    lineage = eligible_requests.withColumn("id", producer.make_id(F.col("request_id")))
    published = decode_payloads(topic.read(), MESSAGE_FIELDS)
    return published.join(lineage, "id").select("run_id", "request_id", *MESSAGE_FIELDS)


RECORDS_WITHIN_DEADLINE_SQL = f"""
WITH {sql.RESPONSES_CTE}
SELECT run_id, request_id, id, {sql.FLAT_COLUMNS_SQL}
FROM records JOIN api_requests USING (request_id) JOIN ingest_runs USING (run_id)
WHERE requested_at >= started_at AND requested_at < started_at + INTERVAL 60 SECONDS
"""
