"""Match requests to their responses, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.dates import MICROS_PER_SECOND, micros_between
from rosterflow.session import cached
from rosterflow.sinks.keyed import KeyedTable, batch_version
from rosterflow.sources.recorded import stream_table
from rosterflow.streaming.dedup import deduplicate_by_key
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner
from rosterflow.workspace import Workspace

OUTCOME_COLUMNS = {
    "request_id": "bigint",
    "run_id": "bigint",
    "outcome": "string",
    "status": "int",
    "latency_us": "bigint",
}
RETRYABLE_OUTCOMES = ("timeout", "retry")
TIMEOUT_SECONDS = 10
_REQUEST_FIELDS = ("request_id", "run_id", "requested_at")


def request_outcomes(
    requests: DataFrame, responses: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Classify each request as ``timeout``, ``retry``, ``refused`` or ``answered``, in batch or streaming mode.

    A stream-stream outer join requires watermarks, which drop late rows and delay the latest requests. Grouping both
    streams by request instead emits a timeout immediately and updates it if a response that met the deadline arrives.
    Aggregating with ``max`` also deduplicates responses. ``revised`` flags requests emitted in an earlier batch.
    """
    events = requests.select(*_REQUEST_FIELDS).unionByName(
        _select_response_fields(responses), allowMissingColumns=True
    )
    max_exprs = [F.max(name).alias(name) for name in events.columns[1:]]
    is_revised = F.min(F.when(F.isnotnull("requested_at"), F.col("batch"))) < F.max(
        "batch"
    )
    timestamped_df = events.withColumn("batch", F.current_timestamp())
    pairs = timestamped_df.groupBy("request_id").agg(
        *max_exprs, is_revised.alias("revised")
    )
    return _outcomes(pairs.where(F.col("requested_at").isNotNull()), timeout_seconds)


def compute_final_outcomes(
    requests: DataFrame,
    responses: DataFrame,
    max_delay: str,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Classify requests like ``request_outcomes``, using a stream-stream join with bounded state and no revisions.

    Matches are emitted immediately, and timeouts once both streams advance by ``max_delay``. Later rows are dropped.
    """
    request_df = requests.select(*_REQUEST_FIELDS).withWatermark(
        "requested_at", max_delay
    )
    response_df = deduplicate_by_key(
        _select_response_fields(responses), ["request_id"], "finished_at", max_delay
    )
    deadline = F.col("requested_at") + F.lit(timedelta(seconds=timeout_seconds))
    join_condition = (F.col("request_id") == F.col("answer_to")) & F.col(
        "finished_at"
    ).between(F.col("requested_at"), deadline)
    pairs = request_df.join(
        response_df.withColumnRenamed("request_id", "answer_to"), join_condition, "left"
    )
    return _outcomes(pairs.withColumn("revised", F.lit(False)), timeout_seconds)


def _select_response_fields(responses: DataFrame) -> DataFrame:
    return responses.select(
        "request_id",
        "status",
        "finished_at",
        F.col("error").isNotNull().alias("broken"),
    )


def _outcomes(pairs: DataFrame, timeout_seconds: float) -> DataFrame:
    status = F.col("status")
    latency = micros_between(F.col("requested_at"), F.col("finished_at"))
    is_matched = F.coalesce(
        latency.between(0, timeout_seconds * MICROS_PER_SECOND), F.lit(False)
    )
    outcome = (
        F.when(~is_matched, "timeout")
        .when(
            F.col("broken")
            | status.isNull()
            | (status == 429)
            | status.between(500, 599),
            "retry",
        )
        .when(status.between(400, 499), "refused")
        .otherwise("answered")
    )
    return pairs.select(
        "request_id",
        "run_id",
        outcome.alias("outcome"),
        F.when(is_matched, status).alias("status"),
        F.when(is_matched, latency).alias("latency_us"),
        "revised",
    )


def track_outcomes(
    requests: DataFrame,
    responses: DataFrame,
    table: KeyedTable,
    retries: KeyedTable,
    runner: StreamRunner,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Upsert each request's outcome into ``table`` and maintain the currently retryable requests in ``retries``."""

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        is_retryable = F.col("outcome").isin(*RETRYABLE_OUTCOMES)
        with cached(changes):
            table.upsert(changes, batch_version(batch_id), unique=True)
            retries.upsert(
                changes.where(is_retryable | F.col("revised")),
                batch_version(batch_id),
                deleted=~is_retryable,
                unique=True,
            )

    if max_delay:
        return runner.run(
            compute_final_outcomes(requests, responses, max_delay), write_batch
        )
    return runner.run(request_outcomes(requests, responses), write_batch, "update")


def stream_match_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_delay: str | None = None,
) -> DataFrame:
    """Match the request and response streams, maintain a retry list, and return every request's outcome."""
    workspace = Workspace(spark, "stream_match_requests", work_dir)
    table = workspace.table("request_outcomes", OUTCOME_COLUMNS, ["request_id"])
    retries = workspace.table("retry_list", OUTCOME_COLUMNS, ["request_id"])
    requests = stream_table(spark, data_dir, "api_requests")
    responses = stream_table(spark, data_dir, "api_responses")
    track_outcomes(
        requests, responses, table, retries, workspace.runner(pace), max_delay
    )
    return table.read()


REQUEST_OUTCOMES_SQL = """
SELECT q.request_id, run_id,
    CASE WHEN r.request_id IS NULL THEN 'timeout'
         WHEN error IS NOT NULL OR status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 THEN 'retry'
         WHEN status BETWEEN 400 AND 499 THEN 'refused' ELSE 'answered' END AS outcome,
    status, epoch_us(finished_at) - epoch_us(requested_at) AS latency_us
FROM api_requests AS q LEFT JOIN (SELECT DISTINCT * FROM api_responses) AS r
    ON r.request_id = q.request_id AND finished_at BETWEEN requested_at AND requested_at + INTERVAL 10 SECONDS
"""
