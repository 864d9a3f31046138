"""Windowed health metrics for the user topic and the profile service.

By default there is no watermark, so all late rows are counted. Set ``max_delay`` to bound the state of a long-running
stream; use ``late_message_audit`` to choose a safe delay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.operators.messages import validate_messages, payload_bytes
from rosterflow.operators.profiles import get_fetch_failure_reason
from rosterflow.schema import MESSAGE_ORDER
from rosterflow.sources.recorded import stream_table, stream_user_messages
from rosterflow.sources.topics import Topic
from rosterflow.streaming.dedup import deduplicate_by_key, deduplicate_by_offset
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace
from rosterflow.workspace import Workspace


def topic_throughput(
    messages: DataFrame, length: str = "5 minutes", max_delay: str | None = None
) -> DataFrame:
    """Aggregate a stream's message count, reject count and payload bytes per tumbling window."""
    message_metrics = validate_messages(messages, fields=()).select(
        *MESSAGE_ORDER,
        F.col("reason").isNotNull().alias("is_rejected"),
        payload_bytes().alias("size"),
    )
    totals = (
        deduplicate_by_offset(message_metrics, max_delay)
        .groupBy(F.window("msg_timestamp", length))
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_rejected").alias("rejected"),
            F.sum("size").alias("payload_bytes"),
        )
    )
    reject_rate = (F.col("rejected") / F.col("messages")).alias("reject_rate")
    return totals.select(
        F.col("window.start").alias("window_start"),
        "messages",
        "rejected",
        "payload_bytes",
        reject_rate,
    )


def fetch_error_rate(
    responses: DataFrame,
    length: str = "10 seconds",
    slide: str = "5 seconds",
    alert_failures: int = 3,
    alert_rate: float = 0.5,
    max_delay: str | None = None,
) -> DataFrame:
    """Aggregate a stream's fetch failures per sliding window, flagging windows that reach both alert thresholds."""
    outcomes = responses.select(
        "request_id",
        "finished_at",
        get_fetch_failure_reason().isNotNull().alias("failed"),
    )
    totals = (
        deduplicate_by_key(outcomes, ["request_id"], "finished_at", max_delay)
        .groupBy(F.window("finished_at", length, slide))
        .agg(F.count("*").alias("responses"), F.count_if("failed").alias("failures"))
    )
    failure_rate = F.col("failures") / F.col("responses")
    return totals.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "responses",
        "failures",
        failure_rate.alias("failure_rate"),
        ((F.col("failures") >= alert_failures) & (failure_rate >= alert_rate)).alias(
            "alert"
        ),
    )


def stream_topic_throughput(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain a table of the user topic's throughput and reject rate in five-minute windows."""
    windows = topic_throughput(
        stream_user_messages(spark, data_dir, source), max_delay=max_delay
    )
    return _materialize_windows(
        Workspace(spark, "stream_topic_throughput", work_dir),
        "topic_throughput",
        windows,
        pace,
    )


def stream_fetch_error_rate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain a table of the profile service's failure rate in sliding ten-second windows, and flag outages."""
    windows = fetch_error_rate(
        stream_table(spark, data_dir, "api_responses"), max_delay=max_delay
    )
    return _materialize_windows(
        Workspace(spark, "stream_fetch_error_rate", work_dir),
        "fetch_error_rate",
        windows,
        pace,
    )


def _materialize_windows(
    workspace: Workspace, table_name: str, windows: DataFrame, pace: Pace
) -> DataFrame:
    table = workspace.table(table_name, dict(windows.dtypes), ["window_start"])
    workspace.runner(pace).maintain(windows, table)
    return table.read()


TOPIC_THROUGHPUT_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT {sql.period_start("msg_timestamp", 300)} AS window_start, count(*) AS messages, count(reason) AS rejected,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes, count(reason) / count(*) AS reject_rate
FROM judged_messages GROUP BY 1
"""

FETCH_ERROR_RATE_SQL = f"""
WITH placed AS (
    SELECT {sql.period_start("finished_at", 5)} - to_seconds(unnest([0, 5])) AS window_start,
        {sql.FETCH_FAILED} AS failed
    FROM (SELECT DISTINCT * FROM api_responses))
SELECT window_start, window_start + INTERVAL 10 SECONDS AS window_end, count(*) AS responses,
    count(*) FILTER (failed) AS failures, failures / responses AS failure_rate,
    failures >= 3 AND 2 * failures >= responses AS alert
FROM placed GROUP BY window_start
"""
