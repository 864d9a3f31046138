"""Audits of producer runs and of the profile service's reliability and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.dates import MICROS_PER_SECOND, micros_between, utc_epoch_day
from rosterflow.operators.ordered import (
    running_count,
    running_sum,
    scan_slices,
    slice_by_sample,
)
from rosterflow.operators.profiles import (
    FETCH_FAILURE_REASONS,
    get_fetch_failure_reason,
    validate_responses,
)
from rosterflow.sources.recorded import read_table

_HOST_PATTERN = "://([^/?#]*)"
_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def build_run_report(
    runs: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count runs and request outcomes for every day from the first run to the last."""
    runs = runs.select(
        "run_id", "run_type", utc_epoch_day(F.col("started_at")).alias("day")
    )
    calendar = runs.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(
        F.explode("days").alias("day")
    )

    reason = F.col("reason")
    outcome = (
        F.when(reason.isNull(), "accepted")
        .when(reason.isin(*FETCH_FAILURE_REASONS), "failed")
        .otherwise("unusable")
    )
    outcomes = (
        validate_responses(responses)
        .select("request_id", outcome.alias("outcome"))
        .distinct()
    )
    counts = {"requests": F.count("*"), "unanswered": F.count_if(F.isnull("outcome"))}
    counts |= {
        name: F.count_if(F.col("outcome") == name)
        for name in ("failed", "unusable", "accepted")
    }
    counts_per_run = (
        requests.join(outcomes, "request_id", "left")
        .groupBy("run_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return (
        calendar.join(runs, "day", "left")
        .join(counts_per_run, "run_id", "left")
        .groupBy(F.date_from_unix_date("day").alias("run_date"))
        .agg(
            F.count("run_id").alias("runs"),
            (F.count_if(F.col("run_type") == "scheduled") == 0).alias("missed"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
        )
        .withColumn("accept_rate", F.try_divide("accepted", "requests"))
    )


def find_failure_streaks(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed requests within each run. A request without a response counts as failed."""
    outcomes = responses.select(
        "request_id", "status", get_fetch_failure_reason().isNull().alias("succeeded")
    ).distinct()
    attempts = requests.select("run_id", "request_id", "requested_at").join(
        outcomes, "request_id", "left"
    )
    succeeded = F.col("succeeded").eqNullSafe(True)
    sliced = slice_by_sample(
        attempts, "run_id", F.array(F.unix_micros("requested_at"), "request_id")
    )
    sort_key = F.struct("requested_at", "request_id")
    return (
        # Gaps and islands: failures are in the same streak if and only if they share a running success count.
        scan_slices(sliced, ["run_id"], successes=running_count(succeeded))
        .where(~succeeded)
        .groupBy("run_id", "successes")
        .agg(
            F.min(sort_key)["request_id"].alias("first_request_id"),
            F.max(sort_key)["request_id"].alias("last_request_id"),
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_if(F.col("status") == 429).alias("throttled"),
        )
        .drop("successes")
    )


def estimate_latency_quantiles(
    requests: DataFrame, responses: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate median and tail latency per run in microseconds, each within a rank error of ``1 / accuracy``."""
    finish_times = responses.select("request_id", "finished_at").distinct()
    latency = micros_between(F.col("requested_at"), F.col("finished_at"))
    estimates = F.percentile_approx(latency, list(_QUANTILES.values()), accuracy)
    return (
        requests.join(finish_times, "request_id")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("responses"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max(latency).alias("max_us"),
        )
    )


def aggregate_outcomes_by_concurrency(
    requests: DataFrame, responses: DataFrame, timeout_seconds: float
) -> DataFrame:
    """Aggregate outcomes by host and by the number of requests in flight when each request started, including itself.

    A request without a response counts as failed, and as in flight until the timeout.
    """
    outcomes = responses.select(
        "request_id",
        "status",
        "finished_at",
        get_fetch_failure_reason().isNull().alias("succeeded"),
    )
    start_us = F.unix_micros("requested_at")
    end_us = F.coalesce(
        F.unix_micros("finished_at"),
        start_us + round(timeout_seconds * MICROS_PER_SECOND),
    )
    events = F.array(
        F.struct(start_us.alias("instant"), F.lit(1).alias("change")),
        F.struct(
            F.greatest(end_us, start_us + 1).alias("instant"), F.lit(-1).alias("change")
        ),
    )
    is_start = F.col("change") == 1
    count_conditions = {
        "requests": is_start,
        "failures": is_start & ~F.col("succeeded").eqNullSafe(True),
        "throttled": is_start & (F.col("status") == 429),
    }
    timeline = (
        requests.join(outcomes.distinct(), "request_id", "left")
        .select(
            F.regexp_extract("url", _HOST_PATTERN, 1).alias("host"),
            "status",
            "succeeded",
            F.inline(events),
        )
        .groupBy("host", "instant")
        .agg(
            F.sum("change").alias("change"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    sliced = slice_by_sample(timeline, "host", F.array("instant"))
    return (
        scan_slices(sliced, ["host"], in_flight=running_sum(F.col("change")))
        .where(F.col("requests") > 0)
        .groupBy("host", "in_flight")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .withColumn("failure_rate", F.col("failures") / F.col("requests"))
    )


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report producer runs and request outcomes per day, including days with a missed run."""
    return build_run_report(
        read_table(spark, data_dir, "ingest_runs"),
        *_read_requests_and_responses(spark, data_dir),
    )


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect profile service outages as streaks of failed requests."""
    return find_failure_streaks(*_read_requests_and_responses(spark, data_dir))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profile service's median and tail latency in every run."""
    return estimate_latency_quantiles(*_read_requests_and_responses(spark, data_dir))


def fetch_concurrency_report(
    spark: SparkSession, data_dir: str, timeout_seconds: float = 10
) -> DataFrame:
    """Report failures and throttling by number of in-flight requests, to help choose a safe concurrency limit."""
    return aggregate_outcomes_by_concurrency(
        *_read_requests_and_responses(spark, data_dir), timeout_seconds
    )


def _read_requests_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_requests"), read_table(
        spark, data_dir, "api_responses"
    )


RUN_REPORT_SQL = f"""
WITH {sql.RESPONSES_CTE},
runs AS (SELECT *, {sql.utc_date("started_at")} AS run_date FROM ingest_runs),
calendar AS (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM runs)
SELECT run_date, count(DISTINCT run_id) AS runs, count(*) FILTER (run_type = 'scheduled') = 0 AS missed,
    count(request_id) AS requests, count(request_id) - count(finished_at) AS unanswered,
    count(*) FILTER (reason IN ('transport_error', 'http_error')) AS failed, count(reason) - failed AS unusable,
    count(finished_at) - count(reason) AS accepted, accepted / nullif(requests, 0) AS accept_rate
FROM calendar LEFT JOIN runs USING (run_date) LEFT JOIN api_requests USING (run_id)
    LEFT JOIN judged_responses USING (request_id)
GROUP BY run_date
"""

FAILURE_STREAKS_SQL = f"""
WITH attempts AS (
    SELECT *, {sql.FETCH_FAILED} AS failed,
        row_number() OVER (PARTITION BY run_id ORDER BY requested_at, request_id) AS place,
        place - row_number() OVER (PARTITION BY run_id, failed ORDER BY requested_at, request_id) AS streak
    FROM api_requests LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id))
SELECT run_id, arg_min(request_id, place) AS first_request_id, arg_max(request_id, place) AS last_request_id,
    min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS failures,
    count(*) FILTER (status = 429) AS throttled
FROM attempts WHERE failed GROUP BY run_id, streak
"""

OUTCOMES_BY_CONCURRENCY_SQL = f"""
WITH spans AS (
    SELECT *, regexp_extract(url, '{_HOST_PATTERN}', 1) AS host, {sql.FETCH_FAILED} AS failed, epoch_us(requested_at) AS began,
        greatest(coalesce(epoch_us(finished_at), began + 10000000), began + 1) AS ended
    FROM api_requests LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id)),
loads AS (
    SELECT *, (SELECT count(*) FROM spans AS o WHERE o.host = s.host AND o.began <= s.began AND s.began < o.ended)
        AS in_flight
    FROM spans AS s)
SELECT host, in_flight, count(*) AS requests, count(*) FILTER (failed) AS failures,
    count(*) FILTER (status = 429) AS throttled, failures / requests AS failure_rate
FROM loads GROUP BY host, in_flight
"""
