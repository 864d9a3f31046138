"""Audits of a consumer's commit history: consumer lag, pauses and commit latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    period_index,
    utc_epoch_day,
)
from rosterflow.operators.commits import get_completed_ranges, with_commit_time
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.messages import payload_bytes
from rosterflow.operators.ranges import aggregate_blocks, get_covering_blocks
from rosterflow.schema import MESSAGE_ORDER, POSITION_KEY
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.storage import materialize

RETENTION_HOURS = (1, 6, 24, 72, 168)


def compute_daily_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each partition's committed offset and message backlog at the end of each UTC day.

    A message is pending from the day it was sent until the first day a commit passes its offset. Messages are first
    counted per pending interval, so only the few intervals, not the messages, are exploded into days.
    """
    daily_commits = materialize(
        get_completed_ranges(commits)
        .groupBy("msg_partition", utc_epoch_day(F.col("committed_at")).alias("day"))
        .agg(F.max("end_offset").alias("end_offset"))
        .groupBy("msg_partition")
        .agg(F.collect_list(F.struct("day", "end_offset")).alias("commits")),
        "daily-commits",
    )
    covering_commits = F.filter(
        "commits", lambda commit: commit["end_offset"] > F.col("msg_offset")
    )
    sent_day = utc_epoch_day(F.col("msg_timestamp")).alias("sent")
    commit_day = F.array_min(covering_commits["day"]).alias("read")
    distinct_messages = messages.select(*MESSAGE_ORDER).distinct()
    pending_intervals = materialize(
        lookup_join(
            distinct_messages,
            daily_commits,
            ["msg_partition"],
            "left",
            spread_by="msg_offset",
        )
        .groupBy("msg_partition", sent_day, commit_day)
        .agg(F.count("*").alias("messages"), F.min("msg_timestamp").alias("oldest")),
        "waits",
    )

    first_day, last_day = (
        F.lit(day).cast("int")
        for day in pending_intervals.agg(F.min("sent"), F.max("sent")).first()
    )
    last_pending_day = F.least(F.col("read") - 1, last_day)
    daily_backlog = (
        pending_intervals.where(F.col("sent") <= last_pending_day)
        .withColumn("day", F.explode(F.sequence("sent", last_pending_day)))
        .groupBy("msg_partition", "day")
        .agg(
            F.sum("messages").alias("waiting"),
            F.min("oldest").alias("oldest_waiting_at"),
        )
    )
    commits_to_date = F.filter("commits", lambda commit: commit["day"] <= F.col("day"))
    return (
        pending_intervals.select("msg_partition")
        .distinct()
        .join(daily_commits, "msg_partition", "left")
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .select(
            "msg_partition",
            "day",
            F.array_max(commits_to_date["end_offset"]).alias("committed_offset"),
        )
        .join(daily_backlog, ["msg_partition", "day"], "left")
        .select(
            F.date_from_unix_date("day").alias("lag_date"),
            "msg_partition",
            "committed_offset",
            F.coalesce("waiting", F.lit(0)).alias("waiting"),
            "oldest_waiting_at",
        )
    )


def compute_commit_delays(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each completed batch's message count, payload bytes, and mean and max send-to-commit delay in seconds."""
    message_metrics = messages.select(
        *POSITION_KEY,
        F.unix_micros("msg_timestamp").alias("sent"),
        payload_bytes().alias("size"),
    )
    blocks = aggregate_blocks(
        message_metrics.distinct(),
        "msg_partition",
        F.col("msg_offset"),
        messages=(F.sum, F.lit(1)),
        payload_bytes=(F.sum, F.col("size")),
        sent_total=(F.sum, F.col("sent").cast("decimal(38, 0)")),
        first_sent=(F.min, F.col("sent")),
    )
    commit_micros = F.unix_micros("committed_at")
    total_delay = F.sum(
        commit_micros.cast("decimal(19, 0)") * F.col("messages") - F.col("sent_total")
    ).cast("double")
    return (
        get_completed_ranges(commits)
        .withColumn(
            "block",
            F.explode_outer(
                get_covering_blocks(F.col("start_offset"), F.col("end_offset"))
            ),
        )
        .join(blocks, ["msg_partition", "block"], "left")
        .groupBy("batch_id")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("messages", "payload_bytes")
            ),
            (total_delay / F.sum("messages") / MICROS_PER_SECOND).alias("mean_delay_s"),
            (F.max(commit_micros - F.col("first_sent")) / MICROS_PER_SECOND).alias(
                "max_delay_s"
            ),
        )
    )


def pauses(
    messages: DataFrame, commits: DataFrame, longer_than_seconds: int
) -> DataFrame:
    """Find gaps between consecutive commits that exceed ``longer_than_seconds`` and count the messages sent in each.

    Time is bucketed by the threshold. No such gap fits inside a bucket, so only each bucket's first and last commits
    are compared. Their number is bounded by the time span, and a bucket overlaps at most two gaps.
    """

    def get_time_bucket(timestamp_col: str) -> Column:
        return period_index(F.col(timestamp_col), longer_than_seconds)

    commits_by_bucket = get_completed_ranges(commits).groupBy(
        get_time_bucket("committed_at").alias("slot")
    )
    gap_micros = micros_between(F.col("paused_at"), F.col("resumed_at"))
    gaps = materialize(
        commits_by_bucket.agg(
            F.min("committed_at").alias("resumed_at"),
            F.max("committed_at").alias("last"),
        )
        .select(
            F.lag("last").over(Window.orderBy("slot")).alias("paused_at"), "resumed_at"
        )
        .where(gap_micros > longer_than_seconds * MICROS_PER_SECOND),
        "pauses",
    )
    bucketed_messages = (
        messages.select(*MESSAGE_ORDER)
        .distinct()
        .withColumn("slot", get_time_bucket("msg_timestamp"))
    )
    bucketed_gaps = gaps.withColumn(
        "slot",
        F.explode(
            F.sequence(get_time_bucket("paused_at"), get_time_bucket("resumed_at"))
        ),
    )
    backlogs = (
        lookup_join(bucketed_messages, bucketed_gaps, ["slot"], spread_by="msg_offset")
        .where(
            (F.col("paused_at") < F.col("msg_timestamp"))
            & (F.col("msg_timestamp") <= F.col("resumed_at"))
        )
        .groupBy("paused_at")
        .agg(F.count("*").alias("messages"))
    )
    gap_durations = gaps.withColumn("seconds", gap_micros / MICROS_PER_SECOND)
    return gap_durations.join(backlogs, "paused_at", "left").fillna({"messages": 0})


def compute_retention_losses(
    messages: DataFrame, commits: DataFrame, retention_hours: Sequence[int]
) -> DataFrame:
    """Count the messages that would have expired before being committed, per partition and retention period.

    ``read_too_late`` counts messages committed after the retention period had elapsed. ``expired_unread`` counts
    uncommitted messages that were older than the retention period when the topic's latest message was sent.
    """
    sent_micros = F.unix_micros("msg_timestamp")
    latest_sent_micros = F.lit(messages.agg(F.max(sent_micros)).first()[0])
    age_micros = (
        F.coalesce(F.unix_micros("committed_at"), latest_sent_micros) - sent_micros
    )

    def count_losses(hours: int) -> Column:
        is_expired = age_micros > hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        return F.struct(
            F.lit(hours).alias("retention_hours"),
            F.count("*").alias("messages"),
            F.count_if(is_expired & F.isnotnull("committed_at")).alias("read_too_late"),
            F.count_if(is_expired & F.isnull("committed_at")).alias("expired_unread"),
        )

    return (
        with_commit_time(messages.select(*MESSAGE_ORDER), commits)
        .groupBy("msg_partition")
        .agg(F.array(*map(count_losses, retention_hours)).alias("losses"))
        .select("msg_partition", F.inline("losses"))
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day consumer lag for each partition of the user topic."""
    return compute_daily_lag(
        open_user_topic(spark, data_dir).read(),
        read_table(spark, data_dir, "consumer_commits"),
    )


def commit_delay_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and commit latency of each consumer batch."""
    return compute_commit_delays(
        open_user_topic(spark, data_dir).read(),
        read_table(spark, data_dir, "consumer_commits"),
    )


def consumer_pauses(
    spark: SparkSession, data_dir: str, longer_than_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find periods with no consumer commits and the backlog that accumulated during each."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return pauses(open_user_topic(spark, data_dir).read(), commits, longer_than_seconds)


def retention_loss_audit(
    spark: SparkSession,
    data_dir: str,
    retention_hours: tuple[int, ...] = RETENTION_HOURS,
) -> DataFrame:
    """Report how many messages the consumer would have lost under each retention period, to help choose a safe one."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return compute_retention_losses(
        open_user_topic(spark, data_dir).read(), commits, retention_hours
    )


RETENTION_LOSSES_SQL = f"""
WITH {sql.MESSAGES_CTE},
waits AS (
    SELECT msg_partition, msg_timestamp, unnest({list(RETENTION_HOURS)}) AS retention_hours, (
        SELECT min(c.committed_at) FROM consumer_commits AS c
        WHERE c.msg_partition = m.msg_partition AND c.end_offset > m.msg_offset) AS read_at
    FROM delivered AS m),
expiries AS (
    SELECT *, msg_timestamp + to_hours(retention_hours) AS expiry, max(msg_timestamp) OVER () AS now FROM waits)
SELECT msg_partition, retention_hours, count(*) AS messages, count(*) FILTER (read_at > expiry) AS read_too_late,
    count(*) FILTER (read_at IS NULL AND now > expiry) AS expired_unread
FROM expiries GROUP BY ALL
"""

PAUSES_SQL = f"""
WITH {sql.MESSAGES_CTE},
gaps AS (
    SELECT lag(committed_at) OVER (ORDER BY committed_at) AS paused_at, committed_at AS resumed_at,
        (epoch_us(resumed_at) - epoch_us(paused_at)) / 1e6 AS seconds
    FROM consumer_commits WHERE committed_at IS NOT NULL)
SELECT gaps.*, count(msg_offset) AS messages
FROM gaps LEFT JOIN delivered ON msg_timestamp > paused_at AND msg_timestamp <= resumed_at
WHERE seconds > 3600 GROUP BY ALL
"""

DAILY_LAG_SQL = f"""
WITH {sql.MESSAGES_CTE},
dated AS (SELECT *, {sql.utc_date("msg_timestamp")} AS sent FROM delivered),
days AS (
    SELECT msg_partition,
        unnest((SELECT generate_series(min(sent), max(sent), INTERVAL 1 DAY) FROM dated))::DATE AS lag_date
    FROM (SELECT DISTINCT msg_partition FROM dated)),
cuts AS (
    SELECT lag_date, days.msg_partition, max(end_offset) AS committed_offset
    FROM days LEFT JOIN consumer_commits AS c
        ON c.msg_partition = days.msg_partition AND {sql.utc_date("committed_at")} <= lag_date
    GROUP BY ALL)
SELECT cuts.*, count(msg_offset) AS waiting, min(msg_timestamp) AS oldest_waiting_at
FROM cuts LEFT JOIN dated
    ON dated.msg_partition = cuts.msg_partition AND sent <= lag_date AND coalesce(committed_offset <= msg_offset, true)
GROUP BY ALL
"""

COMMIT_DELAYS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT batch_id, count(msg_offset) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    avg(epoch_us(committed_at) - epoch_us(msg_timestamp)) / 1e6 AS mean_delay_s,
    max(epoch_us(committed_at) - epoch_us(msg_timestamp)) / 1e6 AS max_delay_s
FROM consumer_commits AS c LEFT JOIN delivered AS m
    ON m.msg_partition = c.msg_partition AND msg_offset >= start_offset AND msg_offset < end_offset
WHERE committed_at IS NOT NULL GROUP BY batch_id
"""
