"""Hourly message counts finalized by per-partition watermarks, with a side table for late messages.

Spark's watermark drops late rows silently and advances only between batches, so lateness would depend on batch size.
Instead, each topic partition has its own watermark (the ``clock`` column), and an hourly window closes once that
watermark reaches the window end plus the allowed lateness (``wait``). A message advances the watermark to its
timestamp, capped at ``wait`` past each of the two preceding messages. Clock skew therefore cannot close an open window
early unless it affects three consecutive messages.

Each (partition, offset) is either counted or routed to the side table, exactly once. As long as a partition is
delivered in offset order, as brokers do, results are independent of batch boundaries and restarts. A message that
arrives in a later batch than higher offsets is checked against the watermark they set, as closed windows never reopen.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow import crosscheck as sql
from rosterflow.functions.dates import SECONDS_PER_HOUR, period_start
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.ordered import (
    OFFSET_SLICE_BITS,
    SORT_KEY_COLUMN,
    SLICE_COLUMN,
    running_max,
    scan_slices,
    slice_by_offset,
)
from rosterflow.schema import MESSAGE_COLUMNS, MESSAGE_ORDER, POSITION_KEY
from rosterflow.session import cached
from rosterflow.sinks.journal import Journal
from rosterflow.sinks.keyed import KeyedTable, batch_version
from rosterflow.sources.recorded import stream_user_messages
from rosterflow.sources.topics import Topic
from rosterflow.streaming.dedup import deduplicate_by_offset
from rosterflow.streaming.memory import union_decisions_and_rows, chosen_rows
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner
from rosterflow.workspace import Workspace

HOUR_KEY = ("hour_start", "msg_partition")
HOUR_COLUMNS = {
    "hour_start": "timestamp",
    "msg_partition": "bigint",
    "messages": "bigint",
    "late_messages": "bigint",
}
WATERMARK_COLUMNS = {
    "msg_partition": "bigint",
    "clock": "timestamp",
    "last_messages": "array<struct<msg_offset: bigint, msg_timestamp: timestamp>>",
}
LATE_MESSAGE_COLUMNS = MESSAGE_COLUMNS | {"reason": "string"}
# Number of preceding messages, within the same offset slice, that cap how far a message can advance the watermark.
WATERMARK_LOOKBACK_MESSAGES = 2


@dataclass(frozen=True)
class HourlyCutoff:
    """Maintains one topic's hourly message counts in ``hours`` and its per-partition watermarks in ``clocks``.

    Excluded messages are written to ``late`` and counted as ``late_messages``. Their reason is ``hour_closed``, or
    ``dated_ahead`` if their timestamp was more than ``wait`` ahead of processing time.
    """

    hours: KeyedTable
    clocks: KeyedTable
    late: Journal
    wait: timedelta = timedelta(minutes=10)

    def run(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Count a stream of messages, deduplicated by partition and offset."""
        deduped_df = deduplicate_by_offset(messages.select(*MESSAGE_ORDER))
        new_offsets = deduped_df.select(
            *POSITION_KEY, F.current_timestamp().alias("read_at")
        )
        return runner.run(union_decisions_and_rows(new_offsets, messages), self._write)

    def report(self) -> DataFrame:
        """Return counts per hour and partition. ``messages`` is final where ``closed`` is true."""
        joined_df = self.hours.read().join(self.clocks.read(), "msg_partition", "left")
        return joined_df.select(*HOUR_COLUMNS, self._is_closed().alias("closed"))

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        with chosen_rows(batch, ["msg_offset", "msg_partition"]) as messages:
            with cached(
                self._judge(messages, self.clocks.current(before=version))
            ) as classified_df:
                new_rows = classified_df.where(F.isnotnull("read_at"))
                self.late.append(
                    messages.join(
                        new_rows.select(*POSITION_KEY, "reason").dropna(),
                        list(POSITION_KEY),
                    )
                )
                self.hours.upsert(
                    _compute_updated_hours(
                        self.hours.current(before=version), new_rows
                    ),
                    version,
                    unique=True,
                )
                self.clocks.upsert(
                    _advance_watermarks(classified_df), version, unique=True
                )

    def _judge(self, messages: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Return the batch and its lookback messages with their watermark (``clock``) and any exclusion ``reason``."""
        lookback_rows = watermarks.select("msg_partition", F.inline("last_messages"))
        new_rows = messages.select(*MESSAGE_ORDER, "read_at")
        sliced_df = slice_by_offset(
            new_rows.unionByName(lookback_rows, allowMissingColumns=True)
        )
        slice_window = Window.partitionBy("msg_partition", SLICE_COLUMN).orderBy(
            SORT_KEY_COLUMN
        )
        caps = [
            F.lag("msg_timestamp", lag).over(slice_window) + F.lit(self.wait)
            for lag in range(1, WATERMARK_LOOKBACK_MESSAGES + 1)
        ]
        capped_df = sliced_df.withColumn(
            "vouched", F.when(caps[-1].isNotNull(), F.least("msg_timestamp", *caps))
        )
        scanned_df = scan_slices(
            capped_df, ["msg_partition"], reached=running_max(F.col("vouched"))
        )

        event_time = F.col("msg_timestamp")
        is_future_dated = event_time > F.col("read_at") + F.lit(self.wait)
        reason = F.when(is_future_dated, "dated_ahead").when(
            self._is_closed(), "hour_closed"
        )
        return (
            lookup_join(
                scanned_df,
                watermarks.select("msg_partition", "clock"),
                ["msg_partition"],
                "left",
                spread_by=SORT_KEY_COLUMN,
            )
            .withColumns(
                {
                    "clock": F.greatest("clock", "reached"),
                    "hour_start": period_start(event_time, SECONDS_PER_HOUR),
                }
            )
            .select(
                *MESSAGE_ORDER, "read_at", "clock", "hour_start", reason.alias("reason")
            )
        )

    def _is_closed(self) -> Column:
        return (
            F.col("clock")
            >= F.col("hour_start") + F.lit(timedelta(hours=1) + self.wait)
        ).eqNullSafe(True)


def _advance_watermarks(classified_df: DataFrame) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy("msg_partition").orderBy(F.desc("msg_offset"))
    )
    latest_df = classified_df.withColumn("place", recency_rank).where(
        F.col("place") <= WATERMARK_LOOKBACK_MESSAGES
    )
    last_messages = F.collect_list(F.struct("msg_offset", "msg_timestamp")).alias(
        "last_messages"
    )
    return latest_df.groupBy("msg_partition").agg(
        F.max("clock").alias("clock"), last_messages
    )


def _compute_updated_hours(
    previous_counts: DataFrame, new_rows: DataFrame
) -> DataFrame:
    filters = {"messages": F.isnull("reason"), "late_messages": F.isnotnull("reason")}
    deltas = new_rows.select(
        *HOUR_KEY,
        *(cond.cast("bigint").alias(name) for name, cond in filters.items()),
        "read_at",
    )
    combined_df = previous_counts.select(*HOUR_COLUMNS).unionByName(
        deltas, allowMissingColumns=True
    )
    sums = (F.sum(name).alias(name) for name in filters)
    totals = combined_df.groupBy(*HOUR_KEY).agg(
        *sums, F.max("read_at").alias("touched")
    )
    return totals.where(F.isnotnull("touched"))


def create_hourly_cutoff(workspace: Workspace) -> HourlyCutoff:
    """Create an ``HourlyCutoff`` with its count, watermark and late-message tables in ``workspace``."""
    return HourlyCutoff(
        workspace.table("hourly_messages", HOUR_COLUMNS, HOUR_KEY),
        workspace.table("partition_clocks", WATERMARK_COLUMNS, ["msg_partition"]),
        Journal(
            workspace.spark,
            workspace.path("late_messages"),
            LATE_MESSAGE_COLUMNS,
            POSITION_KEY,
        ),
    )


def stream_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count user messages per hour with ten minutes of allowed lateness, routing later messages to a side table."""
    workspace = Workspace(spark, "stream_late_cutoff", work_dir)
    cutoff = create_hourly_cutoff(workspace)
    cutoff.run(stream_user_messages(spark, data_dir, source), workspace.runner(pace))
    return cutoff.report()


HOURLY_CUTOFF_SQL = f"""
WITH vouched AS (
    SELECT *, if(count(*) OVER witnesses = {WATERMARK_LOOKBACK_MESSAGES},
        least(msg_timestamp, min(msg_timestamp) OVER witnesses + INTERVAL 10 MINUTES), NULL) AS vouched_at
    FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'users_created')
    WINDOW witnesses AS (
        PARTITION BY msg_partition, msg_offset >> {OFFSET_SLICE_BITS} ORDER BY msg_offset
        ROWS BETWEEN {WATERMARK_LOOKBACK_MESSAGES} PRECEDING AND 1 PRECEDING)),
timed AS (
    SELECT msg_partition, {sql.period_start("msg_timestamp", 3600)} AS hour_start,
        hour_start + INTERVAL 70 MINUTES AS closes_at,
        coalesce(max(vouched_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset) >= closes_at, false)
            OR msg_timestamp > now() + INTERVAL 10 MINUTES AS diverted,
        coalesce(max(vouched_at) OVER (PARTITION BY msg_partition) >= closes_at, false) AS ended
    FROM vouched)
SELECT hour_start, msg_partition, count(*) FILTER (NOT diverted) AS messages,
    count(*) FILTER (diverted) AS late_messages, bool_or(ended) AS closed
FROM timed GROUP BY ALL
"""
