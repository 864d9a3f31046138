"""Resume consumption from another consumer's last committed offsets."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow import crosscheck as sql
from rosterflow.operators.commits import get_completed_ranges
from rosterflow.operators.joins import lookup_join
from rosterflow.schema import POSITION_COLUMNS, TABLE_COLUMNS, USER_COLUMNS
from rosterflow.sinks.journal import Journal
from rosterflow.sources.recorded import read_table, stream_user_messages
from rosterflow.sources.topics import EARLIEST_OFFSET, KafkaTopic, Topic
from rosterflow.storage import materialize
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner
from rosterflow.workspace import Workspace


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset``. Uncommitted batches are ignored, so they are reprocessed."""
    return (
        get_completed_ranges(commits)
        .groupBy("msg_partition")
        .agg(F.max("end_offset").alias("next_offset"))
    )


def start_offsets(offsets: DataFrame, partitions: int) -> dict[int, int]:
    """Convert ``offsets`` to a ``KafkaTopic.start_offsets`` mapping, so the broker skips already consumed messages."""
    committed = offsets.where(F.col("msg_partition").between(0, partitions - 1)).select(
        "msg_partition", "next_offset"
    )
    return dict.fromkeys(range(partitions), EARLIEST_OFFSET) | dict(
        committed.take(partitions)
    )


def backlog(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each partition's messages at or after its committed offset, or all of them if it has no commit."""
    is_unread = F.col("next_offset").isNull() | (
        F.col("msg_offset") >= F.col("next_offset")
    )
    joined = lookup_join(
        messages, offsets, ["msg_partition"], "left", spread_by="msg_offset"
    )
    return joined.where(is_unread).select(messages.columns)


def open_commit_journal(spark: SparkSession, location: str) -> Journal:
    """Open a progress journal with the ``consumer_commits`` schema, for lag audits and resuming the next consumer."""
    return Journal(
        spark,
        location,
        TABLE_COLUMNS["consumer_commits"],
        ["batch_id", "msg_partition"],
    )


def resume_from_offsets(
    consumer: Consumer,
    messages: DataFrame,
    offsets: DataFrame,
    commits: Journal,
    runner: StreamRunner,
) -> StreamingQuery:
    """Consume the backlog starting at ``offsets``, recording each batch's completed offset ranges in ``commits``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with consumer.written(batch_df) as validated_df:
            ranges = validated_df.groupBy("msg_partition", "planned_at").agg(
                F.min("msg_offset").alias("start_offset"),
                (F.max("msg_offset") + 1).alias("end_offset"),
            )
            commits.append(
                ranges.withColumns(
                    {
                        "batch_id": F.lit(batch_id).cast("bigint"),
                        "committed_at": F.current_timestamp(),
                    }
                )
            )

    consumer.table.ensure()
    return runner.run(
        backlog(messages, offsets).withColumn("planned_at", F.current_timestamp()),
        write_batch,
    )


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    partitions: int = 0,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert only the previous consumer's backlog, and return those users with their source partition and offset.

    For a Kafka ``source``, pass the number of ``partitions`` to avoid fetching already consumed messages.
    """
    workspace = Workspace(spark, "resume_from_commits", work_dir)
    # Materialize the offsets once to avoid recomputing them in every batch.
    offsets = materialize(
        get_committed_offsets(read_table(spark, data_dir, "consumer_commits")),
        "positions",
    )
    if partitions and isinstance(source, KafkaTopic):
        source = replace(source, start_offsets=start_offsets(offsets, partitions))
    table = workspace.table(columns=USER_COLUMNS | POSITION_COLUMNS)
    resume_from_offsets(
        Consumer(table, workspace.dead_letters()),
        stream_user_messages(spark, data_dir, source),
        offsets,
        open_commit_journal(spark, workspace.path("commits")),
        workspace.runner(pace),
    )
    return table.read()


BACKLOG_USERS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT {sql.USER_COLUMNS_SQL}, msg_partition, msg_offset FROM valid
WHERE NOT EXISTS (
    SELECT 1 FROM consumer_commits AS c
    WHERE c.committed_at IS NOT NULL AND c.msg_partition = valid.msg_partition AND c.end_offset > valid.msg_offset)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1
"""
