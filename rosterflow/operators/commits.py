"""Match messages to a consumer's offset commits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.ordered import running_min, scan_slices, slice_by_offset
from rosterflow.schema import POSITION_KEY
from rosterflow.storage import materialize


def get_completed_ranges(commits: DataFrame) -> DataFrame:
    """Return the offset ranges of completed batches."""
    return commits.where(F.col("committed_at").isNotNull())


def with_commit_time(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Deduplicate a topic's messages and add ``committed_at``: when a commit first covered the offset, or null.

    This is an as-of join. Commits are interleaved with the messages at their last offset, and the earliest commit time
    is propagated backwards, so the cost does not depend on how many commits follow a message.
    """
    message_struct = F.struct(
        *(name for name in messages.columns if name not in POSITION_KEY)
    ).alias("message")
    commit_markers = get_completed_ranges(commits).select(
        "msg_partition", (F.col("end_offset") - 1).alias("msg_offset"), "committed_at"
    )
    offsets = materialize(
        messages.select(*POSITION_KEY, message_struct)
        .unionByName(commit_markers, allowMissingColumns=True)
        .groupBy("msg_offset", "msg_partition")
        .agg(
            F.first("message", ignorenulls=True).alias("message"),
            F.min("committed_at").alias("marked_at"),
        ),
        "offsets",
    )
    sliced = slice_by_offset(offsets, backwards=True)
    return (
        scan_slices(
            sliced, ["msg_partition"], committed_at=running_min(F.col("marked_at"))
        )
        .where(F.isnotnull("message"))
        .select(*POSITION_KEY, "message.*", "committed_at")
    )
