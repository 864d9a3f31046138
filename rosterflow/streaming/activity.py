"""Per-user activity on the topic: new user detection and edit sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.dates import MICROS_PER_SECOND, micros_between
from rosterflow.operators.messages import message_version, get_valid_messages
from rosterflow.schema import MESSAGE_ORDER
from rosterflow.sources.recorded import read_table, stream_user_messages
from rosterflow.sources.topics import Topic
from rosterflow.streaming.dedup import deduplicate_by_offset
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace
from rosterflow.workspace import Workspace

SESSION_GAP_SECONDS = 30 * 60


def activity_slots(
    messages: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    max_delay: str | None = None,
) -> DataFrame:
    """Aggregate the message stream per user into tumbling windows (slots) as long as the session gap.

    All messages in a slot belong to the same session, so these aggregates are enough for sessionization. Unlike
    Spark's session windows, they can be updated by late messages, and hot keys are pre-aggregated before the shuffle.
    """
    valid_df = get_valid_messages(messages, fields=()).select("id", *MESSAGE_ORDER)
    slots_df = (
        deduplicate_by_offset(valid_df, max_delay)
        .groupBy("id", F.window("msg_timestamp", f"{gap_seconds} seconds"))
        .agg(
            F.min("msg_timestamp").alias("first_at"),
            F.max("msg_timestamp").alias("last_at"),
            F.count("*").alias("messages"),
        )
    )
    return slots_df.select(
        "id", F.col("window.start").alias("slot"), "first_at", "last_at", "messages"
    )


def sessionize(
    slots_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge adjacent slots into sessions. Slots per user are bounded by the time range, not by message volume."""
    user_window = Window.partitionBy("id").orderBy("slot")
    gap_micros = micros_between(F.lag("last_at").over(user_window), F.col("first_at"))
    return (
        slots_df.withColumn("opens", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )


def new_users(messages: DataFrame, known_users_df: DataFrame) -> DataFrame:
    """Aggregate the stream into each new user's first message, last message timestamp and message count.

    IDs in the ``known_users_df`` stream are excluded. They are kept in streaming state to avoid a per-batch lookup.
    """
    valid_df = get_valid_messages(messages, ["email", "username"]).select(
        "id", "email", "username", *MESSAGE_ORDER
    )
    first_seen_struct = F.struct(
        F.col("msg_timestamp").alias("first_seen"),
        F.col("email").alias("first_email"),
        F.col("username").alias("first_username"),
    )
    return (
        deduplicate_by_offset(valid_df)
        .unionByName(
            known_users_df.select("id", F.lit(True).alias("known")),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(
            F.min_by(first_seen_struct, message_version()).alias("first"),
            F.max("msg_timestamp").alias("last_seen"),
            F.count("*").alias("messages"),
            F.max("known").alias("known"),
        )
        .where(F.isnull("known"))
        .select("id", "first.*", "last_seen", "messages")
    )


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_delay: str | None = None,
) -> DataFrame:
    """Group each user's messages into sessions separated by more than 30 minutes of inactivity."""
    workspace = Workspace(spark, "stream_edit_sessions", work_dir)
    slots_df = activity_slots(
        stream_user_messages(spark, data_dir, source), max_delay=max_delay
    )
    table = workspace.table("activity_slots", dict(slots_df.dtypes), ["id", "slot"])
    workspace.runner(pace).maintain(slots_df, table)
    return sessionize(table.read())


def stream_new_users(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of users seen on the topic but missing from ``stored_users``, with first-seen details."""
    workspace = Workspace(spark, "stream_new_users", work_dir)
    known_users_df = workspace.runner().seed(
        read_table(spark, data_dir, "stored_users").select("id")
    )
    new_users_df = new_users(
        stream_user_messages(spark, data_dir, source), known_users_df
    )
    table = workspace.table("new_users", dict(new_users_df.dtypes))
    workspace.runner(pace).maintain(new_users_df, table)
    return table.read()


EDIT_SESSIONS_SQL = f"""
WITH {sql.MESSAGES_CTE},
marked AS (
    SELECT id, msg_timestamp,
        msg_timestamp > lag(msg_timestamp) OVER (PARTITION BY id ORDER BY msg_timestamp) + INTERVAL 30 MINUTES AS opens
    FROM valid),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY msg_timestamp) AS session FROM marked)
SELECT id, min(msg_timestamp) AS first_at, max(msg_timestamp) AS last_at, count(*) AS messages
FROM numbered GROUP BY id, session
"""

NEW_USERS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT id, min(msg_timestamp) AS first_seen, first(email ORDER BY {sql.OLDEST_FIRST}) AS first_email,
    first(username ORDER BY {sql.OLDEST_FIRST}) AS first_username, max(msg_timestamp) AS last_seen, count(*) AS messages
FROM valid ANTI JOIN stored_users USING (id) GROUP BY id
"""
