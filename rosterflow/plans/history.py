"""Jobs that rebuild user history from the topic, since the keyed table does not retain earlier states."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.operators.messages import (
    deduplicate_messages,
    message_version,
    get_valid_messages,
)
from rosterflow.operators.ordered import (
    lead,
    lag,
    running_count,
    scan_slices,
    slice_by_sample,
)
from rosterflow.schema import DATA_FIELDS, MESSAGE_ORDER, POSITION_KEY
from rosterflow.sources.recorded import open_user_topic
from rosterflow.workspace import Workspace

DEFAULT_AS_OF = datetime(2024, 3, 16, tzinfo=UTC)


def get_users_as_of(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's latest state at ``as_of``, with its message timestamp and the count of later messages."""
    within_cutoff = F.col("msg_timestamp") <= F.lit(as_of)
    # Messages after the cutoff are only counted, so null their fields to reduce shuffle size.
    state = F.when(
        within_cutoff,
        F.struct(*DATA_FIELDS, F.col("msg_timestamp").alias("version_at")),
    )
    return (
        deduplicate_messages(
            get_valid_messages(messages).select(
                "id", *MESSAGE_ORDER, state.alias("state")
            )
        )
        .groupBy("id")
        .agg(
            F.max_by("state", F.when(within_cutoff, message_version())).alias("state"),
            F.count_if(~within_cutoff).alias("later_messages"),
        )
        .where(F.col("state").isNotNull())
        .select("id", "state.*", "later_messages")
    )


def detect_state_changes(messages: DataFrame) -> DataFrame:
    """Return valid messages whose ``state`` differs from the previous one (``before``, null for an id's first message).

    A duplicate delivery sorts next to its original and has the same state, so it is dropped without an extra shuffle.
    """
    states = get_valid_messages(messages).select(
        "id", *MESSAGE_ORDER, F.struct(*DATA_FIELDS).alias("state")
    )
    with_previous = scan_slices(
        slice_by_sample(states, "id", message_version()),
        ["id"],
        before=lag(F.col("state")),
    )
    return with_previous.where(~F.col("state").eqNullSafe(F.col("before")))


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per user state, with a version number and validity interval."""
    versions = scan_slices(
        detect_state_changes(messages).drop("before"),
        ["id"],
        version_no=running_count(F.lit(True)),
        valid_to=lead(F.col("msg_timestamp")),
    )
    valid_from = F.col("msg_timestamp").alias("valid_from")
    is_current = F.isnull("valid_to").alias("is_current")
    return versions.select(
        "id", "version_no", "state.*", valid_from, "valid_to", is_current
    )


def build_change_feed(messages: DataFrame) -> DataFrame:
    """Return one row for each field changed by a message, with its old and new values."""
    field_changes = (
        F.struct(
            F.lit(field).alias("field_name"),
            F.col("before")[field].alias("old_value"),
            F.col("state")[field].alias("new_value"),
        )
        for field in DATA_FIELDS
    )
    return (
        detect_state_changes(messages)
        .where(F.col("before").isNotNull())
        .select(
            "id",
            *POSITION_KEY,
            F.col("msg_timestamp").alias("changed_at"),
            F.inline(F.array(*field_changes)),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def restore_table_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Replay the topic up to ``as_of`` into a separate user table, e.g. to recover the state before a bad release."""
    restored = get_users_as_of(open_user_topic(spark, data_dir).read(), as_of)
    return Workspace(spark, "restore_table_as_of", work_dir).save(
        restored, "restored_users"
    )


def user_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the history table: every version of every user, with validity intervals."""
    history = build_version_history(open_user_topic(spark, data_dir).read())
    return Workspace(spark, "user_version_history", work_dir).save(history, "history")


def user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the topic's full-row upserts into a field-level change feed."""
    return build_change_feed(open_user_topic(spark, data_dir).read())


USERS_AS_OF_SQL = f"""
WITH {sql.MESSAGES_CTE},
marked AS (
    SELECT *, msg_timestamp > TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat()}' AS later,
        count(*) FILTER (later) OVER (PARTITION BY id) AS later_messages
    FROM valid)
SELECT {sql.USER_COLUMNS_SQL}, msg_timestamp AS version_at, later_messages FROM marked WHERE NOT later
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1
"""

VERSION_HISTORY_SQL = f"""
WITH {sql.MESSAGES_CTE},
openers AS (
    SELECT * FROM valid
    QUALIFY [{sql.DATA_COLUMNS_SQL}] IS DISTINCT FROM lag([{sql.DATA_COLUMNS_SQL}]) OVER (PARTITION BY id ORDER BY {sql.OLDEST_FIRST}))
SELECT id, row_number() OVER in_order AS version_no, {sql.DATA_COLUMNS_SQL}, msg_timestamp AS valid_from,
    lead(msg_timestamp) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM openers WINDOW in_order AS (PARTITION BY id ORDER BY {sql.OLDEST_FIRST})
"""

CHANGE_FEED_SQL = f"""
WITH {sql.MESSAGES_CTE},
paired AS (SELECT *, lag([{sql.DATA_COLUMNS_SQL}]) OVER (PARTITION BY id ORDER BY {sql.OLDEST_FIRST}) AS earlier FROM valid),
fields AS (
    SELECT id, msg_partition, msg_offset, msg_timestamp AS changed_at, unnest([{sql.render_for_fields("'{0}'")}]) AS field_name,
        unnest(earlier) AS old_value, unnest([{sql.DATA_COLUMNS_SQL}]) AS new_value
    FROM paired WHERE earlier IS NOT NULL)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
"""
