"""User lifecycle jobs that track inserts, updates and deletes to report table growth and roll back changes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.dates import utc_date
from rosterflow.functions.jsontext import encode_json
from rosterflow.operators.messages import message_version, get_upserts_and_deletes
from rosterflow.plans.history import DEFAULT_AS_OF
from rosterflow.schema import FIELD_PATHS, MESSAGE_FIELDS, text_columns
from rosterflow.sinks.keyed import align_to_schema
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.sources.topics import Topic
from rosterflow.workspace import Workspace


def compute_daily_growth(stored_users: DataFrame, messages: DataFrame) -> DataFrame:
    """Return change counts and the end-of-day ``users`` total for each UTC day with writes.

    The table starts as ``stored_users``. An id counts at most once per day, as ``created``, ``rewritten`` or
    ``deleted``, depending on whether it existed at the start and end of that day. Writes are first reduced to one row
    per id and day, so both windows are bounded by the number of days.
    """
    msg_date = utc_date(F.col("msg_timestamp")).alias("msg_date")
    exists = F.col("exists")
    existed = F.col("existed")
    previous_exists = F.lag(exists).over(Window.partitionBy("id").orderBy("msg_date"))
    cumulative_growth = F.sum(F.col("created") - F.col("deleted")).over(
        Window.orderBy("msg_date")
    )
    return (
        get_upserts_and_deletes(messages, fields=())
        .groupBy("id", msg_date)
        .agg(F.max_by(~F.col("deletes"), message_version()).alias("exists"))
        .join(stored_users.select("id", F.lit(True).alias("stored")), "id", "left")
        .withColumn("existed", F.coalesce(previous_exists, "stored", F.lit(False)))
        .groupBy("msg_date")
        .agg(
            F.count_if(exists & ~existed).alias("created"),
            F.count_if(exists & existed).alias("rewritten"),
            F.count_if(~exists & existed).alias("deleted"),
        )
        .withColumn("users", cumulative_growth + stored_users.count())
    )


def build_rollback_writes(
    stored_users: DataFrame, messages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the ``action`` and field values that restore each changed id to its state at ``as_of``.

    ``delete`` removes a user who did not exist at the cutoff, ``recreate`` restores one who was deleted since, and
    ``revert`` undoes updates. An id with no write up to the cutoff falls back to its state in ``stored_users``.
    ``last_sent_at`` is the timestamp of the write being rolled back.
    """
    # Wrap the state in a struct to distinguish a delete (null state) from no write at all.
    write = F.struct(F.when(~F.col("deletes"), F.struct(*FIELD_PATHS)).alias("state"))
    within_cutoff = F.col("msg_timestamp") <= F.lit(as_of)
    backup = stored_users.select(
        "id",
        F.struct(*align_to_schema(stored_users, text_columns(FIELD_PATHS))).alias(
            "stored"
        ),
    )
    target_state = F.col("wanted")
    current_state = F.col("now.state")
    action = (
        F.when(target_state.isNull(), "delete")
        .when(current_state.isNull(), "recreate")
        .otherwise("revert")
    )
    return (
        get_upserts_and_deletes(messages, tuple(FIELD_PATHS))
        .groupBy("id")
        .agg(
            F.max_by(write, F.when(within_cutoff, message_version())).alias("then"),
            F.max_by(write, F.when(~within_cutoff, message_version())).alias("now"),
            F.max("msg_timestamp").alias("last_sent_at"),
        )
        .where(F.isnotnull("now"))
        .join(backup, "id", "left")
        .withColumn(
            "wanted",
            F.when(F.isnull("then"), F.col("stored")).otherwise(F.col("then.state")),
        )
        .where(~target_state.eqNullSafe(current_state))
        .select("id", action.alias("action"), "wanted.*", "last_sent_at")
    )


def daily_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of users created, rewritten and deleted on the topic, and the resulting table size."""
    return compute_daily_growth(
        read_table(spark, data_dir, "stored_users"),
        open_user_topic(spark, data_dir).read(),
    )


def roll_back_user_topic(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish and return the minimal set of compensating writes that roll running consumers back to ``as_of``.

    By default they go to a separate topic for review. Pass the user topic as ``topic`` to apply them directly.
    """
    workspace = Workspace(spark, "roll_back_user_topic", work_dir)
    source = open_user_topic(spark, data_dir)
    rollback_writes = workspace.save(
        build_rollback_writes(
            read_table(spark, data_dir, "stored_users"), source.read(), as_of
        ),
        "undo",
    )
    payload = F.when(F.col("action") != "delete", encode_json(*MESSAGE_FIELDS))
    topic = topic or workspace.topic(f"{source.name}_rollback")
    # Allow for clock skew: the write being rolled back may have a future timestamp.
    rollback_timestamp = F.greatest(
        F.current_timestamp(), F.col("last_sent_at") + F.lit(timedelta(milliseconds=1))
    )
    sent_at = F.date_trunc("millisecond", rollback_timestamp).alias("msg_timestamp")
    topic.publish(
        rollback_writes.select(
            F.col("id").alias("msg_key"), payload.alias("msg_value"), sent_at
        )
    )
    return rollback_writes.drop("last_sent_at")


DAILY_GROWTH_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.WRITES_CTE},
nights AS (
    SELECT id, {sql.utc_date("msg_timestamp")} AS msg_date, NOT deletes AS present FROM writes
    QUALIFY row_number() OVER (PARTITION BY id, msg_date ORDER BY {sql.NEWEST_FIRST}) = 1),
changes AS (
    SELECT tonight.*, coalesce(earlier.present, tonight.id IN (SELECT id FROM stored_users)) AS was_present
    FROM nights AS tonight ASOF LEFT JOIN nights AS earlier
        ON tonight.id = earlier.id AND tonight.msg_date > earlier.msg_date)
SELECT msg_date, count(*) FILTER (present AND NOT was_present) AS created,
    count(*) FILTER (present AND was_present) AS rewritten, count(*) FILTER (was_present AND NOT present) AS deleted,
    ((SELECT count(*) FROM stored_users) + sum(created - deleted) OVER (ORDER BY msg_date))::BIGINT AS users
FROM changes GROUP BY msg_date
"""


def _snapshot_sql(condition: str) -> str:
    return f"""(
    SELECT id, {sql.FLAT_COLUMNS_SQL}, [{sql.FLAT_COLUMNS_SQL}] AS state
    FROM (SELECT * FROM writes WHERE {condition} UNION ALL BY NAME SELECT *, false AS deletes FROM stored_users)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1 AND NOT deletes)"""


ROLLBACK_WRITES_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.WRITES_CTE},
wanted AS {_snapshot_sql(f"msg_timestamp <= TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat()}'")},
actual AS {_snapshot_sql("true")}
SELECT id, CASE WHEN wanted.id IS NULL THEN 'delete' WHEN actual.id IS NULL THEN 'recreate' ELSE 'revert' END AS action,
    {sql.render_for_fields("wanted.{0}", tuple(FIELD_PATHS))}
FROM wanted FULL JOIN actual USING (id) WHERE wanted.state IS DISTINCT FROM actual.state
"""
