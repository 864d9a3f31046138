"""Jobs that merge or compare the topic with the stored users: partial updates, replay onto a backup, and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.operators.messages import get_latest_messages
from rosterflow.operators.patches import build_field_patches, apply_field_patches
from rosterflow.schema import DATA_FIELDS
from rosterflow.sinks.keyed import VERSION, KeyedTable, version_after
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.workspace import Workspace


def apply_patches(table: KeyedTable, messages: DataFrame) -> None:
    """Merge messages into the table field by field, regardless of the stored row's version."""
    merged = apply_field_patches(build_field_patches(messages), table.current())
    table.upsert(merged, version_after(F.greatest("sent", VERSION)), unique=True)


def merge_if_newer(stored_users: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert each id's latest message if the stored row is missing or older. Return all users with the ``action`` taken."""
    stored_row = F.col("stored")
    topic_row = F.col("sent")
    action = (
        F.when(topic_row.isNull(), "untouched")
        .when(stored_row.isNull(), "inserted")
        .when(topic_row["written_at"] > stored_row["written_at"], "updated")
        .otherwise("skipped")
    )
    latest_row = F.when(action.isin("inserted", "updated"), topic_row).otherwise(
        stored_row
    )
    merged = _join_latest_messages(stored_users, messages).select(
        "id", latest_row.alias("winner"), action.alias("action")
    )
    return merged.select("id", "winner.*", "action")


def reconcile(stored_users: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each id's stored row with its latest message, and report the result and any differing fields."""
    stored_row = F.col("stored")
    topic_row = F.col("sent")
    diff_fields = F.concat_ws(
        ",",
        *(
            F.when(~stored_row[field].eqNullSafe(topic_row[field]), field)
            for field in DATA_FIELDS
        ),
    )
    status = (
        F.when(stored_row.isNull(), "only_in_topic")
        .when(topic_row.isNull(), "only_in_table")
        .when(diff_fields == "", "equal")
        .otherwise("different")
    )
    compared = _join_latest_messages(stored_users, messages).withColumn(
        "finding", status
    )
    return compared.select(
        "id",
        "finding",
        F.when(F.col("finding") == "different", diff_fields).alias("differing_fields"),
    )


def _join_latest_messages(stored_users: DataFrame, messages: DataFrame) -> DataFrame:
    topic_row = F.struct(
        *DATA_FIELDS, F.col("msg_timestamp").alias("written_at")
    ).alias("sent")
    stored_rows = stored_users.select(
        "id", F.struct(*DATA_FIELDS, "written_at").alias("stored")
    )
    return stored_rows.join(
        get_latest_messages(messages).select("id", topic_row), "id", "full"
    )


def merge_partial_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the topic to the stored users as partial updates, preserving any fields that a message omits."""
    workspace = Workspace(spark, "merge_partial_updates", work_dir)
    table = workspace.restored_table(read_table(spark, data_dir, "stored_users"))
    apply_patches(table, open_user_topic(spark, data_dir).read())
    return table.read()


def merge_newer_only(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the topic onto the backup without letting old messages overwrite newer rows, and write the result."""
    merged = merge_if_newer(
        read_table(spark, data_dir, "stored_users"),
        open_user_topic(spark, data_dir).read(),
    )
    return Workspace(spark, "merge_newer_only", work_dir).save(merged, "merged_users")


def reconcile_topic_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored users against the topic's latest message for each id."""
    return reconcile(
        read_table(spark, data_dir, "stored_users"),
        open_user_topic(spark, data_dir).read(),
    )


_LATEST_FIELD_TEMPLATE = (
    "first([{0}] ORDER BY "
    + sql.NEWEST_FIRST
    + ") FILTER (json_exists(record, '$.{0}')) AS {0}"
)
PATCHED_USERS_SQL = f"""
WITH {sql.MESSAGES_CTE}, patches AS (SELECT id, {sql.render_for_fields(_LATEST_FIELD_TEMPLATE)} FROM valid GROUP BY id)
SELECT id, {sql.render_for_fields("if(p.{0} IS NULL, s.{0}, p.{0}[1]) AS {0}")}
FROM stored_users AS s FULL JOIN patches AS p USING (id)
"""

NEWER_ONLY_MERGE_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT id, {sql.render_for_fields("if(s.id IS NULL OR msg_timestamp > s.written_at, m.{0}, s.{0}) AS {0}")},
    greatest(s.written_at, msg_timestamp) AS written_at,
    CASE WHEN m.id IS NULL THEN 'untouched' WHEN s.id IS NULL THEN 'inserted'
         WHEN msg_timestamp > s.written_at THEN 'updated' ELSE 'skipped' END AS action
FROM stored_users AS s FULL JOIN latest AS m USING (id)
"""

RECONCILIATION_SQL = f"""
WITH {sql.MESSAGES_CTE},
compared AS (
    SELECT id, concat_ws(',', {sql.render_for_fields("if(s.{0} IS DISTINCT FROM m.{0}, '{0}', NULL)")}) AS unequal,
        CASE WHEN s.id IS NULL THEN 'only_in_topic' WHEN m.id IS NULL THEN 'only_in_table'
             WHEN unequal = '' THEN 'equal' ELSE 'different' END AS finding
    FROM stored_users AS s FULL JOIN latest AS m USING (id))
SELECT id, finding, if(finding = 'different', unequal, NULL) AS differing_fields FROM compared
"""
