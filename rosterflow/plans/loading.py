"""Jobs for the keyed user table: setup, batch loading, schema evolution and compaction."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.ids import id_problem
from rosterflow.operators.latest import latest_per_key
from rosterflow.operators.messages import (
    deduplicate_messages,
    message_version,
    get_valid_messages,
)
from rosterflow.operators.routing import accepted, rejected
from rosterflow.schema import (
    POSITION_COLUMNS,
    TABLE_COLUMNS,
    USER_COLUMNS,
    USER_TABLE_NAME,
)
from rosterflow.sinks.journal import Journal
from rosterflow.sinks.keyed import (
    DROPPED,
    VERSION,
    KeyedTable,
    UpsertTable,
    version_after,
)
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.workspace import Workspace


def open_rejected_import_journal(spark: SparkSession, location: str) -> Journal:
    """Open the journal of imports with a missing or invalid id, which stores the full row and the rejection reason."""
    return Journal(
        spark,
        location,
        TABLE_COLUMNS["user_imports"] | {"reason": "string"},
        ["import_seq"],
    )


def load_imports(
    imports: DataFrame, table: UpsertTable, rejected_journal: Journal
) -> None:
    """Upsert a batch of rows, superseding all earlier writes. The highest ``import_seq`` per id takes precedence."""
    validated = imports.withColumn("reason", id_problem(F.col("id")))
    rejected_journal.append(rejected(validated))
    version = F.array(F.lit(time.time_ns() // 1_000), "import_seq")
    table.upsert(accepted(validated).withColumn("id", F.lower("id")), version)


def backfill_column(table: KeyedTable, messages: DataFrame, field: str) -> None:
    """Add a string column if it is missing, and backfill it with each stored id's latest non-null message value."""
    table.add_columns({field: "string"})
    messages_with_value = get_valid_messages(messages, [field]).where(
        F.col(field).isNotNull()
    )
    values = messages_with_value.select(
        "id", F.col(field).alias("_value"), message_version().alias("_sent")
    )
    latest_values = latest_per_key(values, ["id"], F.col("_sent"))
    stale_rows = (
        table.current()
        .join(latest_values, "id")
        .where(~F.col(field).eqNullSafe(F.col("_value")))
    )
    table.upsert(
        stale_rows.withColumn(field, F.col("_value")),
        version_after(F.col(VERSION)),
        unique=True,
    )


def prepare_and_scan_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table_name: str = USER_TABLE_NAME,
) -> DataFrame:
    """Create and load the user table, rerun setup to simulate restarts, and return all users.

    One rerun uses a new session and the other requests an extra column. Setup never alters an existing table, so both
    are no-ops. Afterwards, ``table_name`` refers to this run's table.
    """
    workspace = Workspace(spark, "prepare_and_scan_table", work_dir)
    table = workspace.restored_table(
        read_table(spark, data_dir, "stored_users")
    ).show_as(table_name)
    KeyedTable(spark.newSession(), table.name, table.location).ensure()
    return (
        KeyedTable(spark, table.name, table.location, USER_COLUMNS | {"dob": "string"})
        .ensure()
        .read()
    )


def batch_insert_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the imported rows into the stored users, matching columns by name, and return the resulting table."""
    workspace = Workspace(spark, "batch_insert_users", work_dir)
    table = workspace.restored_table(read_table(spark, data_dir, "stored_users"))
    rejected_journal = open_rejected_import_journal(spark, workspace.path("refused"))
    load_imports(read_table(spark, data_dir, "user_imports"), table, rejected_journal)
    return table.read()


def add_dob_and_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add the ``dob`` column, which the consumer drops, to the stored users and backfill it by replaying the topic."""
    workspace = Workspace(spark, "add_dob_and_backfill", work_dir)
    table = workspace.restored_table(read_table(spark, data_dir, "stored_users"))
    backfill_column(table, open_user_topic(spark, data_dir).read(), "dob")
    return table.read()


def compact_user_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store every valid message as a version, compact the table, and return the rows that remain in storage."""
    columns = USER_COLUMNS | {"msg_timestamp": "timestamp"} | POSITION_COLUMNS
    table = Workspace(spark, "compact_user_versions", work_dir).table(
        "user_history", columns, keep_history=True
    )
    versions = deduplicate_messages(
        get_valid_messages(open_user_topic(spark, data_dir).read()).select(*columns)
    )
    table.upsert(versions, message_version())
    table.compact()
    return table.versions().select(*columns, F.col(DROPPED).alias("versions_dropped"))


STORED_USERS_SQL = f"SELECT {sql.USER_COLUMNS_SQL} FROM stored_users"

USERS_AFTER_IMPORT_SQL = f"""
WITH winners AS (
    SELECT * REPLACE (lower(id) AS id), NULL::VARCHAR AS picture
    FROM user_imports WHERE regexp_full_match(id, {sql.UUID_PATTERN_SQL})
    QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY import_seq DESC) = 1)
SELECT {sql.USER_COLUMNS_SQL} FROM winners
UNION ALL
SELECT {sql.USER_COLUMNS_SQL} FROM stored_users ANTI JOIN winners USING (id)
"""

USERS_WITH_DOB_SQL = f"""
WITH {sql.MESSAGES_CTE},
births AS (SELECT id, first(dob ORDER BY {sql.NEWEST_FIRST}) AS dob FROM valid WHERE dob IS NOT NULL GROUP BY id)
SELECT {sql.USER_COLUMNS_SQL}, dob FROM stored_users LEFT JOIN births USING (id)
"""

COMPACTED_USERS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT {sql.USER_COLUMNS_SQL}, {sql.OLDEST_FIRST}, versions_dropped
FROM latest JOIN (SELECT id, count(*) - 1 AS versions_dropped FROM valid GROUP BY id) USING (id)
"""
