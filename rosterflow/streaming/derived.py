"""Incrementally maintain tables derived from the user table, where an update must retract the user's previous entry.

Previous values are kept in streaming state, so no batch scans the user table. Output depends only on the current and
earlier batches, so writes are idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow import crosscheck as sql
from rosterflow.functions.addresses import country_of
from rosterflow.functions.contacts import email_key
from rosterflow.operators.messages import message_version, get_valid_messages
from rosterflow.schema import USER_FIELDS, text_columns
from rosterflow.sinks.keyed import VERSION, KeyedTable, batch_version
from rosterflow.sources.recorded import read_table, stream_user_messages
from rosterflow.sources.topics import Topic
from rosterflow.storage import run_once
from rosterflow.streaming.memory import (
    union_decisions_and_rows,
    chosen_rows,
    emit_latest_updates,
)
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner
from rosterflow.workspace import Workspace

GROUP = ("country", "gender")
COUNT_COLUMNS = text_columns(GROUP) | {"users": "bigint"}
LOOKUP_KEY = ("email_key", "id")
LOOKUP_COLUMNS = text_columns([*LOOKUP_KEY, "username"])


def count_groups(
    messages: DataFrame, counts: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the current number of users per country and gender in ``counts``."""

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        increment = F.struct(*GROUP, F.lit(1).alias("change"))
        decrement = F.when(
            F.isnotnull("old"),
            F.struct("old.country", "old.gender", F.lit(-1).alias("change")),
        )
        updated_counts = (
            changes.select(F.inline(F.array_compact(F.array(increment, decrement))))
            .unionByName(
                counts.current(before=version).select(*COUNT_COLUMNS),
                allowMissingColumns=True,
            )
            .groupBy(*GROUP)
            .agg(
                F.sum(F.coalesce("users", "change")).alias("users"),
                F.sum("change").alias("change"),
            )
            .where(F.col("change") != 0)
        )
        counts.upsert(updated_counts, version, deleted=F.col("users") == 0, unique=True)

    users = get_valid_messages(messages, ["address", "gender"]).withColumn(
        "country", country_of(F.col("address"))
    )
    return runner.run(emit_latest_updates(users, GROUP), write_batch, "update")


@dataclass(frozen=True)
class EmailIndex:
    """Maintains ``users`` together with ``lookup``, a secondary index from email to user id and username."""

    users: KeyedTable
    lookup: KeyedTable

    def run(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Backfill the index on the first run, then apply the stream. The tables must have no other writer."""
        normalized_email = email_key(F.col("email"))
        stored_users = self.users.current().withColumns(
            {"email_key": normalized_email, "sent": F.col(VERSION)}
        )
        initial_entries = stored_users.where(F.isnotnull("email_key"))
        run_once(
            self.users.spark,
            f"{runner.checkpoint}/indexed",
            lambda: self._enter(initial_entries),
        )

        emails = get_valid_messages(messages, ["email"]).withColumn(
            "email_key", normalized_email
        )
        changes = emit_latest_updates(
            emails,
            ["email_key"],
            runner.seed(stored_users.select("id", "sent", "email_key")),
        )
        incoming_users = get_valid_messages(messages).select(
            *USER_FIELDS, message_version().alias("sent")
        )
        return runner.run(
            union_decisions_and_rows(changes, incoming_users), self._write, "update"
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with chosen_rows(batch, ["id", "sent"]) as changes:
            affected_keys = F.array_distinct(
                F.array_compact(F.array("email_key", "old.email_key"))
            )
            self._enter(changes.withColumn("email_key", F.explode(affected_keys)))
            self.users.upsert(changes, F.col("sent"), unique=True)

    def _enter(self, entries: DataFrame) -> None:
        is_stale = ~F.col("email_key").eqNullSafe(email_key(F.col("email")))
        self.lookup.upsert(entries, F.col("sent"), deleted=is_stale, unique=True)


def stream_users_per_country(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live user counts per country and gender as updates move users between groups."""
    workspace = Workspace(spark, "stream_users_per_country", work_dir)
    counts = workspace.table("users_per_country", COUNT_COLUMNS, GROUP)
    count_groups(
        stream_user_messages(spark, data_dir, source), counts, workspace.runner(pace)
    )
    return counts.read()


def stream_email_lookup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an email lookup table from the stored users and the stream that updates the user table."""
    workspace = Workspace(spark, "stream_email_lookup", work_dir)
    users = workspace.restored_table(read_table(spark, data_dir, "stored_users"))
    index = EmailIndex(
        users,
        workspace.table(
            "users_by_email", LOOKUP_COLUMNS, LOOKUP_KEY, bucket_by=["email_key"]
        ),
    )
    index.run(stream_user_messages(spark, data_dir, source), workspace.runner(pace))
    return index.lookup.read()


USERS_PER_COUNTRY_SQL = f"""
WITH {sql.MESSAGES_CTE} SELECT {sql.COUNTRY_EXPR} AS country, gender, count(*) AS users FROM latest GROUP BY ALL
"""

EMAIL_LOOKUP_SQL = f"""
WITH {sql.MESSAGES_CTE},
users AS (
    SELECT id, email, username FROM latest
    UNION ALL
    SELECT id, email, username FROM stored_users ANTI JOIN latest USING (id))
SELECT lower(trim(email, ' ')) AS email_key, id, username FROM users WHERE contains(email, '@')
"""
