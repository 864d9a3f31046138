"""Consume topic messages into a table with one row per user id."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow import crosscheck as sql
from rosterflow.operators.messages import (
    DEAD_LETTER_COLUMNS,
    accept_tombstones,
    decode_payloads,
    validate_messages,
    message_version,
)
from rosterflow.operators.routing import accepted, log_outcomes, rejected
from rosterflow.schema import (
    MESSAGE_COLUMNS,
    POSITION_KEY,
    POSITION_COLUMNS,
    USER_FIELDS,
    USER_TABLE_NAME,
    text_columns,
)
from rosterflow.session import cached
from rosterflow.sinks.journal import Journal
from rosterflow.sinks.keyed import KeyedTable, UpsertTable
from rosterflow.sources.files import read_parquet
from rosterflow.sources.recorded import read_table, stream_user_messages
from rosterflow.sources.topics import Topic
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner
from rosterflow.workspace import Workspace


@dataclass(frozen=True)
class Consumer:
    """Upserts valid messages into ``table`` and routes invalid ones to ``quarantine`` so they cannot fail the stream.

    The table's columns determine which payload fields are decoded. Rows are versioned by message timestamp, partition
    and offset, so writes are idempotent and independent of arrival order.

    ``apply_deletions`` applies tombstones and requires a ``KeyedTable``. Deletes are also versioned, so an older
    message cannot restore a deleted row.
    """

    table: UpsertTable
    quarantine: Journal
    apply_deletions: bool = False

    def __post_init__(self) -> None:
        if self.apply_deletions and not isinstance(self.table, KeyedTable):
            raise ValueError("Deletions need a KeyedTable.")

    def run(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Create the table if it does not exist, then consume a stream of messages."""
        self.table.ensure()
        return runner.run(messages, self.write)

    def write(self, messages: DataFrame, batch_id: int = 0) -> None:
        """Write one batch, reading and parsing each payload once."""
        with self.written(messages):
            pass

    @contextmanager
    def written(self, messages: DataFrame) -> Iterator[DataFrame]:
        """Write one batch and yield its cached validation results, so the caller does not have to reread the source."""
        fields = [
            name
            for name in self.table.columns
            if name != "id" and name not in MESSAGE_COLUMNS
        ]
        validated_df = validate_messages(messages, fields)
        if self.apply_deletions:
            validated_df = accept_tombstones(validated_df)
        # Only dead letters need the raw key and value; nulling them for valid rows halves the cache size.
        raw_columns = {
            name: F.when(F.col("reason").isNotNull(), F.col(name))
            for name in ("msg_key", "msg_value")
        }
        with cached(validated_df.withColumns(raw_columns)) as batch:
            self.quarantine.append(rejected(batch))
            if self.apply_deletions:
                self.table.upsert(
                    accepted(batch), message_version(), deleted=F.col("deletes")
                )
            else:
                self.table.upsert(accepted(batch), message_version())
            log_outcomes(batch, "Messages")
            yield batch


def consume_users_to_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
    table_name: str = USER_TABLE_NAME,
) -> DataFrame:
    """Consume the user topic from the earliest offset into an empty user table and return the users.

    This run's table is registered as ``table_name`` for later queries.
    """
    workspace = Workspace(spark, "consume_users_to_table", work_dir)
    consumer = Consumer(workspace.table().show_as(table_name), workspace.dead_letters())
    consumer.run(stream_user_messages(spark, data_dir, source), workspace.runner(pace))
    return consumer.table.read()


def apply_tombstones(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the topic's upserts and deletes to the stored users and return the remaining users."""
    workspace = Workspace(spark, "apply_tombstones", work_dir)
    table = workspace.restored_table(read_table(spark, data_dir, "stored_users"))
    consumer = Consumer(table, workspace.dead_letters(), apply_deletions=True)
    consumer.run(stream_user_messages(spark, data_dir, source), workspace.runner(pace))
    return table.read()


def decode_messages(
    spark: SparkSession,
    data_dir: str,
    fields: tuple[str, ...] = USER_FIELDS,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream every user message, even if malformed, into a table of partition, offset and decoded ``fields``."""
    workspace = Workspace(spark, "decode_messages", work_dir)
    decoded_df = decode_payloads(
        stream_user_messages(spark, data_dir, source), fields
    ).select(*POSITION_KEY, *fields)
    workspace.runner(pace).append_to(decoded_df, workspace.path("decoded"))
    return read_parquet(
        spark, workspace.path("decoded"), POSITION_COLUMNS | text_columns(fields)
    )


def message_rejects(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Route invalid messages to a dead-letter table and return them with their rejection reasons."""
    workspace = Workspace(spark, "message_rejects", work_dir)
    dead_letters = workspace.dead_letters()
    rejects = rejected(
        validate_messages(stream_user_messages(spark, data_dir, source), fields=())
    ).select(*DEAD_LETTER_COLUMNS)
    workspace.runner(pace).run(rejects, lambda batch, _: dead_letters.append(batch))
    payload_size = F.octet_length("msg_value").cast("bigint").alias("payload_bytes")
    return dead_letters.read().select(
        *POSITION_KEY, "msg_timestamp", "reason", "raw_id", payload_size
    )


LATEST_USERS_SQL = f"WITH {sql.MESSAGES_CTE} SELECT {sql.USER_COLUMNS_SQL} FROM latest"

SURVIVING_USERS_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.WRITES_CTE}
SELECT {sql.USER_COLUMNS_SQL} FROM last_writes WHERE NOT deletes
UNION ALL
SELECT {sql.USER_COLUMNS_SQL} FROM stored_users ANTI JOIN last_writes USING (id)
"""

DECODED_MESSAGES_SQL = f"""
WITH records AS (
    SELECT *, decode(msg_value, 'replace') AS payload, CASE WHEN {sql.is_json_object("payload")} THEN payload END AS record
    FROM topic_messages WHERE topic = 'users_created')
SELECT msg_partition, msg_offset, {sql.render_for_fields("record ->> '{0}' AS {0}", USER_FIELDS)} FROM records
"""

REJECTED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT msg_partition, msg_offset, msg_timestamp, reason,
    CASE WHEN reason = 'invalid_key' THEN record ->> 'id' END AS raw_id, octet_length(msg_value) AS payload_bytes
FROM judged_messages WHERE reason IS NOT NULL
"""
