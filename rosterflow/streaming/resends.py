"""Forward a topic, dropping duplicates caused by producer retries and redelivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.messages import get_valid_messages
from rosterflow.schema import MESSAGE_ORDER, POSITION_COLUMNS
from rosterflow.sinks.journal import Journal
from rosterflow.sources.recorded import open_user_topic
from rosterflow.sources.topics import Topic
from rosterflow.streaming.memory import (
    union_decisions_and_rows,
    chosen_rows,
    emit_new_keys,
)
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner
from rosterflow.workspace import Workspace

_RECEIPT_COLUMNS = {
    "payload_sha256": "string",
    "msg_timestamp": "timestamp",
    "id": "string",
} | POSITION_COLUMNS


def open_receipt_journal(spark: SparkSession, location: str) -> Journal:
    """Open the journal that records each forwarded message with its source partition and offset."""
    return Journal(
        spark, location, _RECEIPT_COLUMNS, ["payload_sha256", "msg_timestamp"]
    )


def forward_deduplicated(
    messages: DataFrame,
    clean: Topic,
    receipts: Journal,
    runner: StreamRunner,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Deduplicate valid messages by payload bytes and timestamp, and publish them unchanged to ``clean``."""
    # A binary hash is half the size of a hex string in the shuffle and the state store.
    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    valid_df = get_valid_messages(messages, fields=()).select(
        digest, "id", *MESSAGE_ORDER, "msg_key", "msg_value"
    )
    key_cols = ["digest", "msg_timestamp"]
    keys_df = messages.select(digest, "msg_timestamp")
    new_keys = emit_new_keys(
        keys_df.withWatermark("msg_timestamp", max_delay) if max_delay else keys_df,
        key_cols,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with chosen_rows(batch_df, key_cols) as new_messages:
            clean.publish(new_messages, runner.batch_name(batch_df, batch_id))
            receipts.append(
                new_messages.withColumn("payload_sha256", F.lower(F.hex("digest")))
            )

    return runner.run(
        union_decisions_and_rows(new_keys, valid_df), write_batch, "update"
    )


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    clean: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_delay: str | None = None,
) -> DataFrame:
    """Deduplicate the user topic into the ``clean`` topic and return a receipt for each forwarded message."""
    workspace = Workspace(spark, "stream_drop_resends", work_dir)
    source = source or open_user_topic(spark, data_dir)
    receipts = open_receipt_journal(spark, workspace.path("receipts"))
    clean = clean or workspace.topic(f"{source.name}_clean")
    forward_deduplicated(
        source.stream(), clean, receipts, workspace.runner(pace), max_delay
    )
    return receipts.read()
