"""A consumer for partial user updates, where each message contains only the changed fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.patches import build_field_patches
from rosterflow.schema import DATA_FIELDS
from rosterflow.sinks.keyed import KeyedTable, batch_version
from rosterflow.sources.recorded import read_table, stream_user_messages
from rosterflow.sources.topics import Topic
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner
from rosterflow.workspace import Workspace


def consume_patches(
    messages: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Apply partial updates to ``table``. This query must be the table's only writer.

    Streaming state is initialized from the table and tracks when each field was last sent. A late message therefore
    updates only the fields that no newer message has set, and no batch needs to read the table.
    """

    def write_batch(patches: DataFrame, batch_id: int) -> None:
        fields = (F.col("patch")[field]["value"].alias(field) for field in DATA_FIELDS)
        table.upsert(
            patches.where(F.size("sent") > 0).select("id", *fields),
            batch_version(batch_id),
            unique=True,
        )

    return runner.run(
        build_field_patches(messages, runner.seed(table.read())), write_batch, "update"
    )


def stream_partial_updates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply a stream of field-level updates to the stored users, handling out-of-order messages."""
    workspace = Workspace(spark, "stream_partial_updates", work_dir)
    table = workspace.restored_table(read_table(spark, data_dir, "stored_users"))
    consume_patches(
        stream_user_messages(spark, data_dir, source), table, workspace.runner(pace)
    )
    return table.read()
