"""Archive raw messages beyond the broker's retention period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow import storage
from rosterflow.functions.dates import utc_date
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.operators.messages import payload_bytes
from rosterflow.schema import MESSAGE_COLUMNS, MESSAGE_DEDUP_KEY
from rosterflow.session import cached
from rosterflow.sources.files import read_parquet
from rosterflow.sources.recorded import stream_table
from rosterflow.sources.topics import Topic
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace
from rosterflow.workspace import Workspace

_PARTITION_COLUMNS = ("topic", "msg_date")
_DEDUP_KEY = list(MESSAGE_DEDUP_KEY)


@dataclass(frozen=True)
class MessageArchive:
    """Deduplicated Parquet archive of raw messages, partitioned by topic and UTC date."""

    spark: SparkSession
    location: str

    def append(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Append messages that are not yet archived. Idempotent, even after a partially written batch.

        Duplicates of a message share its date, so only the keys for the dates in the batch are read.
        """
        dated_df = messages.select(
            *MESSAGE_COLUMNS, utc_date(F.col("msg_timestamp")).alias("msg_date")
        )
        epoch_day = F.unix_date("msg_date")
        with cached(deduplicate_by_key(dated_df, _DEDUP_KEY)) as batch:
            archived_df = self.read().where(
                epoch_day.isin(batch.agg(F.collect_set(epoch_day)).first()[0])
            )
            storage.append(
                batch.join(archived_df, _DEDUP_KEY, "left_anti"),
                self.location,
                _PARTITION_COLUMNS,
            )

    def read(self) -> DataFrame:
        """Return the archived messages with their ``msg_date``."""
        storage.SharedPath(self.spark, self.location).make_folder()
        archived_df = read_parquet(
            self.spark, self.location, MESSAGE_COLUMNS | {"msg_date": "date"}
        )
        # An empty partition value is read back as null. Topics are never null, so restore the empty string.
        return archived_df.fillna({"topic": ""}).select(*MESSAGE_COLUMNS, "msg_date")

    def summary(self) -> DataFrame:
        """Return message counts, payload size and timestamp range per topic and date."""
        return (
            self.read()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.col("msg_value").isNull()).alias("null_payloads"),
                F.sum(payload_bytes()).alias("payload_bytes"),
                F.min("msg_timestamp").alias("first_at"),
                F.max("msg_timestamp").alias("last_at"),
            )
        )


def archive_topics_by_day(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream messages from all topics into an archive and return a summary per topic and date."""
    workspace = Workspace(spark, "archive_topics_by_day", work_dir)
    archive = MessageArchive(spark, workspace.path("archive"))
    messages = (
        source.stream() if source else stream_table(spark, data_dir, "topic_messages")
    )
    workspace.runner(pace).run(messages, archive.append)
    return archive.summary()


MESSAGES_PER_DAY_SQL = f"""
SELECT topic, {sql.utc_date("msg_timestamp")} AS msg_date, count(*) AS messages,
    count(*) - count(msg_value) AS null_payloads, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    min(msg_timestamp) AS first_at, max(msg_timestamp) AS last_at
FROM (SELECT DISTINCT * FROM topic_messages) GROUP BY ALL
"""
