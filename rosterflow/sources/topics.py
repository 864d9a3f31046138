"""Message topics backed by a Kafka cluster or by a Parquet directory with the same schema."""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.schema import MESSAGE_COLUMNS, USER_TOPIC
from rosterflow.sources.files import read_parquet, stream_parquet
from rosterflow.storage import SharedPath, generate_unique_token

# Maps each message column to its name in the Kafka connector.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "msg_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}
# Without a limit, a new consumer would read all retained messages in its first micro-batch.
BATCH_MESSAGES_PER_CORE = 1_000_000
# Sentinel offset that tells Kafka to start at a partition's oldest retained message.
EARLIEST_OFFSET = -2
# Spark cannot set a Kafka record's timestamp, so forwarded messages carry the original in this header (microseconds).
SENT_AT_HEADER = "first_sent_at_us"


class Topic(Protocol):
    """Topic interface used by jobs. Messages are read with the ``MESSAGE_COLUMNS`` schema."""

    name: str

    def create(self) -> Self:
        """Ensure that a consumer can subscribe before the first message is published."""

    def publish(self, messages_df: DataFrame, delivery: str | None = None) -> None:
        """Publish each row's ``msg_value``, with its ``msg_key`` and ``msg_timestamp`` if those columns exist.

        A forwarded message should keep its original timestamp, or it would overwrite newer rows.

        Blocks until all messages are written, and raises if any write fails. ``delivery`` is an idempotency key for
        the batch, which lets topics that support it skip a duplicate publish.
        """

    def publish_in_order(
        self, messages_df: DataFrame, order_by: Sequence[str], num_partitions: int
    ) -> None:
        """Like ``publish``, but route each ``msg_key`` to one of ``num_partitions``, sorted by ``order_by``."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self) -> DataFrame:
        """Stream from the earliest retained message, or resume from the query's checkpoint if it has one."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Delivery is at-least-once: a retried task or batch resends its messages.
    ``start_offsets`` must list every partition; use ``EARLIEST_OFFSET`` to read one from the beginning.
    ``options`` are passed through to the connector, for example for authentication.
    """

    spark: SparkSession
    servers: str
    name: str = USER_TOPIC
    messages_per_batch: int | None = None
    start_offsets: Mapping[int, int] | None = None
    max_block_ms: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> Self:
        """No-op: topics are created by the broker or by its operators."""
        return self

    def publish(self, messages_df: DataFrame, delivery: str | None = None) -> None:
        to_kafka_columns(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def publish_in_order(
        self, messages_df: DataFrame, order_by: Sequence[str], num_partitions: int
    ) -> None:
        to_ordered_kafka_records(messages_df, order_by, num_partitions).write.format(
            "kafka"
        ).options(**self.write_options()).save()

    def read(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def write_options(self) -> dict[str, str]:
        """Return the connector's write options: require acks from all replicas and time out on unreachable brokers."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.max.block.ms": str(self.max_block_ms),
            **self.options,
        }

    def read_options(self) -> dict[str, str]:
        """Return the connector's read options."""
        num_cores = self.spark.sparkContext.defaultParallelism
        starting_offsets = (
            json.dumps({self.name: dict(self.start_offsets)})
            if self.start_offsets
            else "earliest"
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(
                self.messages_per_batch or BATCH_MESSAGES_PER_CORE * num_cores
            ),
            # Lets Spark split a skewed partition's offset range across several tasks.
            "minPartitions": str(num_cores),
        }
        return options | dict(self.options)


def to_kafka_columns(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    columns = [
        _get_message_key(messages_df).alias("key"),
        F.col("msg_value").alias("value"),
    ]
    if "msg_timestamp" in messages_df.columns:
        sent_at = F.unix_micros("msg_timestamp").cast("string").cast("binary")
        columns.append(
            F.array(
                F.struct(F.lit(SENT_AT_HEADER).alias("key"), sent_at.alias("value"))
            ).alias("headers")
        )
    return messages_df.select(columns)


def to_ordered_kafka_records(
    messages_df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Build Kafka records ordered per key. Kafka preserves order only per producer, so each key goes to one task."""
    records_df = to_kafka_columns(
        messages_df.repartition("msg_key").sortWithinPartitions(*order_by)
    )
    return records_df.withColumn(
        "partition", _get_partition_for_key(F.col("key"), num_partitions).cast("int")
    )


def from_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``MESSAGE_COLUMNS`` schema."""
    sent_at_header = F.get(
        F.filter("headers", lambda header: header["key"] == SENT_AT_HEADER), 0
    )
    sent_at = F.timestamp_micros(
        sent_at_header["value"].cast("string").try_cast("bigint")
    )
    return records_df.withColumn("timestamp", F.coalesce(sent_at, "timestamp")).select(
        *(
            F.col(_KAFKA_COLUMNS[name]).cast(sql_type).alias(name)
            for name, sql_type in MESSAGE_COLUMNS.items()
        )
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for recorded data and for running without a broker. Supports one publisher at a time.

    Each batch is written to a hidden staging directory and then renamed, so readers see it atomically and only once.
    """

    spark: SparkSession
    location: str
    name: str = USER_TOPIC
    files_per_batch: int | None = None

    def create(self) -> Self:
        SharedPath(self.spark, self.location).make_folder()
        return self

    def publish(self, messages_df: DataFrame, delivery: str | None = None) -> None:
        # Each task is a topic partition whose offsets start at the current time in nanoseconds. Tasks write less than
        # one row per nanosecond, so offsets increase monotonically across calls without reading existing messages.
        partition = F.spark_partition_id().cast("bigint")
        row_index = F.monotonically_increasing_id() - F.shiftleft(partition, 33)
        self._deliver(
            messages_df,
            partition,
            row_index + time.time_ns(),
            delivery or generate_unique_token(),
        )

    def publish_in_order(
        self, messages_df: DataFrame, order_by: Sequence[str], num_partitions: int
    ) -> None:
        # A global sort also orders each key's messages, regardless of key skew.
        next_offset = self.read().agg(F.max("msg_offset") + 1).first()[0] or 0
        offset = F.monotonically_increasing_id() + next_offset
        self._deliver(
            messages_df.orderBy(*order_by),
            _get_partition_for_key(_get_message_key(messages_df), num_partitions),
            offset,
            generate_unique_token(),
        )

    def read(self) -> DataFrame:
        messages_df = read_parquet(
            self.spark, self.location, MESSAGE_COLUMNS, **self._layout()
        )
        return self._own(messages_df)

    def stream(self) -> DataFrame:
        messages_df = stream_parquet(
            self.spark,
            self.location,
            MESSAGE_COLUMNS,
            self.files_per_batch,
            **self._layout(),
        )
        return self._own(messages_df)

    def _deliver(
        self, messages_df: DataFrame, partition: Column, offset: Column, delivery: str
    ) -> None:
        target_path = SharedPath(self.spark, f"{self.location}/{delivery}")
        if target_path.exists():
            return
        now = F.date_trunc("millisecond", F.current_timestamp())
        records_df = messages_df.select(
            offset.alias("msg_offset"),
            partition.alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            _get_message_key(messages_df).alias("msg_key"),
            "msg_value",
            (
                F.col("msg_timestamp")
                if "msg_timestamp" in messages_df.columns
                else now
            ).alias("msg_timestamp"),
            F.lit(0).alias("timestamp_type"),
        )
        staging_path = f"{self.location}/_draft-{generate_unique_token()}"
        records_df.write.parquet(staging_path)
        SharedPath(self.spark, staging_path).move_to(target_path)

    def _own(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.where(F.col("topic") == self.name)

    def _layout(self) -> dict[str, bool]:
        """Return options that enable recursive file lookup unless the directory is partitioned, as in an archive."""
        return {
            "recursiveFileLookup": not SharedPath(
                self.spark, f"{self.location}/*=*"
            ).has_match()
        }


def _get_message_key(messages_df: DataFrame) -> Column:
    return (F.col("msg_key") if "msg_key" in messages_df.columns else F.lit(None)).cast(
        "binary"
    )


def _get_partition_for_key(key: Column, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))
