"""Streaming query lifecycle management shared by all jobs."""

import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterflow.session import default_settings, get_shuffle_partitions
from rosterflow.sinks.keyed import KeyedTable, batch_version
from rosterflow.storage import SharedPath, run_once, generate_unique_token
from rosterflow.streaming.dedup import get_dedup_settings

_log = logging.getLogger(__name__)

# Writes one micro-batch. Must be idempotent: after a crash it is called again with the same rows and batch ID.
BatchWriter = Callable[[DataFrame, int], None]

_STATE_SETTINGS = {
    # State is kept on disk rather than on the heap, and each batch uploads only what it changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and compaction settings. By default, a stream processes the input available at startup and then stops.

    Set ``every``, such as ``"10 seconds"``, to keep it running with a processing-time trigger. Set ``compact_every``
    to compact its tables every N batches, which keeps reads fast.
    """

    every: str | None = None
    compact_every: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming query, saving its progress under ``checkpoint`` and resuming from there.

    ``tables`` are compacted according to ``pace``; the query must be their only writer. Source and sink errors
    propagate, and the terminated query is returned so that callers can inspect its progress reports.
    """

    checkpoint: str
    pace: Pace = AVAILABLE_NOW
    tables: Sequence[KeyedTable] = ()

    def started(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> AbstractContextManager[StreamingQuery]:
        """Run the query in the background for the duration of a ``with`` block."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            self._compact_before(batch_id)
            write_batch(batch_df, batch_id)
            _log.info(
                "Batch %d of %s took %.1f s",
                batch_id,
                self.checkpoint,
                time.monotonic() - start_time,
            )

        return self._running(
            stream,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def run(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch, blocking until the query terminates."""
        with self.started(stream, write_batch, output_mode) as query:
            query.awaitTermination()
        return query

    def maintain(self, aggregate: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregate, upserting only the groups that each batch changed."""

        def write_batch(updates: DataFrame, batch_id: int) -> None:
            table.upsert(updates, batch_version(batch_id), unique=True)

        return self.run(aggregate, write_batch, "update")

    def append_to(
        self, stream: DataFrame, location: str, **options: int
    ) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        with self._running(
            stream,
            stream.writeStream.format("parquet").options(path=location, **options),
        ) as query:
            query.awaitTermination()
        return query

    def seed(self, df: DataFrame, every_start: bool = False) -> DataFrame:
        """Return a stream that emits all of ``df`` in its first batch, for initializing streaming state.

        A snapshot is stored with the checkpoint when the query first starts. Set ``every_start`` to take a new
        snapshot on each start if the rows may change.
        """
        spark = df.sparkSession
        seed_dir = f"{self.checkpoint}/seed"
        snapshot_path = SharedPath(
            spark,
            f"{seed_dir}/rows-{generate_unique_token() if every_start else 'first'}",
        )
        if not snapshot_path.exists():
            staging_path = f"{seed_dir}/draft-{generate_unique_token()}"
            df.write.parquet(staging_path)
            SharedPath(spark, staging_path).move_to(snapshot_path)
        return spark.readStream.schema(df.schema).parquet(f"{seed_dir}/rows-*")

    def batch_name(self, batch_df: DataFrame, batch_id: int) -> str:
        """Return a name for the running batch that is stable across retries and unique across queries."""
        metadata = SharedPath(
            batch_df.sparkSession, f"{self.checkpoint}/metadata"
        ).read_text()
        return f"{json.loads(metadata)['id']}-{batch_id}"

    def _compact_before(self, batch_id: int) -> None:
        # Do not compact again on retry: the batch may need to read the rows that its first attempt replaced.
        if (
            self.pace.compact_every
            and batch_id
            and batch_id % self.pace.compact_every == 0
        ):
            for index, table in enumerate(self.tables):
                run_once(
                    table.spark,
                    f"{self.checkpoint}/compacted/{batch_id}-{index}",
                    table.compact,
                )

    @contextmanager
    def _running(
        self, stream: DataFrame, writer: DataStreamWriter
    ) -> Iterator[StreamingQuery]:
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                get_shuffle_partitions(stream.sparkSession)
            )
        }
        with default_settings(
            stream.sparkSession,
            _STATE_SETTINGS | shuffle_settings | get_dedup_settings(stream),
        ):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
        try:
            yield query
        finally:
            query.stop()
