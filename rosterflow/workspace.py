"""The working directory for a built-in job's tables, topics and checkpoints."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterflow import storage
from rosterflow.schema import NAMESPACE, USER_COLUMNS, USER_TABLE, USER_TOPIC
from rosterflow.sinks.journal import (
    Journal,
    open_dead_letter_journal,
    open_rejected_response_journal,
)
from rosterflow.sinks.keyed import KeyedTable
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner

_log = logging.getLogger(__name__)


class Workspace:
    """The given ``folder``, or a new one under ``spark.checkpoint.dir``, in which a run starts empty.

    A streaming job that gets the same folder again reads only the input that has arrived since. A batch job never
    overwrites what it finds there; it fails instead.
    """

    def __init__(self, spark: SparkSession, job_name: str, folder: str | None = None):
        self.spark = spark
        self.root = (
            folder.rstrip("/") if folder else storage.make_unique_path(spark, job_name)
        )
        self._tables: list[KeyedTable] = []
        _log.info("%s writes to %s", job_name, self.root)

    def path(self, name: str) -> str:
        """Return the path of the named job output."""
        return f"{self.root}/{name}"

    def save(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
        return storage.save(df, self.path(name), partition_by)

    def once(self, name: str, step: Callable[[], None]) -> None:
        """Run a setup step unless a previous run in this workspace completed it."""
        storage.run_once(self.spark, self.path(f"finished/{name}"), step)

    def runner(self, pace: Pace = AVAILABLE_NOW) -> StreamRunner:
        """Create the job's stream runner, which also handles compaction of the tables opened so far."""
        return StreamRunner(self.path("checkpoint"), pace, tuple(self._tables))

    def topic(self, name: str = USER_TOPIC) -> FolderTopic:
        """Get or create a topic."""
        return FolderTopic(self.spark, self.path(name), name).create()

    def rejected_responses(self) -> Journal:
        """Open the journal of responses that the job rejects."""
        return open_rejected_response_journal(self.spark, self.path("rejects"))

    def dead_letters(self) -> Journal:
        """Open the dead-letter journal for messages that the job cannot store."""
        return open_dead_letter_journal(self.spark, self.path("dead_letters"))

    def table(
        self,
        name: str = USER_TABLE,
        columns: Mapping[str, str] = USER_COLUMNS,
        key_cols: Sequence[str] = ("id",),
        **options,
    ) -> KeyedTable:
        """Get or create a keyed table. Its catalog name is suffixed with a hash of the workspace URI."""
        uri_hash = hashlib.sha256(
            storage.SharedPath(self.spark, self.root).uri().encode()
        ).hexdigest()[:12]
        table = KeyedTable(
            self.spark,
            f"{NAMESPACE}.{name}_{uri_hash}",
            self.path(name),
            columns,
            key_cols,
            **options,
        )
        self._tables.append(table.ensure())
        return table

    def restored_table(self, backup: DataFrame) -> KeyedTable:
        """Return a user table restored from ``backup`` (one row per ID). Any other write supersedes a restored row."""
        table = self.table()
        self.once("restore", lambda: table.upsert(backup, unique=True))
        return table
