"""Shared file system utilities. They never overwrite data and delete only the intermediate tables they create."""

import secrets
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Dictionary encoding slows writes and can make a large table look small enough to broadcast.
_INTERMEDIATE_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterflow-"))
    return sc.getCheckpointDir()


def generate_unique_token() -> str:
    """Generate a short random token that is valid in both paths and table names."""
    return uuid.uuid4().hex[:12]


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/rosterflow/{prefix}-{generate_unique_token()}"


def save(
    df: DataFrame, location: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    if partition_by:
        # Rebalancing avoids small files while still splitting partitions that are too large for one task.
        df = df.hint("rebalance", *partition_by)
    df.write.options(**options).partitionBy(*partition_by).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location).select(df.columns)


def append(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Append to a Parquet table, rebalancing to avoid small files. Does not support concurrent writers."""
    writer = (
        df.hint("rebalance", *partition_by)
        .write.mode("append")
        .partitionBy(*partition_by)
    )
    # Writes with the same attempt ID share a staging directory and would commit files left by a killed write.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31)).parquet(
        location
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing a table to shared storage, where it survives executor loss and has a known size.

    The table is deleted when the application exits. Use ``Scratch`` if it can be cleaned up sooner.
    """
    path = make_unique_path(df.sparkSession, prefix)
    materialized_df = save(df, path, **_INTERMEDIATE_WRITE_OPTIONS)
    SharedPath(df.sparkSession, path)._remove_at_exit()
    return materialized_df


class Scratch:
    """Context manager that materializes temporary tables and deletes them on exit."""

    def __init__(self):
        self._made: dict[DataFrame, SharedPath] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for df in list(self._made):
            self.release(df)

    def keep(
        self,
        df: DataFrame,
        prefix: str,
        replacing: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Materialize ``df`` in a new directory, then release ``replacing``, the previous iteration's table, if any."""
        path = make_unique_path(df.sparkSession, prefix)
        materialized_df = save(df, path, partition_by, **_INTERMEDIATE_WRITE_OPTIONS)
        self._made[materialized_df] = SharedPath(df.sparkSession, path)
        if replacing is not None:
            self.release(replacing)
        return materialized_df

    def release(self, df: DataFrame) -> None:
        """Delete a temporary table returned by ``keep``."""
        self._made.pop(df)._remove()


def run_once(spark: SparkSession, marker_path: str, step: Callable[[], None]) -> None:
    """Run ``step`` unless a success marker exists at ``marker_path``. An interrupted step runs again."""
    success_marker = SharedPath(spark, marker_path)
    if not success_marker.exists():
        step()
        success_marker.make_folder()


class SharedPath:
    """A path on any Hadoop-compatible file system, for file operations that the DataFrame API does not cover."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI of this path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_match(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count the files in this directory recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"Cannot create {self._path}")

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it is missing. For small directories only."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def move_to(self, target: "SharedPath") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self._path} to {target._path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this text file atomically. Fails if it already exists."""
        staging_path = SharedPath(
            self._spark, f"{self._path.getParent()}/_draft-{generate_unique_token()}"
        )
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staging_path.move_to(self)

    def _remove(self) -> None:
        self._files.delete(self._path, True)

    def _remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
