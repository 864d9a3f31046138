"""Spark session creation, with helpers for configuration, caching and serialization."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Every micro-batch rebuilds its plan; capturing a call site for each column would double the build time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams run in cloned sessions, which can share generated code only when isolation is disabled.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_LOCAL_SETTINGS = {
    # Without Hadoop's native library, the default manager spawns a process for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Local files are cheap to open, so even small ones are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.buffer.pageSize": "4m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If omitted, ``master`` comes from ``spark-submit``. Jobs accept any session."""
    builder = SparkSession.builder.appName("rosterflow").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that AQE cannot resize: table buckets, stream state and salts."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, for the duration of the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions can be recomputed."""
    # Disable compression: trying to dictionary-encode high-cardinality strings takes as long as parsing them.
    with default_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
