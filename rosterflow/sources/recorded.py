"""Readers for a data directory with one ``<table>.parquet`` file or directory per table in ``TABLE_COLUMNS``."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.schema import TABLE_COLUMNS
from rosterflow.sources.files import read_parquet, stream_parquet
from rosterflow.sources.topics import FolderTopic, Topic


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a recorded table."""
    return read_parquet(spark, _get_table_path(data_dir, table), TABLE_COLUMNS[table])


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a recorded table as a stream."""
    return stream_parquet(spark, _get_table_path(data_dir, table), TABLE_COLUMNS[table])


def open_user_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the user topic backed by the recorded messages."""
    return FolderTopic(spark, _get_table_path(data_dir, "topic_messages"))


def stream_user_messages(
    spark: SparkSession, data_dir: str, source: Topic | None = None
) -> DataFrame:
    """Stream messages from ``source``, defaulting to the recorded user topic."""
    return (source or open_user_topic(spark, data_dir)).stream()


def _get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
