"""Batch and streaming Parquet readers that always use an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rosterflow.schema import to_ddl
from rosterflow.storage import SharedPath

# Per-core micro-batch size limit for a backlog. Bounds both cached data and reprocessing after a restart.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_parquet(
    spark: SparkSession, location: str, columns: Mapping[str, str], **options: bool
) -> DataFrame:
    """Read a Parquet file or directory."""
    return spark.read.schema(to_ddl(columns)).options(**options).parquet(location)


def stream_parquet(
    spark: SparkSession,
    location: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
    **options: bool,
) -> DataFrame:
    """Stream a Parquet file, or the existing and new files in a directory, oldest first."""
    reader = spark.readStream.schema(to_ddl(columns)).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if SharedPath(spark, location).is_file():
        # The file source accepts only directories and globs, so convert a single file's path to a matching glob.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(location)
