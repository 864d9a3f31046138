"""Lossless text dumps of a table, as JSON Lines or CSV. Every row is one line, so large files are splittable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"},
    "csv": _TIMESTAMP_OPTIONS
    | {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "nullValue": "%NULL",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "quoteAll": "true",
    },
}
DUMP_FORMATS = tuple(_OPTIONS)

# Percent-encode characters that CSV readers alter or split on. Encoding "%" prevents collisions with the null marker.
_CSV_ESCAPES = {"%": "%25", "\r": "%0D", "\n": "%0A", "\0": "%00"}


class DumpMismatchError(Exception):
    """Raised when the rows restored from a dump do not match the original rows."""


def dump(df: DataFrame, location: str, file_format: str) -> None:
    """Write ``df`` to a new directory."""
    if file_format == "csv":
        df = _replace_in_string_columns(df, list(_CSV_ESCAPES.items()))
    df.write.format(file_format).options(**_OPTIONS[file_format]).save(location)


def restore(
    spark: SparkSession, location: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a dump, failing on any malformed row."""
    df = spark.read.load(
        location, file_format, schema, mode="FAILFAST", **_OPTIONS[file_format]
    )
    if file_format == "csv":
        df = _replace_in_string_columns(
            df, [(escaped, plain) for plain, escaped in reversed(_CSV_ESCAPES.items())]
        )
    return df


def verify_round_trip(original_df: DataFrame, restored_df: DataFrame) -> None:
    """Raise ``DumpMismatchError`` unless both DataFrames have the same row count and checksum over all values."""
    signed_df = original_df.select(_row_hash(original_df), F.lit(1)).union(
        restored_df.select(_row_hash(restored_df), F.lit(-1))
    )
    sign = F.col("sign")
    count_diff, checksum_diff = (
        signed_df.toDF("hash", "sign")
        .agg(F.sum(sign), F.sum(sign * F.col("hash")))
        .first()
    )
    if count_diff:
        raise DumpMismatchError(f"The row counts differ by {abs(count_diff)}.")
    if checksum_diff:
        raise DumpMismatchError("The row counts agree, but some values differ.")


def _row_hash(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns)).cast(
        "decimal(20, 0)"
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: list[tuple[str, str]]
) -> DataFrame:
    def apply_replacements(text: Column) -> Column:
        for old, new in replacements:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    return df.withColumns(
        {
            field.name: apply_replacements(F.col(field.name))
            for field in df.schema
            if isinstance(field.dataType, StringType)
        }
    )
