"""Readers for corpus tables and tokenizer files, and column expressions shared by several operators."""

import os
import string
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.joins import sparse_join
from rosterflow.sources.files import read_parquet

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS`` from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", TABLE_SCHEMAS[table])


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def row_key() -> Column:
    """Build a composite key that identifies documents even if ids are null or reused. Only duplicates share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to a materialized table of ``key`` values, preserving all document columns."""
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return sparse_join(keyed, keys.select("key"), "key", how).select("row.*")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per lambda element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
