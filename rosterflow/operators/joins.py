"""Joins to lookup tables of any size, with support for skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.bloom import BloomTable
from rosterflow.operators.groups import SALT_COLUMN, salt
from rosterflow.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join to a table that is usually small: broadcast it if its size is at most ``limit_bytes``, else salt the join.

    Estimating the size takes an extra scan of ``lookup``, so materialize it first if it is expensive to compute.
    """
    return choose_join_strategy(lookup, limit_bytes)(
        rows, lookup, key, how, spread_by=spread_by
    )


def choose_join_strategy(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> Callable[..., DataFrame]:
    """Estimate a table's size once and return a broadcast or salted join function for any table of that size."""
    return _broadcast_join if _size_as_json(lookup) <= limit_bytes else salted_join


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Broadcast ``lookup`` if it fits in ``limit_bytes``, to avoid shuffling the other side. For joins without skew."""
    return F.broadcast(lookup) if _size_as_json(lookup) <= limit_bytes else lookup


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run an inner, semi or anti join of wide rows to a materialized table that most of them do not match.

    If ``lookup`` exceeds ``limit_bytes``, a Bloom filter of at most that size is broadcast instead, and only the rows
    that pass it are shuffled. In that case an anti join scans ``rows`` twice.
    """
    if _size_as_json(lookup) <= limit_bytes:
        return _broadcast_join(rows, lookup, [key], how)
    # Equal values only hash the same if their data types match.
    lookup_keys = lookup.select(
        F.col(key).try_cast(rows.schema[key].dataType.simpleString()).alias("key")
    )
    wrapped = rows.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    probed = BloomTable.broadcast(lookup_keys, "key", limit_bytes).probe(
        wrapped, "key", "likely"
    )
    joined = probed.where("likely").select("row.*").join(lookup, key, how)
    return (
        joined.unionByName(probed.where("NOT likely").select("row.*"))
        if how == "left_anti"
        else joined
    )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner", **_
) -> DataFrame:
    return rows.join(F.broadcast(lookup), list(key), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting on ``spread_by`` to distribute each key's rows across all tasks.

    A lookup row is replicated only to the salt buckets that contain its key, so replicas never outnumber ``rows``.
    Finding those buckets takes an extra scan of ``rows``. A stream's buckets are not known in advance, so for streaming
    input the lookup is replicated to all of them.
    """
    salted = rows.withColumn(SALT_COLUMN, salt(rows, spread_by))
    if rows.isStreaming:
        replicated = lookup.withColumn(
            SALT_COLUMN,
            F.explode(
                F.sequence(
                    F.lit(0), F.lit(get_shuffle_partitions(rows.sparkSession) - 1)
                )
            ),
        )
    else:
        replicated = salted.select(*key, SALT_COLUMN).distinct().join(lookup, list(key))
    return salted.join(replicated, [*key, SALT_COLUMN], how).drop(SALT_COLUMN)


def _size_as_json(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
