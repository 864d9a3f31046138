"""Stateful operators that track earlier batches, so a batch's cost scales with its own size rather than a table's.

The operators are streaming aggregations over keys and small values, and must run in update mode. Payloads bypass the
state store: ``union_decisions_and_rows`` combines them with an operator's output (its decisions), and ``chosen_rows``
matches the two in one shuffle per batch.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from rosterflow.operators.messages import message_version
from rosterflow.schema import MESSAGE_ORDER
from rosterflow.session import (
    cached,
    default_settings,
    get_shuffle_partitions,
    pickle_module_by_value,
)
from rosterflow.streaming.dedup import deduplicate_arrow_batch

pickle_module_by_value(__name__)

_ADAPTIVE = "spark.sql.adaptive.enabled"
# A source task's input grows to several times its size in a shuffle, and larger still in the cache.
_PARTS_PER_SOURCE_TASK = 16


def emit_new_keys(
    stream: DataFrame, key: Sequence[str], allowed_keys: DataFrame | None = None
) -> DataFrame:
    """Emit each ``key`` in the first batch containing it; with ``allowed_keys``, only if that stream has it by then."""
    # In a streaming query, current_timestamp() is the batch timestamp and stays the same on replay.
    events = stream.select(
        *key,
        F.current_timestamp().alias("batch"),
        F.lit(allowed_keys is None).alias("wanted"),
    )
    if allowed_keys is not None:
        events = events.union(allowed_keys.select(*key, F.lit(None), F.lit(True)))
    is_new = (F.min("batch") == F.max("batch")) & F.max("wanted")
    return events.groupBy(*key).agg(is_new.alias("is_new")).where("is_new").select(*key)


def emit_latest_updates(
    messages: DataFrame, value_columns: Sequence[str], seed: DataFrame | None = None
) -> DataFrame:
    """Emit each ``id`` with a newer message in the batch: its version ``sent``, ``value_columns`` and ``old`` values.

    ``old`` is null for a new id. ``seed`` provides the initial state as a stream of ``id``, ``sent`` and the values.
    """
    projected_df = messages.select("id", *value_columns, *MESSAGE_ORDER)
    pre_deduped_df = projected_df.mapInArrow(
        lambda batches: map(_get_latest_per_id, batches), projected_df.schema
    )
    repartitioned_df = pre_deduped_df.repartition(
        get_shuffle_partitions(messages.sparkSession), "id"
    )
    # With one entry per id and batch, the second-highest entry is the previous value that the highest replaced.
    latest_df = repartitioned_df.mapInArrow(
        _get_latest_in_partition, projected_df.schema
    )
    batch_priority = -F.unix_micros(F.current_timestamp())
    entries = latest_df.select(
        "id",
        message_version().alias("sent"),
        batch_priority.alias("seniority"),
        *value_columns,
    )
    if seed is not None:
        entries = entries.union(seed.select("id", "sent", F.lit(0), *value_columns))
    last_two = InternalFunction.collect_top_k(
        F.struct("sent", "seniority", *value_columns), 2, False
    )
    new, old = (F.get("last_two", index) for index in (0, 1))
    changes = (
        entries.groupBy("id")
        .agg(last_two.alias("last_two"))
        .where(new["seniority"] == batch_priority)
    )
    return changes.select(
        "id",
        *(new[name].alias(name) for name in ("sent", *value_columns)),
        old.alias("old"),
    )


def union_decisions_and_rows(decisions: DataFrame, rows: DataFrame) -> DataFrame:
    """Union a stateful operator's decisions and the payload rows into one stream for ``chosen_rows`` to match."""
    row_structs = rows.select(F.struct("*").alias("row"))
    return row_structs.unionByName(
        decisions.select(F.struct("*").alias("verdict")), allowMissingColumns=True
    )


@contextmanager
def chosen_rows(batch: DataFrame, key: Sequence[str]) -> Iterator[DataFrame]:
    """Yield one row per ``key`` that has a decision, with the decision's other columns, cached until the context exits.

    A batch must have at most one decision per key. Keys containing a null never match.
    """

    def get_non_key_fields(side: str, column: str) -> list[Column]:
        return [
            F.col(column)[name].alias(name)
            for name in batch.schema[side].dataType.names
            if name not in key
        ]

    key_columns = (
        F.coalesce(F.col("row")[name], F.col("verdict")[name]).alias(name)
        for name in key
    )
    keyed_df = batch.select(
        *key_columns,
        *get_non_key_fields("row", "row"),
        F.col("verdict").alias("_verdict"),
    ).dropna(subset=list(key))
    # The decision ranks first and its row second. Spark also applies the rank limit before the shuffle, reducing skew.
    window = (
        Window.partitionBy(*key)
        .orderBy(F.isnull("_verdict"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = keyed_df.withColumns(
        {
            "_rank": F.row_number().over(window),
            "_first": F.first("_verdict").over(window),
        }
    )
    matched_df = ranked_df.where("_rank = 2 AND _first IS NOT NULL").select(
        "*", *get_non_key_fields("verdict", "_first")
    )
    with _adaptive_execution(batch), cached(
        matched_df.drop("_verdict", "_rank", "_first")
    ) as selected_df:
        yield selected_df


@contextmanager
def _adaptive_execution(batch: DataFrame) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE) to size shuffles by bytes instead of state partition count.

    Streaming queries disable AQE to keep state partitioning fixed, but a batch's downstream steps do not use the state.
    """
    spark = batch.sparkSession
    shuffle_partitions = get_shuffle_partitions(batch.sparkSession)
    initial_partitions = max(
        shuffle_partitions,
        _PARTS_PER_SOURCE_TASK * (batch.rdd.getNumPartitions() - shuffle_partitions),
    )
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            initial_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    previous_aqe_enabled = spark.conf.get(_ADAPTIVE)
    spark.conf.set(_ADAPTIVE, "true")
    try:
        with default_settings(spark, aqe_settings):
            yield
    finally:
        spark.conf.set(_ADAPTIVE, previous_aqe_enabled)


def _get_latest_per_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    return deduplicate_arrow_batch(
        batch.sort_by([(name, "descending") for name in MESSAGE_ORDER]), ["id"]
    )


def _get_latest_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if record_batches := list(batches):
        yield _get_latest_per_id(pa.concat_batches(record_batches))
