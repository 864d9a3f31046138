"""Deduplicate a stream across batches and restarts, regardless of how late the duplicates arrive.

These operators serialize rows to Python, so pass only a few small columns. For full messages, see ``memory``.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rosterflow.schema import POSITION_KEY
from rosterflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

_BLOCK_BITS = 14
OFFSETS_PER_BLOCK = 1 << _BLOCK_BITS


def deduplicate_by_offset(
    messages: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Emit one row per partition and offset of a topic. Select the columns you need first, as all are shuffled.

    State is one bitmap per block of offsets. At one bit per offset it never needs eviction, and the blocks spread a
    hot partition across all tasks. ``max_delay`` only sets a watermark for downstream windows.
    """
    # Epoch microseconds round-trip through pandas regardless of the year or the session time zone.
    blocks = _deduplicate_map_side(messages, POSITION_KEY).withColumns(
        {
            "msg_timestamp": F.unix_micros("msg_timestamp"),
            "_block": F.shiftright("msg_offset", _BLOCK_BITS),
        }
    )
    deduped_df = (
        blocks.groupBy("_block", "msg_partition")
        .applyInPandasWithState(
            _unseen_offsets,
            blocks.schema,
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("msg_timestamp", F.timestamp_micros("msg_timestamp"))
        .drop("_block")
    )
    return (
        deduped_df.withWatermark("msg_timestamp", max_delay)
        if max_delay
        else deduped_df
    )


def get_dedup_settings(stream: DataFrame) -> dict[str, str]:
    """Return the Spark settings required to start ``stream`` if its plan includes ``deduplicate_by_offset``.

    Spark rejects an aggregation after a custom stateful operator, which might buffer rows until they are late. The
    check is safe to disable here because this operator emits rows in the batch they arrive in.
    """
    if (
        _unseen_offsets.__name__
        not in stream._jdf.queryExecution().analyzed().toString()
    ):
        return {}
    return {"spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"}


def deduplicate_by_key(
    stream: DataFrame,
    key: Sequence[str],
    time_column: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Emit one row per ``key`` and ``time_column``, for keys other than offsets. Only those columns are kept in state.

    By default state never expires, so no row is dropped as late. With ``max_delay``, such as ``"7 days"``, keys are
    evicted once event time has advanced by that much, which bounds the state and drops rows behind the watermark.
    """
    key = [*key, time_column] if time_column else list(key)
    pre_deduped_df = _deduplicate_map_side(stream, key)
    return (
        pre_deduped_df.withWatermark(time_column, max_delay)
        if max_delay
        else pre_deduped_df
    ).dropDuplicates(key)


def _deduplicate_map_side(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate within each Arrow batch before the shuffle.

    Stateful operators have no map-side combine, so all duplicates of a hot key would otherwise go to one task.
    """
    return stream.mapInArrow(partial(_distinct_per_batch, list(key)), stream.schema)


def _distinct_per_batch(
    key: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (deduplicate_arrow_batch(batch, key) for batch in batches)


def deduplicate_arrow_batch(batch: pa.RecordBatch, key: list[str]) -> pa.RecordBatch:
    """Return the first row for each key in an Arrow batch."""
    indexed_keys = pa.table(batch.select(key)).append_column(
        "_row", pa.array(np.arange(batch.num_rows))
    )
    first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
        [("_row", "min")]
    )
    return batch.take(first_indices["_row_min"].combine_chunks())


def _unseen_offsets(
    block: tuple, parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(OFFSETS_PER_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
    for pdf in parts:
        bit_indices, first_indices = np.unique(
            pdf["msg_offset"].to_numpy() % OFFSETS_PER_BLOCK, return_index=True
        )
        yield pdf.iloc[first_indices[~seen[bit_indices]]]
        seen[bit_indices] = True
    state.update((np.packbits(seen).tobytes(),))
