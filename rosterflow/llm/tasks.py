"""Run vectorized text processing in Spark tasks with memory usage independent of partition size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.arrays import counts_to_offsets, run_start_mask

# Target slice size. Texts are never split, so the last text in a slice may push it over this size.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size is within one row of ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``BATCH_BYTES`` for the rest of the session, unless already configured.

    A task holds several copies of each batch outside the JVM heap, and a batch of 10,000 documents can be large.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _release_memory() -> None:
    """Return freed pages to the OS. Workers are reused and would otherwise retain every operator's peak memory."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := sys.platform == "linux" and getattr(
        ctypes.CDLL(None), "malloc_trim", None
    ):
        malloc_trim(0)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), limit):
            yield batch[row_slice]
        _release_memory()


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
    size_of: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a column one slice at a time. Other columns stay in the JVM."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in slice_by_size(size_of(array), limit):
                yield func(array[row_slice])
            _release_memory()

    set_default_batch_size(spark)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def once_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily calls ``factory(*args)`` and caches the result per worker.

    ``args`` are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
