"""Skew-tolerant window functions over ordered groups.

A standard window sorts a whole group in one task, which fails when one user, run or partition holds a third of the
rows. This module first splits each group into consecutive slices. The window runs within each slice, and one summary
row per slice carries state to later (or earlier) slices. Results are identical to those of the standard window.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterflow.session import get_shuffle_partitions
from rosterflow.storage import materialize

# Columns added by slicing: a sort key that is unique within the group, and a slice id that follows sort key order.
SORT_KEY_COLUMN = "_place"
SLICE_COLUMN = "_slice"
_UNSPLIT_SLICE_ID = -1

OFFSET_SLICE_BITS = 13
_SAMPLES_PER_TASK = 32
_MAX_SAMPLES = 50_000


@dataclass(frozen=True)
class Scan:
    """A window function in three phases: aggregate each slice, carry state across slices, and compute row results."""

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def lag(value: Column) -> Scan:
    """Build a ``lag`` scan. ``value`` must be non-null; wrap nullable values in a struct."""
    return Scan(
        F.max_by(value, SORT_KEY_COLUMN),
        lambda last_value, slice_window: F.lag(last_value).over(slice_window),
        lambda carry, row_window: F.coalesce(F.lag(value).over(row_window), carry),
    )


def lead(value: Column) -> Scan:
    """Build a ``lead`` scan. ``value`` must be non-null; wrap nullable values in a struct."""
    return Scan(
        F.min_by(value, SORT_KEY_COLUMN),
        lambda first_value, slice_window: F.lead(first_value).over(slice_window),
        lambda carry, row_window: F.coalesce(F.lead(value).over(row_window), carry),
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the running sum, including the current row. ``value`` must be non-null."""
    return _running(
        F.sum, lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)), value
    )


def running_count(condition: Column) -> Scan:
    """Build a scan for the running count of rows matching ``condition``, including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_max(value: Column) -> Scan:
    """Build a scan for the running maximum, including the current row."""
    return _running(F.max, F.greatest, value)


def running_min(value: Column) -> Scan:
    """Build a scan for the running minimum, including the current row."""
    return _running(F.min, F.least, value)


def _running(
    agg_func: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
) -> Scan:
    return Scan(
        agg_func(value),
        lambda summary, slice_window: agg_func(summary).over(
            _unbounded_preceding_window(slice_window, -1)
        ),
        lambda carry, row_window: combine(
            agg_func(value).over(_unbounded_preceding_window(row_window, 0)), carry
        ),
    )


def scan_slices(
    sliced: DataFrame, group_cols: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per named scan. The input must be sliced by the same ``group_cols``, which must be non-null."""
    slice_key = [*group_cols, SLICE_COLUMN]
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    row_window = Window.partitionBy(*slice_key).orderBy(SORT_KEY_COLUMN)
    carry_values = (
        sliced.where(F.col(SLICE_COLUMN) != _UNSPLIT_SLICE_ID)
        .groupBy(*slice_key)
        .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
        .select(
            *slice_key,
            *(
                scan.carry(F.col(name), slice_window).alias(name)
                for name, scan in scans.items()
            ),
        )
    )
    result_cols = {
        name: scan.finish(F.col(name), row_window) for name, scan in scans.items()
    }
    return sliced.join(carry_values, slice_key, "left").withColumns(result_cols)


def slice_by_offset(
    messages: DataFrame, bits: int = OFFSET_SLICE_BITS, backwards: bool = False
) -> DataFrame:
    """Split topic partitions into slices of ``2 ** bits`` offsets. Offsets must be unique within a partition."""
    sort_key = F.bitwise_not("msg_offset") if backwards else F.col("msg_offset")
    return messages.withColumns(
        {
            SORT_KEY_COLUMN: sort_key,
            SLICE_COLUMN: F.shiftleft(F.shiftright(sort_key, bits), bits),
        }
    )


def slice_by_sample(rows: DataFrame, key: str, order: Column) -> DataFrame:
    """Range-partition the skewed groups of ``key`` into slices, based on the sampled distribution of ``order``.

    ``order`` is an array of integers; ties are broken in an arbitrary but fixed order. Slice boundaries come from a
    sample of bounded size. Sampling only affects load balancing, never the result.
    """
    sort_key_expr = F.concat(
        F.array(F.xxhash64(key)), order, F.array(F.monotonically_increasing_id())
    )
    keyed_rows = materialize(rows.withColumn(SORT_KEY_COLUMN, sort_key_expr), "ordered")
    sort_key = F.col(SORT_KEY_COLUMN)
    group_hash = F.col(SORT_KEY_COLUMN)[0]

    sample_size = min(
        _SAMPLES_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_SAMPLES
    )
    fraction = min(1.0, sample_size / max(keyed_rows.count(), 1))
    samples = [
        row[0]
        for row in keyed_rows.sample(fraction, seed=0)
        .select(sort_key)
        .take(2 * sample_size)
    ]
    skewed_groups = {
        group
        for group, count in Counter(sample[0] for sample in samples).items()
        if count > 2
    }
    boundaries = sorted(sample for sample in samples if sample[0] in skewed_groups)
    if not boundaries:
        return keyed_rows.withColumn(SLICE_COLUMN, F.lit(_UNSPLIT_SLICE_ID))
    return keyed_rows.withColumn(
        SLICE_COLUMN,
        F.when(
            group_hash.isin(*skewed_groups), _bisect_right(sort_key, boundaries)
        ).otherwise(_UNSPLIT_SLICE_ID),
    )


def _bisect_right(sort_key: Column, boundaries: list[list[int]]) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``sort_key``, using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + step) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _unbounded_preceding_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
