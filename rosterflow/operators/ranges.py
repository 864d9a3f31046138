"""Aggregate over integer ranges without a range join.

Rows are pre-aggregated into aligned blocks of 1, 64, 4096, ... positions. Any range is then a disjoint union of at most
a few hundred blocks, which can be looked up with an equi-join. The cost does not depend on range width, overlap between
ranges, or the number of rows in a range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.groups import AggregateSpec

_BITS = 6
_SHIFTS = list(range(0, 64, _BITS))


def aggregate_blocks(
    df: DataFrame, group_col: str, position: Column, **aggregates: AggregateSpec
) -> DataFrame:
    """Compute the named aggregates per ``group_col`` for every non-empty ``block`` of every size."""

    def aggregate_by_block(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy(group_col, "block").agg(
            *(
                agg_func(F.col(name)).alias(name)
                for name, (agg_func, _) in aggregates.items()
            )
        )

    values = [value.alias(name) for name, (_, value) in aggregates.items()]
    leaf_blocks = df.select(
        group_col, _block(F.lit(0), position).alias("block"), *values
    )
    parent_blocks = aggregate_by_block(
        df.select(
            group_col,
            _block(F.lit(_BITS), F.shiftright(position, _BITS)).alias("block"),
            *values
        )
    )
    block_number = F.col("block.number")
    enclosing_blocks = F.array(
        *(
            _block(F.lit(shift), F.shiftright(block_number, shift - _BITS))
            for shift in _SHIFTS[1:]
        )
    )
    return leaf_blocks.unionByName(
        aggregate_by_block(
            parent_blocks.withColumn("block", F.explode(enclosing_blocks))
        )
    )


def get_covering_blocks(start: Column, end: Column) -> Column:
    """Return the array of blocks that exactly cover the half-open range ``[start, end)``."""

    def get_full_block_bounds(shift: Column) -> tuple[Column, Column]:
        start_block = F.call_function("shiftright", start, shift)
        first = start_block + (
            F.call_function("shiftleft", start_block, shift) < start
        ).cast("int")
        return first, F.call_function("shiftright", end, shift)

    def build_range(first: Column, stop: Column) -> Column:
        return F.when(first < stop, F.sequence(first, stop - 1)).otherwise(
            F.array().cast("array<bigint>")
        )

    def get_blocks_at_level(shift: Column) -> Column:
        first, stop = get_full_block_bounds(shift)
        parent_first, parent_stop = get_full_block_bounds(shift + _BITS)
        edge_blocks = F.concat(
            build_range(first, F.shiftleft(parent_first, _BITS)),
            build_range(F.shiftleft(parent_stop, _BITS), stop),
        )
        block_numbers = F.when(
            (shift < _SHIFTS[-1]) & (parent_first < parent_stop), edge_blocks
        ).otherwise(build_range(first, stop))
        return F.transform(block_numbers, lambda number: _block(shift, number))

    return F.flatten(F.transform(F.lit(_SHIFTS), get_blocks_at_level))


def _block(shift: Column, number: Column) -> Column:
    return F.struct(shift.alias("shift"), number.alias("number"))
