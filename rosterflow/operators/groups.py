"""Add group-level aggregates to every row, using salting to handle skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.session import get_shuffle_partitions

# An aggregate function that can merge its own partial results, such as sum, min or max, and its input column.
AggregateSpec = tuple[Callable[[Column], Column], Column]

SALT_COLUMN = "_salt"


def row_count() -> AggregateSpec:
    """Return the aggregate spec that counts a group's rows."""
    return F.sum, F.lit(1)


def salt(df: DataFrame, spread_by: str) -> Column:
    """Return a salt column with one bucket per shuffle partition. ``spread_by`` must vary within a group to split it."""
    return F.pmod(
        F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))
    ).cast("int")


def with_group_totals(
    df: DataFrame, group: Sequence[str], spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add the named aggregates of each row's group. Null grouping keys are treated like any other value.

    A window, or a join on the grouping key alone, would send a skewed group to a single task. Instead, partial
    aggregates are computed per salt bucket, merged, and joined back on the salted key.
    """
    salted_key = ["_group", SALT_COLUMN]
    salted = df.withColumns(
        {"_group": F.struct(*group), SALT_COLUMN: salt(df, spread_by)}
    )
    group_window = Window.partitionBy("_group")
    group_totals = (
        salted.groupBy(*salted_key)
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .select(
            *salted_key,
            *(
                agg_func(F.col(name)).over(group_window).alias(name)
                for name, (agg_func, _) in aggregates.items()
            )
        )
    )
    return salted.join(group_totals, salted_key).drop(*salted_key)
