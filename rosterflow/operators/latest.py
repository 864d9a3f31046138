"""Deduplicate by key, keeping either the latest version or an arbitrary row.

Both functions filter on row number 1. Spark applies this window group limit in every task before the shuffle, so a hot
key shuffles one row per task. Unlike an aggregate over whole rows, it passes rows through without rebuilding them, and
column pruning still applies to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], version: Column) -> DataFrame:
    """Return the full row with the highest ``version`` for each key, including nulls."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(version.desc()))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. This sorts by ``key``, which is fastest with the highest-cardinality column first."""
    return latest_per_key(df, key, F.col(key[0]))
