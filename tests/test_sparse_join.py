"""Tests for joining wide rows to a lookup table that is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.bloom import BloomTable
from rosterflow.operators.joins import sparse_join
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit_bytes", [0, 2_000, 1 << 20])
def test_sparse_join_matches_regular_join_for_any_filter_size(spark, how, limit_bytes):
    df = spark.range(6_000).selectExpr(
        "nullif(id div 2, 0) AS key", "id AS block", "'x' AS likely", "1 AS `a.b`"
    )
    lookup_df = spark.range(0, 4_000, 7).selectExpr(
        "int(nullif(id, 0)) AS key", "id AS value"
    )
    assert collect_sorted_tuples(
        sparse_join(df, lookup_df, "key", how, limit_bytes)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_broadcast_bloom_filter_respects_size_limit_and_rejects_most_absent_keys(spark):
    bloom = BloomTable.broadcast(spark.range(0, 100_000, 20), "id", limit_bytes=8_000)
    candidates_df = bloom.probe(spark.range(100_000), "id", "likely").where("likely")
    assert bloom.blocks.count() == 100
    assert (
        candidates_df.where(F.col("id") % 20 == 0).count() == 5_000
        and candidates_df.count() < 7_000
    )
