"""Tests that operators that split large groups to handle skew exactly match the unsplit computation."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterflow.operators import ordered
from rosterflow.operators.components import connected_components, build_star_edges
from rosterflow.operators.groups import row_count, with_group_totals
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.ranges import get_covering_blocks
from tests.support import explain_plan, records, collect_sorted_tuples


def assert_scans_equal_windows(df, sliced_df, order_cols):
    value = F.col("value")
    actual_df = ordered.scan_slices(
        sliced_df,
        ["key"],
        before=ordered.lag(value),
        after=ordered.lead(value),
        large=ordered.running_count(value > 500),
        peak=ordered.running_max(value),
    )
    window = Window.partitionBy("key").orderBy(*order_cols)
    window_exprs = (F.lag(value), F.lead(value), F.count_if(value > 500), F.max(value))
    expected_df = df.select(
        "key",
        *order_cols,
        *(expr.over(window).alias(str(i)) for i, expr in enumerate(window_exprs)),
    )
    assert collect_sorted_tuples(
        actual_df, "key", *order_cols, "before", "after", "large", "peak"
    ) == collect_sorted_tuples(expected_df)


def test_slice_by_sample_splits_hot_key_with_identical_timestamps(spark):
    rng = random.Random(1)
    rows = [("hot", 5, n, rng.randrange(1_000)) for n in range(3_000)]
    rows += [
        (f"key {rng.randrange(2_000)}", rng.randrange(9), n, rng.randrange(1_000))
        for n in range(6_000)
    ]
    df = spark.createDataFrame(
        rows, "key string, time bigint, number bigint, value int"
    )
    sliced_df = ordered.slice_by_sample(df, "key", F.array("time", "number"))
    assert (
        max(
            Counter(
                collect_sorted_tuples(sliced_df, "key", ordered.SLICE_COLUMN)
            ).values()
        )
        < 1_000
    )
    assert_scans_equal_windows(df, sliced_df, ["time", "number"])


def test_slice_by_sample_splits_large_group_of_identical_rows(spark):
    sliced_df = ordered.slice_by_sample(
        spark.range(5_000).select(F.lit(1).alias("key")), "key", F.array(F.lit(2**40))
    )
    assert (
        max(Counter(collect_sorted_tuples(sliced_df, ordered.SLICE_COLUMN)).values())
        < 1_000
    )


def test_scans_carry_state_across_empty_offset_slices(spark):
    rng = random.Random(2)
    rows = [
        (key, offset, rng.randrange(1_000))
        for key in "ab"
        for offset in rng.sample(range(-200, 2_000), 300)
    ]
    df = spark.createDataFrame(rows, "key string, msg_offset bigint, value int")
    assert_scans_equal_windows(df, ordered.slice_by_offset(df, bits=3), ["msg_offset"])


def test_group_totals_treat_null_as_a_group(spark):
    df = spark.range(900).select(
        "id", F.nullif(F.least(F.col("id") % 7, F.lit(3)), F.lit(3)).alias("key")
    )
    totals_df = with_group_totals(
        df, ["key"], "id", size=row_count(), least=(F.min, F.col("id"))
    )
    window = Window.partitionBy("key")
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        df.select("*", F.count("*").over(window), F.min("id").over(window))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_join_matches_plain_join_and_broadcasts_only_small_lookups(
    spark, how, limit_bytes
):
    df = spark.range(600).select(
        "id", F.nullif(F.least(F.col("id") % 9, F.lit(5)), F.lit(1)).alias("key")
    )
    lookup_df = spark.createDataFrame(
        [(5, "hot"), (5, "twice"), (2, "rare"), (7, "idle"), (None, "no")],
        ["key", "text"],
    )
    joined_df = lookup_join(
        df, lookup_df, ["key"], how, spread_by="id", limit_bytes=limit_bytes
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )
    assert ("strategy=broadcast" in explain_plan(joined_df, "extended")) == (
        limit_bytes > 0
    )


def test_covering_blocks_span_range_without_gaps_or_overlaps(spark):
    rng = random.Random(3)
    ranges = [
        (0, 0),
        (5, 3),
        (0, 64),
        (63, 65),
        (1, 4_096),
        (-70, 70),
        (0, 2**63 - 1),
        (-(2**63), 2**63 - 1),
    ]
    ranges += [
        tuple(sorted(rng.randrange(2**bits) for _ in range(2))) for bits in range(1, 63)
    ]
    ranges_df = spark.createDataFrame(ranges, "start bigint, end bigint")
    for row in records(
        ranges_df.withColumn(
            "blocks", get_covering_blocks(F.col("start"), F.col("end"))
        )
    ):
        covered_end = row["start"]
        for block_start, size in sorted(
            (block["number"] << block["shift"], 1 << block["shift"])
            for block in row["blocks"]
        ):
            assert block_start == covered_end
            covered_end += size
        assert covered_end == max(row["start"], row["end"])
        assert len(row["blocks"]) <= 11 * 126


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    chain = range(1_000)
    cycle = range(1_000, 1_200)
    star = range(2_000, 2_500)
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (cycle[i - 1], node) for i, node in enumerate(cycle)
    ]
    edges += [(node, star[-1]) for node in star] + [(7_000, 7_001), (7_001, 7_000)]
    nodes_by_component = {}
    for node, component_id in collect_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        nodes_by_component.setdefault(component_id, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(chain),
        list(cycle),
        list(star),
        [7_000, 7_001],
    ]
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def test_star_edge_count_is_linear_when_all_nodes_share_a_token(spark):
    edges_df = build_star_edges(
        spark.range(2_000).select(
            F.col("id").alias("node"), F.lit("switchboard").alias("token")
        )
    )
    assert edges_df.count() == 1_999
    assert (
        connected_components(edges_df).groupBy("component").count().first()["count"]
        == 2_000
    )
