"""Exact connected components for graphs of any diameter and node degree.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Every node merges into the neighbour with the smallest hash, which shrinks any graph by a constant factor per iteration,
so the total work is linear in the number of edges. Iteration stops when no edges remain.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.groups import SALT_COLUMN, salt
from rosterflow.operators.joins import choose_join_strategy
from rosterflow.storage import Scratch, materialize


def build_star_edges(node_tokens: DataFrame) -> DataFrame:
    """Build edges ``a``-``b`` that connect distinct (``node``, ``token``) rows by token: one per row, not per pair.

    Each node links to the minimum node in its token's salt bucket, and those link to the token's overall minimum node.
    """
    salted = node_tokens.withColumn(SALT_COLUMN, salt(node_tokens, "node"))
    local_edges = salted.withColumn(
        "leader", F.min("node").over(Window.partitionBy("token", SALT_COLUMN))
    )
    leaders = local_edges.where(F.col("node") == F.col("leader"))
    leader_edges = leaders.withColumn(
        "leader", F.min("node").over(Window.partitionBy("token"))
    )
    edges = local_edges.unionByName(leader_edges).where(
        F.col("node") != F.col("leader")
    )
    return edges.select(F.col("leader").alias("a"), F.col("node").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` on an edge ``a``-``b`` with its ``component``, identified by one of the component's nodes."""
    with Scratch() as scratch:
        edges = scratch.keep(edges.select("a", "b"), "edges")
        contractions = []
        for iteration in count():
            leaders = scratch.keep(_choose_leaders(edges, iteration), "leaders")
            join = choose_join_strategy(leaders)
            contractions.append((leaders, join))
            edges = scratch.keep(
                _contract_edges(edges, leaders, join), "edges", replacing=edges
            )
            if not edges.count():
                break

        labels, join = contractions.pop()
        for leaders, next_join in reversed(contractions):
            merged = join(
                leaders,
                labels.toDF("component", "merged_into"),
                ["component"],
                "left",
                spread_by="node",
            )
            labels, join = (
                merged.select(
                    "node", F.coalesce("merged_into", "component").alias("component")
                ),
                next_join,
            )
        return materialize(labels, "components")


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    # The first iteration orders by node id, which collapses every star centred on its minimum node in one pass.
    ranks = {
        endpoint: F.xxhash64(F.lit(iteration), endpoint) if iteration else F.lit(0)
        for endpoint in ("a", "b")
    }
    ranked = (
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        edges = join(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            spread_by=other_endpoint,
        )
    leader_cols = ("a_leader", "b_leader")
    cross_edges = edges.where(F.col("a_leader") != F.col("b_leader"))
    return cross_edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    ).distinct()
