"""Personalised PageRank over multiple weighted graphs at once, running entirely in the JVM."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.groups import row_count, with_group_totals
from rosterflow.session import cached, get_shuffle_partitions
from rosterflow.storage import Scratch, materialize

DAMPING = 0.85
TOLERANCE = 1e-3
# A node with more outgoing edges than this has its edges salted into multiple buckets to limit skew.
EDGES_PER_PART = 100_000
_KEY = ("graph", "node")


def personalised_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``graph``, ``node`` and ``rank`` for each node reached by a random walk that restarts at the seeds.

    ``edges`` has ``graph``, ``node``, ``target`` and a positive ``weight``; ``seeds`` has the same without ``target``.
    The walk restarts with probability ``1 - damping``, and always at a dangling node. Ranks are visit probabilities and
    sum to one per graph. Iteration stops once their total change is below ``tolerance``, and each iteration is
    materialized to shared storage.
    """
    with Scratch() as scratch:
        edges = scratch.keep(_partition_edges(edges), "edges")
        seeds = with_group_totals(
            seeds, ["graph"], "node", whole=(F.sum, F.col("weight"))
        )
        initial_state = seeds.selectExpr(
            *_KEY, "weight / whole AS seed", "0D AS inflow", "0D AS before"
        )
        state = scratch.keep(
            _aggregate_state(initial_state, edges.select(*_KEY, "parts")), "ranks"
        )

        rank = F.col("seed")
        # Cache the edges partitioned by join key, so later iterations only shuffle the ranks.
        with cached(
            edges.repartition(get_shuffle_partitions(edges.sparkSession), *_KEY, "part")
        ) as cached_edges:
            for _ in range(math.ceil(math.log(tolerance / 2, damping))):
                state = scratch.keep(
                    _propagate_ranks(state, damping * rank, cached_edges),
                    "ranks",
                    replacing=state,
                )
                totals = (
                    state.groupBy("graph")
                    .agg(F.sum("inflow"), F.sum(F.abs(F.expr("inflow - before"))))
                    .collect()
                )
                restart_probs = (
                    F.when(F.col("graph") == graph, 1 - total_inflow)
                    for graph, total_inflow, _ in totals
                )
                rank = F.col("inflow") + F.coalesce(*restart_probs, F.lit(0)) * F.col(
                    "seed"
                )
                if all(2 * delta < tolerance for _, _, delta in totals):
                    break
        return materialize(
            state.select(*_KEY, rank.alias("rank")).where("rank > 0"), "ranks"
        )


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Normalise edge weights per source node (``share``), and salt each edge (``part``) into ``parts`` buckets."""
    with_totals = with_group_totals(
        edges, _KEY, "target", whole=(F.sum, F.col("weight")), degree=row_count()
    )
    n_buckets = F.ceil(F.col("degree") / EDGES_PER_PART)
    salt_columns = n_buckets.alias("parts"), F.pmod(
        F.xxhash64("target"), n_buckets
    ).alias("part")
    return with_totals.select(
        *_KEY, "target", F.expr("weight / whole AS share"), *salt_columns
    )


def _propagate_ranks(state: DataFrame, outflow: Column, edges: DataFrame) -> DataFrame:
    """Compute each node's new ``inflow``, keeping the previous value in ``before``."""
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    outgoing = (
        state.select(*_KEY, outflow.alias("outflow"), salt)
        .where("outflow > 0")
        .join(edges, [*_KEY, "part"])
    )
    contributions = outgoing.selectExpr(
        "graph", "target AS node", "outflow * share AS inflow"
    )
    return _aggregate_state(
        state.selectExpr(*_KEY, "seed", "parts", "inflow AS before"), contributions
    )


def _aggregate_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    sums = (
        F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
        for name in ("seed", "inflow", "before")
    )
    combined = state.unionByName(updates, allowMissingColumns=True)
    return combined.groupBy(*_KEY).agg(*sums, F.max("parts").alias("parts"))
