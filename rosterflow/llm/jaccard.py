"""Exact similarity self-join of documents, using the Jaccard similarity of their word n-grams.

Overlap counts are the entries of ``A @ A.T``, where ``A`` is the document-by-shingle incidence matrix. Identical sets
are deduplicated into one row of ``A``, and ``incidence`` groups rows into blocks that cover every pair able to meet the
threshold. Each block is partitioned into stripes of bounded size, and each required pair of stripes is multiplied as a
tile. A tile filters out pairs below the minimum overlap for their set sizes, and returns one row per matched set rather
than one per pair.

Comparing shingles by their 64-bit hashes is the only approximation.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.arrays import Ragged
from rosterflow.llm.corpus import join_by_key, read_corpus, row_key
from rosterflow.llm.incidence import block_members, summarize_shingle_sets
from rosterflow.llm.overlaps import label_components, overlap_counts, similar_pair_mask
from rosterflow.llm.shingles import shingle_sets
from rosterflow.llm.tasks import sliced_udf
from rosterflow.operators.components import connected_components
from rosterflow.operators.groups import row_count, with_group_totals
from rosterflow.operators.joins import broadcast_if_small, sparse_join
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.storage import Scratch, materialize

STRIPE_ROWS = 768
# A set with more shingles than this counts as multiple rows when sizing stripes.
_SHINGLES_PER_ROW = 512
# Bit flags: already in the block's largest component, or can only be the larger set of a matching pair.
# Two rows that share a flag do not need to be compared.
_SETTLED, _FRINGE = 1, 2
_NUM_ROW_CLASSES = 4


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    *,
    count_links: bool = False,
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) per input row.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if their sets of ``width``-word
    shingles have a Jaccard similarity of at least ``percent``. A text with fewer words forms a single shingle. Null or
    blank texts have no links. Duplicate rows are linked to each other, and ``component_id`` is null only if every id in
    the component is null. Columns other than ``doc_id`` and ``text`` are ignored.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. For a large cluster of
    near-duplicates, counting multiplies a quadratic number of stripe pairs; components alone need a linear number.
    """
    components = _assign_components(docs, width, percent, count_links, stripe_rows)
    columns = [
        F.col("size").alias("n_shingles"),
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    return components.select("key.doc_id", *columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, preserving all columns.

    Duplicate rows are reduced to one. Documents with no words form singleton components, so all of them are kept.
    """
    components = _assign_components(docs, width, percent, False, STRIPE_ROWS)
    duplicates = components.where(F.col("node") != F.col("keeper.node"))
    survivor_duplicates = duplicates.where(F.col("key") == F.col("keeper.key"))
    keyed_columns = row_key().alias("key"), F.struct("*").alias("row")
    tied_rows = join_by_key(docs, survivor_duplicates, "left_semi").select(
        *keyed_columns
    )
    return join_by_key(docs, duplicates, "left_anti").union(
        deduplicate_by_key(tied_rows, ["key"]).select("row.*")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the corpus into connected components at 85% Jaccard similarity of four-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir), width=4, percent=85)


def _assign_components(
    docs: DataFrame, width: int, percent: int, count_links: bool, stripe_rows: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100.")
    texts = docs.select(row_key().alias("key"), "text")
    with Scratch() as scratch:
        summaries = scratch.keep(summarize_shingle_sets(texts, width), "shingled")
        aggregates = {"original": (F.min, F.col("node")), "copies": row_count()}
        rows = scratch.keep(
            with_group_totals(summaries.drop("busy"), ["digest"], "node", **aggregates),
            "copies",
        )
        unique_sets = rows.where("node = original AND size > 0")

        node_texts = texts.join(
            broadcast_if_small(unique_sets.select("key", "node")), "key"
        ).select("node", "text")
        members = scratch.keep(
            block_members(summaries, unique_sets, node_texts, width, percent),
            "block-members",
        )
        members = scratch.keep(
            _assign_stripes(members, percent, stripe_rows), "stripes", replacing=members
        )
        blocks = members.groupBy("node").agg(F.collect_list("block").alias("blocks"))
        candidates = scratch.keep(
            unique_sets.select("key", "node", "copies").join(blocks, "node"),
            "candidates",
        )
        shingles = sliced_udf(
            docs.sparkSession,
            partial(_int64_shingle_sets, width=width),
            "array<bigint>",
        )(F.col("text"))
        candidate_texts = sparse_join(texts, candidates.select("key", "node"), "key")
        matrix = deduplicate_by_key(candidate_texts, ["node"]).select(
            "node", shingles.alias("shingles")
        )
        matrix = scratch.keep(
            matrix.join(candidates.drop("key"), "node") if count_links else matrix,
            "matrix",
        )

        multiply = partial(_multiply, matrix=matrix, percent=percent)
        if count_links:
            links = scratch.keep(
                multiply(_replicate_to_tiles(members, _stripe_indices())), "links"
            )
            components = connected_components(links)
            link_counts = links.groupBy(F.col("b").alias("node")).agg(
                F.sum("partners").alias("partners")
            )
            components = components.join(link_counts, "node")
        else:
            components = _compute_components(members, multiply, scratch).withColumn(
                "partners", F.lit(0)
            )
        return materialize(
            _propagate_components(rows, components), "similarity-classes"
        )


def _int64_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    sets = shingle_sets(texts, width)
    return Ragged(sets.values.view(np.int64), sets.counts).to_arrow()


def _assign_stripes(members: DataFrame, percent: int, stripe_rows: int) -> DataFrame:
    """Prune blocks that cannot contain a match, and hash-partition the rest into ``stripes``.

    The stripe count is based on ``share``, the fraction of a stripe that each row occupies. At threshold ``t``, the
    smaller set of a matching pair shares at least ``2t / (1 + t)`` of its shingles; rows that cannot are flagged as
    ``fringe``. The row with the highest possible overlap ratio is the block's ``hub``, such as the original of many
    edited copies.
    """
    row_weight = F.greatest(F.lit(1), F.col("size") / _SHINGLES_PER_ROW) / stripe_rows
    is_fringe = (100 + percent) * F.col("reach") < 2 * percent * F.col("size")
    aggregates = {
        "sets": row_count(),
        "weight": (F.sum, F.col("share")),
        "all_fringe": (F.min, F.col("fringe")),
        "best": (F.min, F.struct(-F.col("reach") / F.col("size"), "node")),
    }
    flagged = members.withColumns(
        {"share": F.least(row_weight, F.lit(1)), "fringe": is_fringe}
    )
    blocks = with_group_totals(flagged, ["block"], "node", **aggregates).where(
        "sets > 1 AND NOT all_fringe"
    )
    n_stripes = F.ceil("weight")
    cols = {
        "hub": F.expr("node = best.node"),
        "stripe": F.pmod(F.xxhash64("node"), n_stripes),
        "stripes": n_stripes,
    }
    return blocks.withColumns(cols).select("block", "node", "share", "fringe", *cols)


def _compute_components(
    members: DataFrame, multiply: Callable[[DataFrame], DataFrame], scratch: Scratch
) -> DataFrame:
    """Compute connected components, skipping comparisons between rows already known to be connected.

    The first pass compares each stripe with itself, its adjacent stripes and its block's hub, which fully covers blocks
    of one or two stripes. In larger blocks it connects most of a near-duplicate cluster, leaving few rows to compare
    with all others in the second pass.
    """
    stripe = F.col("stripe")
    large_blocks = members.where("stripes > 2")
    adjacent = F.sequence(
        F.greatest(stripe - 1, F.lit(0)), F.least(stripe + 1, F.col("stripes") - 1)
    )
    hub_replicas = large_blocks.where("hub").withColumn(
        "stripe", F.explode(F.array_remove(_stripe_indices(), stripe))
    )
    components = connected_components(
        multiply(
            _replicate_to_tiles(members, adjacent).union(
                _replicate_to_tiles(hub_replicas, F.array(stripe))
            )
        )
    )
    if not large_blocks.count():
        return components

    labelled = large_blocks.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    with_sizes = with_group_totals(
        labelled, ["block", "component"], "node", sets=row_count()
    )
    links = multiply(_build_remaining_tiles(scratch.keep(with_sizes, "large-blocks")))
    return connected_components(links.select("a", "b").union(components))


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign each row class its own stripes, with interleaved ids, and pair the classes that share no flag."""
    blocks = with_group_totals(
        members, ["block"], "node", main=(F.max, F.struct("sets", "component"))
    )
    in_main_component = F.col("component") == F.col("main.component")
    flagged = blocks.withColumn(
        "kind",
        _SETTLED * in_main_component.cast("int")
        + _FRINGE * F.col("fringe").cast("int"),
    )
    flags = F.col("kind")
    weights = {
        f"weight_{i}": (F.sum, F.when(flags == i, F.col("share")))
        for i in range(_NUM_ROW_CLASSES)
    }
    n_stripes = F.array(*(F.ceil(F.round(weight, 9)) for weight in weights))

    def get_paired_stripes(other_flags: int) -> Column:
        stripe_ids = F.sequence(
            F.lit(other_flags),
            _NUM_ROW_CLASSES * n_stripes[other_flags] - 1,
            F.lit(_NUM_ROW_CLASSES),
        )
        return F.when(flags.bitwiseAND(other_flags) == 0, stripe_ids)

    weighted = with_group_totals(flagged, ["block"], "node", **weights)
    striped = weighted.withColumn(
        "stripe",
        _NUM_ROW_CLASSES * F.pmod(F.xxhash64("node"), n_stripes[flags]) + flags,
    )
    return _replicate_to_tiles(
        striped,
        F.flatten(
            F.array_compact(F.array(*map(get_paired_stripes, range(_NUM_ROW_CLASSES))))
        ),
    )


def _stripe_indices() -> Column:
    return F.sequence(F.lit(0), F.col("stripes") - 1)


def _replicate_to_tiles(members: DataFrame, paired_stripes: Column) -> DataFrame:
    """Replicate each member to every tile (``low``, ``high``) that pairs its stripe with one of ``paired_stripes``."""
    paired = members.select(
        "block", "node", "stripe", F.explode(paired_stripes).alias("other")
    )
    return paired.withColumns(
        {"low": F.least("stripe", "other"), "high": F.greatest("stripe", "other")}
    ).drop("other")


def _multiply(tiles: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    grouped = tiles.join(matrix, "node").groupBy("block", "low", "high")
    return grouped.applyInArrow(
        lambda tile: _multiply_tile(tile, percent),
        "a bigint, b bigint, partners bigint",
    )


def _multiply_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched set ``b``, the minimum node ``a`` of its component within the tile, and its link count."""
    tile = tile.sort_by("node")
    is_similar = similar_pair_mask(
        Ragged.from_arrow(tile["shingles"].combine_chunks()), percent
    )
    nodes = tile["node"].to_numpy()
    has_match = is_similar.any(0) | is_similar.any(1)
    roots = label_components(len(nodes), *np.nonzero(is_similar))
    counts = (
        _count_tile_neighbors(tile, is_similar)
        if "blocks" in tile.column_names
        else np.zeros(len(nodes), np.int64)
    )
    return pa.table(
        {
            "a": nodes[roots[has_match]],
            "b": nodes[has_match],
            "partners": counts[has_match],
        }
    )


def _count_tile_neighbors(tile: pa.Table, is_similar: np.ndarray) -> np.ndarray:
    """Count each set's neighbors. A pair is counted only in the tile of its two stripes, in its first common block."""
    blocks = Ragged.from_arrow(tile["blocks"].combine_chunks())
    stripes = tile["stripe"].to_numpy()
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    pair_mask = is_similar & (stripes[:, None] + stripes == low + high)
    pair_mask &= overlap_counts(blocks.where(blocks.values < block)) == 0
    return (pair_mask | pair_mask.T) @ tile["copies"].to_numpy()


def _propagate_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Propagate each set's component to its duplicates, and select the row to keep for each component."""
    aggregates = {
        "found": (F.max, F.col("component")),
        "linked": (F.max, F.col("partners")),
    }
    joined = with_group_totals(
        rows.join(components, "node", "left"), ["original"], "node", **aggregates
    )
    is_empty = F.col("size") == 0
    clustered = joined.withColumns(
        {
            "class": F.struct(
                F.coalesce("found", "original"), F.when(is_empty, F.col("key"))
            ),
            "n_links": F.when(is_empty, 0).otherwise(
                F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
            ),
        }
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key", "node")
    result = with_group_totals(clustered, ["class"], "node", keeper=(F.min, sort_key))
    return result.select(
        "key",
        "node",
        "size",
        "n_links",
        "keeper",
        F.col("keeper.key.doc_id").alias("component_id"),
    )
