"""Blocking for a set similarity join, using prefix filtering on the document-by-shingle incidence matrix.

Two sets with Jaccard similarity ``t`` share at least ``t * size`` shingles, where ``size`` is the size of either set.
So if columns are ordered by document frequency (``holders``), their rarest shared column is followed by nearly that
many more. Only such prefix columns assign a row to a block. A column's blocking key is its pivot, the minimum node that
contains it, so the many columns shared by one cluster of near-duplicates produce few blocks.

Rows with mostly unique shingles join no block, and boilerplate forms a block only for rows that contain little else.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.arrays import (
    HashLookup,
    Ragged,
    delta_decode,
    mix64,
    run_start_mask,
    to_utf8_bytes,
    delta_encode,
)
from rosterflow.llm.shingles import shingle_sets
from rosterflow.llm.tasks import once_per_worker, sliced_udf, rebatch_by_text_size

# Columns are hash-partitioned into groups of about this many entries, and each group is counted in memory.
ENTRIES_PER_GROUP = 500_000
# Maximum number of hot columns (the most frequent within input slices) to salt across all groups. Every other column
# stays in a single group.
BUSY_COLUMNS = 1 << 18
_HOT_SHINGLE_MIN_SETS = 4
_PACKED_TEXT_BYTES = 4 << 20
# Number of hash bits that identify a non-hot column within its group. Colliding columns are counted as one, which can
# add a row to a block but never exclude it.
_CODE_BITS = 31


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``key`` with a unique ``node``, its set ``size``, 128-bit ``digest`` and hot columns (``busy``)."""
    fields = "size: bigint, digest: struct<a: bigint, b: bigint>, busy: array<struct<shingle: bigint, holders: bigint>>"
    summary = sliced_udf(
        texts.sparkSession, partial(_summarize_slice, width=width), f"struct<{fields}>"
    )(F.col("text"))
    summaries = texts.select("key", summary.alias("row"))
    return summaries.select(
        "key", "row.*", F.monotonically_increasing_id().alias("node")
    )


def _summarize_slice(texts: pa.Array, width: int) -> pa.Array:
    sets = shingle_sets(texts, width)
    a, b = (
        Ragged(values, sets.counts).reduce(np.add).view(np.int64)
        for values in (sets.values, mix64(sets.values))
    )
    digests = pa.StructArray.from_arrays([a, b], ["a", "b"])
    return pa.StructArray.from_arrays(
        [sets.counts, digests, _find_hot_shingles_in_slice(sets, a)],
        ["size", "digest", "busy"],
    )


def _find_hot_shingles_in_slice(sets: Ragged, digests: np.ndarray) -> pa.Array:
    """Find shingles in several distinct sets, and list each under the containing set with the minimum digest."""
    distinct_rows = np.unique(digests, return_index=True)[1]
    entries = sets.take(distinct_rows)
    shingles, doc_freqs = np.unique(entries.values, return_counts=True)
    shingles, doc_freqs = (
        values[doc_freqs >= _HOT_SHINGLE_MIN_SETS] for values in (shingles, doc_freqs)
    )
    positions, shingle_indices = HashLookup(shingles).matches(entries.values)
    rows = distinct_rows[
        entries.owners()[positions[np.unique(shingle_indices, return_index=True)[1]]]
    ]
    hot_shingles = pa.StructArray.from_arrays(
        [shingles.view(np.int64), doc_freqs], ["shingle", "holders"]
    )
    return Ragged(
        hot_shingles.take(np.argsort(rows)), np.bincount(rows, minlength=len(digests))
    ).to_arrow()


def block_members(
    summaries: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Assign sets to blocks, returning ``block``, ``node``, ``size`` and ``reach``.

    Any two similar sets share a block in which the ``reach`` of each is at least their overlap. ``summaries`` comes
    from ``summarize_shingle_sets``. ``sets`` has one summary per digest, and ``texts`` has their node and text.
    """
    get_hot_columns = once_per_worker(
        summaries.sparkSession, _HotColumns, *_collect_hot_columns(summaries)
    )
    num_groups = (sets.agg(F.sum("size")).first()[0] or 0) // ENTRIES_PER_GROUP + 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _PACKED_TEXT_BYTES):
            nodes, first_rows = np.unique(batch["node"].to_numpy(), return_index=True)
            yield _pack_entries(
                nodes,
                shingle_sets(batch["text"].take(first_rows), width),
                get_hot_columns(),
                num_groups,
            )

    packed = texts.mapInArrow(pack_batches, "group bigint, codes binary, nodes binary")
    shared_entries = packed.groupBy("group").applyInArrow(
        lambda group: _get_shared_entries(group, get_hot_columns()),
        "node bigint, holders bigint, block bigint",
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("block"))
    )
    ranked = shared_entries.withColumn("reach", suffix_length.cast("bigint")).join(
        sets.select("node", "size"), "node"
    )
    in_prefix = 100 * F.col("reach") >= percent * F.col("size")
    return (
        ranked.where(in_prefix)
        .groupBy("block", "node", "size")
        .agg(F.max("reach").alias("reach"))
    )


def _collect_hot_columns(summaries: DataFrame) -> list[np.ndarray]:
    slice_counts = summaries.select(F.inline("busy"), "digest.a")
    totals = slice_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("a").alias("pivot")
    )
    most_frequent = totals.orderBy(F.desc("holders"), "shingle").limit(BUSY_COLUMNS)
    return [column.to_numpy() for column in most_frequent.toArrow().columns]


class _HotColumns:
    """Document frequencies and pivots of the salted columns, which no single task sees in full.

    The join stays exact regardless of these values.
    """

    def __init__(self, shingles: np.ndarray, holders: np.ndarray, pivots: np.ndarray):
        order = np.argsort(shingles.view(np.uint64))
        self.lookup = HashLookup(shingles.view(np.uint64)[order])
        self.holders = holders[order]
        self.pivots = pivots[order]


def _pack_entries(
    nodes: np.ndarray, sets: Ragged, hot_columns: _HotColumns, num_groups: int
) -> pa.RecordBatch:
    """Pack entries into one row per column group. Vectorized, since a large corpus yields nearly one row per entry."""
    nodes = np.repeat(nodes, sets.counts)
    partition_keys = sets.values.copy()
    hot_positions, hot_codes = hot_columns.lookup.matches(sets.values)
    partition_keys[hot_positions] += mix64(nodes[hot_positions].view(np.uint64))
    # The lowest codes are reserved for hot columns.
    codes = (sets.values >> 64 - _CODE_BITS).astype(np.uint32) + len(
        hot_columns.holders
    )
    codes[hot_positions] = hot_codes
    group_ids = (partition_keys % num_groups).astype(np.min_scalar_type(num_groups))
    order = np.argsort(group_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(group_ids[order]))
    counts = np.diff(starts, append=len(order))
    return pa.record_batch(
        {
            "group": group_ids[order[starts]].astype(np.int64),
            "codes": Ragged(codes[order], counts).to_binary(),
            "nodes": delta_encode(Ragged(nodes[order], counts)).to_binary(),
        }
    )


def _get_shared_entries(group: pa.Table, hot_columns: _HotColumns) -> pa.Table:
    """Return a group's entries for columns with a document frequency greater than one."""
    codes, nodes = (
        to_utf8_bytes(group[name].combine_chunks()) for name in ("codes", "nodes")
    )
    codes = codes.values.view(np.uint32)
    nodes = delta_decode(nodes).values

    order = np.argsort(codes)
    starts = np.flatnonzero(run_start_mask(codes[order]))
    postings = Ragged(nodes[order], np.diff(starts, append=len(order)))
    codes = codes[order[starts]]
    doc_freqs = postings.counts.copy()
    pivots = postings.reduce(np.minimum)
    is_hot = codes < len(hot_columns.holders)
    doc_freqs[is_hot], pivots[is_hot] = (
        hot_columns.holders[codes[is_hot]],
        hot_columns.pivots[codes[is_hot]],
    )

    shared_columns = np.flatnonzero(doc_freqs > 1)
    entries = postings.take(shared_columns)
    column_indices = np.repeat(shared_columns, entries.counts)
    return pa.table(
        {
            "node": entries.values,
            "holders": doc_freqs[column_indices],
            "block": pivots[column_indices],
        }
    )
