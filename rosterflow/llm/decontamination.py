"""Benchmark decontamination: detect short benchmark items contained in long documents.

A short item has very low Jaccard similarity with a long document that contains it, so plain MinHash misses it. As in
LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), items are therefore partitioned by size. For each partition,
documents are split into windows no larger than its items. If a document contains a fraction ``t`` of an item's
shingles, at any positions, each MinHash of the item collides with that of some window with probability at least
``t / 2``. This bound determines the number of hashes. Every candidate is then verified by exact shingle containment.

The benchmark is indexed in blocks of bounded size that are sent to the tasks, so the search never shuffles documents.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.arrays import (
    HashLookup,
    Ragged,
    odd_constants,
    counts_to_offsets,
    concat_ranges,
)
from rosterflow.llm.corpus import join_by_key, read_corpus, row_key
from rosterflow.llm.shingles import PUNCTUATION_TRANSLATION, shingle_hashes, split_words
from rosterflow.llm.tasks import once_per_worker, sliced_udf
from rosterflow.storage import materialize

BLOCK_BYTES = 8 << 20
# Probability of missing an item whose containment is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-7
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, shared_shingles: bigint, item_shingles: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs where the document has at least ``percent`` of the item's shingle set.

    Rows also include ``shared_shingles``, ``item_shingles`` and their ratio, ``containment``. To be robust to
    reformatting, text is split on ASCII whitespace and punctuation, and ASCII letters are lowercased. Items shorter
    than ``width`` words must appear in full. Documents and items with null text or no words never match. Duplicate
    items are deduplicated, but duplicate documents are not. Null ids are preserved, and other columns are ignored.
    """
    matches = _find_benchmark_matches(docs, benchmark, width, percent, block_bytes)
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return matches.select(
        "key.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        containment.alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    matches = _find_benchmark_matches(docs, benchmark, width, percent, BLOCK_BYTES)
    return join_by_key(
        docs, materialize(matches.select("key").distinct(), "contaminated"), "left_anti"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's ``contaminated`` flag, matching ``item_ids`` and maximum ``containment``."""
    docs = read_corpus(spark, data_dir)
    matches = find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    leaks = matches.groupBy("doc_id").agg(
        F.collect_set("item_id").alias("items"), F.max("containment").alias("most")
    )
    return docs.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("most").isNotNull().alias("contaminated"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
        F.coalesce("most", F.lit(0.0)).alias("containment"),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100.")
    items = materialize(
        benchmark.select(F.col("item_id").cast("bigint"), "text").distinct(),
        "benchmark",
    )
    num_blocks = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1

    def search_block(block: int) -> DataFrame:
        block_items = items.where(
            F.col("text").isNotNull()
            & (F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block)
        )
        get_index = once_per_worker(
            docs.sparkSession, _EnsembleIndex, block_items.toArrow(), width, percent
        )
        matches = sliced_udf(
            docs.sparkSession, lambda texts: get_index().search(texts), _MATCHES_SCHEMA
        )(F.col("text"))
        return docs.select(row_key().alias("key"), matches.alias("hits")).select(
            "key", F.inline("hits")
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def _min_hashes(
    shingles: np.ndarray, starts: np.ndarray, num_hashes: int
) -> Iterator[np.ndarray]:
    """For each of ``num_hashes`` permutations, yield the MinHashes of the windows that begin at ``starts``."""
    values = shingles.astype(np.uint32)
    return (
        np.minimum.reduceat(values * factor, starts)
        for factor in odd_constants(num_hashes).astype(np.uint32)
    )


class _MinHashPartition:
    """MinHash index of the items whose shingle count is in ``[window_size, 2 * window_size)``."""

    def __init__(
        self, sets: Ragged, item_indices: np.ndarray, window_size: int, num_hashes: int
    ):
        item_sets = sets.take(item_indices)
        signatures = np.concatenate(
            list(
                _min_hashes(
                    item_sets.values,
                    counts_to_offsets(item_sets.counts)[:-1],
                    num_hashes,
                )
            )
        )
        order = np.argsort(signatures)
        self._lookup = HashLookup(signatures[order])
        self._items = np.tile(item_indices, num_hashes)[order]
        self._window = window_size
        self._hashes = num_hashes

    def candidates(self, shingles: Ragged) -> Iterator[np.ndarray]:
        """Yield pairs with a MinHash collision in any window, packed as ``doc_index << 32 | item_index``."""
        window_counts = -(-shingles.counts // self._window)
        doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = counts_to_offsets(shingles.counts)[
            doc_indices
        ] + self._window * concat_ranges(0, window_counts)
        for window_hashes in _min_hashes(shingles.values, starts, self._hashes):
            window_indices, entry_indices = self._lookup.matches(window_hashes)
            yield np.unique(
                doc_indices[window_indices] << 32 | self._items[entry_indices]
            )


class _EnsembleIndex:
    """LSH Ensemble index over one block of benchmark items."""

    def __init__(self, items: pa.Table, width: int, percent: int):
        words = split_words(
            items["text"].combine_chunks(), PUNCTUATION_TRANSLATION
        ).hashes()
        self._ids = items["item_id"].combine_chunks()
        self._percent = percent
        self._sets = shingle_hashes(words, width).distinct()
        num_hashes = math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log(1 - percent / 200)
        )
        widths = np.minimum(words.counts, width)
        window_sizes = 1 << np.log2(np.maximum(self._sets.counts, 1)).astype(np.int64)
        self._partitions = {
            shingle_width: [
                _MinHashPartition(
                    self._sets,
                    np.flatnonzero((widths == shingle_width) & (window_sizes == size)),
                    size,
                    num_hashes,
                )
                for size in np.unique(window_sizes[widths == shingle_width]).tolist()
            ]
            for shingle_width in np.unique(widths[widths > 0]).tolist()
        }

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified benchmark matches for each text."""
        words = split_words(texts, PUNCTUATION_TRANSLATION).hashes()
        verified = [np.zeros((3, 0), np.int64)]
        for width, partitions in self._partitions.items():
            shingles = shingle_hashes(words, width)
            pairs = np.unique(
                np.concatenate(
                    [pair for part in partitions for pair in part.candidates(shingles)]
                )
            )
            verified += self._verify(shingles, pairs >> 32, pairs & 0xFFFFFFFF)
        rows, item_indices, overlaps = np.hstack(verified)
        columns = [
            self._ids.take(item_indices),
            overlaps,
            self._sets.counts[item_indices],
        ]
        matches = pa.StructArray.from_arrays(
            columns, ["item_id", "shared_shingles", "item_shingles"]
        )
        return Ragged(
            matches.take(np.argsort(rows, kind="stable")),
            np.bincount(rows, minlength=len(texts)),
        ).to_arrow()

    def _verify(
        self, shingles: Ragged, doc_indices: np.ndarray, item_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        doc_indices, counts = np.unique(doc_indices, return_counts=True)
        doc_sets = shingles.take(doc_indices).distinct()
        for doc_index, doc_set, candidates in zip(
            doc_indices,
            doc_sets.rows(),
            Ragged(item_indices, counts).rows(),
            strict=True,
        ):
            item_sets = self._sets.take(candidates)
            is_shared = (
                doc_set.take(np.searchsorted(doc_set, item_sets.values), mode="clip")
                == item_sets.values
            )
            overlaps = Ragged(is_shared.astype(np.int64), item_sets.counts).reduce(
                np.add
            )
            meets_threshold = 100 * overlaps >= self._percent * item_sets.counts
            yield np.stack([np.full(len(overlaps), doc_index), candidates, overlaps])[
                :, meets_threshold
            ]
