"""Compute one tile of the product of a document-by-shingle incidence matrix and its transpose."""

from itertools import count

import numpy as np

from rosterflow.llm.arrays import Ragged, run_start_mask

# A column uses dense multiplication if it is nonzero in more than 1 / _DENSE_ROWS_DIVISOR of the rows.
_DENSE_ROWS_DIVISOR = 24
_DENSE_MIN_ROWS = 4
_DENSE_COLUMN_BATCH_SIZE = 1024


def overlap_counts(sets: Ragged) -> np.ndarray:
    """Return a square matrix whose entry ``[i, j]``, for ``i < j``, is the intersection size of sets ``i`` and ``j``."""
    n_sets = len(sets.counts)
    order = np.argsort(sets.values, kind="stable")
    doc_freqs = np.diff(
        np.flatnonzero(run_start_mask(sets.values[order])), append=len(order)
    )
    columns = Ragged(sets.owners()[order], doc_freqs)
    is_dense = doc_freqs > max(_DENSE_MIN_ROWS, n_sets // _DENSE_ROWS_DIVISOR)

    overlaps = np.zeros((n_sets, n_sets), np.int32)
    _add_sparse(overlaps, columns.take(np.flatnonzero(~is_dense & (doc_freqs > 1))))
    dense_indices = np.flatnonzero(is_dense)
    for start in range(0, len(dense_indices), _DENSE_COLUMN_BATCH_SIZE):
        _add_dense(
            overlaps,
            columns.take(dense_indices[start : start + _DENSE_COLUMN_BATCH_SIZE]),
        )
    return np.triu(overlaps, 1)


def _add_sparse(overlaps: np.ndarray, columns: Ragged) -> None:
    row_ids = columns.values
    column_ids = np.append(columns.owners(), -1)
    entries = np.arange(len(row_ids))
    for offset in count(1):
        entries = entries[column_ids[entries + offset] == column_ids[entries]]
        if not len(entries):
            return
        np.add.at(
            overlaps.reshape(-1),
            row_ids[entries] * len(overlaps) + row_ids[entries + offset],
            np.int32(1),
        )


def _add_dense(overlaps: np.ndarray, columns: Ragged) -> None:
    block = np.zeros((len(overlaps), len(columns.counts)), np.float32)
    block[columns.values, columns.owners()] = 1
    overlaps += (block @ block.T).astype(np.int32)


def similar_pair_mask(sets: Ragged, percent: int) -> np.ndarray:
    """Return a mask of the pairs ``[i, j]``, for ``i < j``, whose Jaccard similarity is at least ``percent``."""
    overlaps = overlap_counts(sets)
    return (100 + percent) * overlaps.astype(
        np.int64
    ) - percent * sets.counts >= percent * sets.counts[:, None]


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum index in its connected component, given undirected edges ``src``-``dst``."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents
