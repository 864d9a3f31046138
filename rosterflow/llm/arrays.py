"""Ragged arrays: variable-length rows stored as a flat NumPy array plus per-row counts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` consists of the next ``counts[i]`` elements of ``values``."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert an Arrow list array, treating null rows as empty."""
        return cls(
            lists.flatten().to_numpy(),
            lists.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(self.counts), pa.int32()), self.values
        )

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row's values as raw bytes, which ``to_utf8_bytes`` reads back."""
        offsets = pa.array(
            counts_to_offsets(self.counts) * self.values.itemsize, pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self.counts), [None, offsets, pa.py_buffer(self.values)]
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views."""
        offsets = counts_to_offsets(self.counts).tolist()
        return (
            self.values[start:end]
            for start, end in zip(offsets, offsets[1:], strict=False)
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index."""
        return Ragged(
            self.values[
                concat_ranges(
                    counts_to_offsets(self.counts)[indices], self.counts[indices]
                )
            ],
            self.counts[indices],
        )

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``, preserving the dtype. Empty rows reduce to zero."""
        result = np.zeros(len(self.counts), self.values.dtype)
        non_empty = np.flatnonzero(self.counts)
        result[non_empty] = ufunc.reduceat(
            self.values, counts_to_offsets(self.counts)[non_empty]
        )
        return result

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices],
            np.diff(np.searchsorted(indices, counts_to_offsets(self.counts))),
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = Ragged(self.values.copy(), self.counts)
        for row in sorted_rows.rows():
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[counts_to_offsets(self.counts)[np.flatnonzero(self.counts)]] = True
        return sorted_rows.where(is_first)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each row."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def delta_encode(rows: Ragged) -> Ragged:
    """Delta-encode rows of 64-bit integers as LEB128 varints. Ascending rows compress well."""
    deltas = np.diff(rows.values, prepend=0)
    row_starts = counts_to_offsets(rows.counts)[np.flatnonzero(rows.counts)]
    deltas[row_starts] = rows.values[row_starts]
    deltas = deltas.view(np.uint64)
    lengths = 1 + np.searchsorted(
        1 << np.arange(7, 64, 7, dtype=np.uint64), deltas, "right"
    )
    encoded = (
        np.repeat(deltas, lengths) >> 7 * concat_ranges(0, lengths).view(np.uint64)
    ).astype(np.uint8) | 0x80
    encoded[np.cumsum(lengths) - 1] &= 0x7F
    return Ragged(encoded, Ragged(lengths, rows.counts).reduce(np.add))


def delta_decode(encoded: Ragged) -> Ragged:
    """Decode the output of ``delta_encode``."""
    is_last_byte = encoded.values < 0x80
    lengths = np.diff(np.flatnonzero(is_last_byte), prepend=-1)
    counts = encoded.where(is_last_byte).counts
    payloads = (encoded.values & 0x7F).astype(np.int64) << 7 * concat_ranges(0, lengths)
    prefix_sums = counts_to_offsets(Ragged(payloads, lengths).reduce(np.add))
    return Ragged(
        prefix_sums[1:]
        - np.repeat(prefix_sums[counts_to_offsets(counts)[:-1]], counts),
        counts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def odd_constants(count: int) -> np.ndarray:
    """Return ``count`` deterministic, pseudorandom, odd 64-bit multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


class HashLookup:
    """Binary search over sorted hashes, with a bitmap of their low bits to filter out most misses first."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._mask = (1 << min(24, max(16, (64 * len(hashes)).bit_length()))) - 1
        self._present = np.zeros(self._mask + 1, bool)
        self._present[hashes & self._mask] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into ``probes`` and into the sorted hashes."""
        candidates = np.flatnonzero(
            self._present.take((probes & self._mask).astype(np.intp))
        )
        starts, ends = (
            np.searchsorted(self._hashes, probes[candidates], side)
            for side in ("left", "right")
        )
        return np.repeat(candidates, ends - starts), concat_ranges(
            starts, ends - starts
        )


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text. Nulls become empty rows."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )
