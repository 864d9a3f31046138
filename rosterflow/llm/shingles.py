"""Compute 64-bit hashes of words and word n-grams directly from text bytes, without allocating a string for each."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rosterflow.llm.arrays import (
    Ragged,
    mix64,
    odd_constants,
    counts_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)

_SPACE = ord(" ")
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    return bytes.maketrans(
        f"{upper}{separators}".encode(), f"{lower}{' ' * len(separators)}".encode()
    )


# Translation tables that map word separators to spaces. Both also lowercase ASCII letters.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


class WordSpans(NamedTuple):
    """Word offsets and lengths in a normalized byte buffer, with the word count of each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> Ragged:
        """Hash each word, using only its first ``max_bytes`` bytes if given."""
        lengths = np.minimum(self.lengths, max_bytes) if max_bytes else self.lengths
        hashes = mix64(self._load(self.starts, lengths)) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        blocks = self._load(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        ) ^ mix64(offsets.astype(np.uint64))
        hashes[long_word_idx] += Ragged(mix64(blocks), block_counts).reduce(np.add)
        return Ragged(hashes, self.counts)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> WordSpans:
    """Split each text into word spans. Null text yields no words."""
    raw = to_utf8_bytes(texts)
    data = b" ".join([b"", *raw.rows(), b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2].copy()
    return WordSpans(
        data,
        starts,
        edges[1::2] - starts,
        np.diff(np.searchsorted(starts, counts_to_offsets(raw.counts + 1))),
    )


def shingle_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles in order. Shorter texts yield one shingle, or none without words."""
    padding = width - 1
    starts = counts_to_offsets(word_hashes.counts + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[concat_ranges(starts[:-1], word_hashes.counts)] = word_hashes.values
    sums = sum(
        padded[offset : offset + starts[-1]] * factor
        for offset, factor in enumerate(odd_constants(width))
    )
    counts = np.maximum(word_hashes.counts - padding, np.minimum(word_hashes.counts, 1))
    return Ragged(mix64(sums[concat_ranges(starts[:-1], counts)]), counts)


def shingle_sets(
    texts: pa.Array, width: int, translation_table: bytes = WHITESPACE_TRANSLATION
) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    return shingle_hashes(
        split_words(texts, translation_table).hashes(), width
    ).distinct()
