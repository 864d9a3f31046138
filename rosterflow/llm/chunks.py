"""Cached tokenization, which avoids re-encoding repeated words.

Text can be split at any byte boundary that no token spans, and the chunks encoded independently. Words repeat so often
that a worker that caches their token ids only has to encode a small fraction of its input.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterflow.llm.arrays import Ragged, counts_to_offsets

MAX_CACHE_BYTES = 56 << 20


class CachedChunkEncoder:
    """Caches ``encode`` results per chunk. Above ``max_cache_bytes``, evicts all chunks not in the latest batch."""

    def __init__(
        self,
        encode: Callable[[pa.Array], Ragged],
        max_cache_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode = encode
        self._memory_bytes = max_cache_bytes
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Ragged, split_mask: np.ndarray) -> Ragged:
        """Return token ids for each row of UTF-8 bytes. ``split_mask`` marks bytes guaranteed to start a token."""
        row_offsets = counts_to_offsets(texts.counts)
        is_boundary = np.append(split_mask, True)
        is_boundary[row_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(texts.values)
        )
        dict_encoded = chunks.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(
            ids.values,
            np.diff(
                counts_to_offsets(ids.counts)[np.searchsorted(offsets, row_offsets)]
            ),
        )

    def _ids_of(self, chunks: pa.Array) -> Ragged:
        # Build the hash table on the smaller side (the requested chunks) and probe it with the cached chunks.
        request_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            new_chunks = chunks.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new_chunks).to_arrow()]
            )
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        ids = self._ids.take(cache_indices)
        if self._chunks.nbytes + self._ids.nbytes > self._memory_bytes:
            self._chunks, self._ids = chunks, ids
        return Ragged.from_arrow(ids)
