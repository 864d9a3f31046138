"""SentencePiece encoding and decoding, producing the same token ids as the SentencePiece library.

The library is only used to load the model and normalise text. Segmentation uses the streaming search in ``viterbi``.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.arrays import Ragged, run_start_mask, to_utf8_bytes
from rosterflow.llm.chunks import CachedChunkEncoder
from rosterflow.llm.corpus import read_corpus, read_tokenizer_file, sanitized_text
from rosterflow.llm.tasks import once_per_worker, sliced_udf
from rosterflow.llm.viterbi import Lattice

MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece's whitespace marker.
SPACE = "▁"
_SLICE_BYTES = 2 << 20


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``model`` is a serialized unigram or BPE model. Returns one row per input row, regardless of its id, and treats null
    text as empty. Out-of-vocabulary characters use byte fallback if the model has byte pieces; otherwise each run of
    them becomes one unknown id. ``round_trip`` is true if the ids decode to exactly the original text, and false if
    encoding is lossy, as it is for a literal U+2581.
    """
    get_codec = once_per_worker(docs.sparkSession, PieceCodec, model)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(get_codec().decode(ids), texts)], ["ids", "round_trip"]
        )

    result_type = "struct<ids: array<int>, round_trip: boolean>"
    encoded = sliced_udf(docs.sparkSession, encode, result_type, _SLICE_BYTES)(
        sanitized_text()
    )
    n_tokens = F.size("encoded.ids").cast("bigint").alias("n_tokens")
    encoded_docs = docs.select("doc_id", encoded.alias("encoded"))
    return encoded_docs.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trip")


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Decode the ``ids`` column into the ``text`` column.

    A null list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids are treated as
    the unknown id. Byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    get_codec = once_per_worker(df.sparkSession, PieceCodec, model)
    decode = sliced_udf(
        df.sparkSession,
        lambda ids: get_codec().decode(ids),
        "string",
        size_of=pc.list_value_length,
    )
    return df.withColumn("text", decode(F.col("ids")))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the 32,000-piece model, and check whether each one round-trips."""
    return encode_pieces(
        read_corpus(spark, data_dir), read_tokenizer_file(MODEL_FILE, tokenizer_dir)
    )


class PieceCodec:
    """Per-worker encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = {
            int(piece[1:-1], 16): i
            for i, piece in enumerate(pieces)
            if processor.is_byte(i)
        }
        self._unknown = processor.unk_id()
        self._lattice = Lattice(
            {piece: processor.get_score(i) for piece, i in self._ids.items()},
            self._merges(),
        )
        self._parts_pieces = _find_boundary_byte_pairs(self._ids)
        self._chunks = CachedChunkEncoder(self._encode_chunks)

        id_to_bytes = {
            i: piece.replace(SPACE, " ").encode() for piece, i in self._ids.items()
        }
        id_to_bytes |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        id_to_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        # The decode table's second half is for a text's first piece, and omits the prefix space added by normalisation.
        adds_prefix = processor.normalize("a").startswith(SPACE)
        decoded = [id_to_bytes.get(i, b"") for i in range(len(pieces))]
        stripped = [
            text[adds_prefix and piece.startswith(SPACE) :]
            for text, piece in zip(decoded, pieces, strict=True)
        ]
        self._spellings = pa.array(decoded + stripped, pa.binary())
        self._spelled = np.array(list(map(bool, decoded)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        utf8 = to_utf8_bytes(
            pa.array(
                [self._model.normalize(text) for text in texts.to_pylist()],
                pa.large_string(),
            )
        )
        chunk_starts = np.zeros(len(utf8.values), bool)
        chunk_starts[1:] = self._parts_pieces[
            utf8.values[:-1].astype(np.uint16) << 8 | utf8.values[1:]
        ]
        ids = self._chunks.encode(utf8, chunk_starts)
        if not self._byte_ids:
            ids = ids.where(
                (ids.values != self._unknown)
                | run_start_mask(ids.values)
                | run_start_mask(ids.owners())
            )
        return ids.to_arrow()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._spelled)
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        ids = Ragged(ids, counts).where(self._spelled[ids])
        for row in ids.rows():
            row[:1] += vocab_size
        joined = pc.binary_join(
            Ragged(self._spellings.take(ids.values), ids.counts).to_arrow(), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _merges(self) -> bool:
        """Return whether this is a BPE model. Only unigram models support n-best encoding."""
        try:
            self._model.nbest_encode_as_ids("a", 1)
        except RuntimeError:
            return True
        return False

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        ids, offsets, piece_to_id = [], [0], self._ids
        for chunk in chunks.to_pylist():
            for piece in self._lattice.segment(chunk):
                if piece in piece_to_id:
                    ids.append(piece_to_id[piece])
                elif self._byte_ids:
                    ids += [self._byte_ids[byte] for byte in piece.encode()]
                else:
                    ids.append(self._unknown)
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.diff(offsets))


def _find_boundary_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that are always token boundaries, as no piece or character contains them."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        is_boundary[first, second] = False
    return is_boundary.reshape(-1)
