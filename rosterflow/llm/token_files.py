"""Store a corpus as a single sequence of token IDs in grammar-compressed files that support random access.

A store is a directory with two Parquet tables, so that Spark commits it as a whole on any file system:

* ``shards`` has one row per batch of consecutive documents: the bit-packed arrays of its ``Grammar``, its
  ``doc_ids`` with their token ``counts``, and its ``offset`` and ``size`` in tokens within its ``part``.
* ``parts`` has one row per task that wrote shards, with ``base``, the global offset of its first token.
"""

import json
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.arrays import Ragged, counts_to_offsets, to_utf8_bytes
from rosterflow.llm.chunks import CachedChunkEncoder
from rosterflow.llm.corpus import read_corpus, read_tokenizer_file, sanitized_text
from rosterflow.llm.grammar import Grammar, compress, pack_bits, unpack_bits
from rosterflow.llm.tasks import (
    once_per_worker,
    slice_by_size,
    rebatch_by_text_size,
    set_default_batch_size,
)
from rosterflow.storage import make_unique_path, save

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SHARD_TEXT_BYTES = 4 << 20

_GRAMMAR_ARRAY_FIELDS = ("left", "right", "lengths", "symbols")
_SHARD_SCHEMA = (
    "part bigint, offset bigint, size bigint, doc_ids array<bigint>, counts array<bigint>, terminals bigint, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_ARRAY_FIELDS)
)
# Each row holds megabytes of bit-packed data, so check the page size after every row and skip further compression.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_BYTES_PER_CALL = 2 << 10
_BLANK, _VISIBLE, _LETTER, _MARK = 1, 2, 4, 8


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: bytes,
    eos_id: int = EOS_TOKEN_ID,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id``, and write all token IDs to a new store in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a ``tokenizers`` file; its special tokens are not added. Null text is treated as
    empty. All rows are written, including duplicates: null IDs sort first, and the text hash breaks ties. Other columns
    are ignored.
    """
    set_default_batch_size(docs.sparkSession)
    get_encoder = once_per_worker(docs.sparkSession, TextEncoder, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in rebatch_by_text_size(batches, shard_text_bytes):
            encoded = get_encoder().encode(batch["text"])
            ids = np.insert(
                encoded.values, counts_to_offsets(encoded.counts)[1:], eos_id
            )
            grammar = compress(ids)
            metadata = {
                "part": [TaskContext.get().partitionId()],
                "offset": [offset],
                "size": [len(ids)],
            }
            doc_index = {
                "doc_ids": Ragged(batch["doc_id"], [len(batch)]).to_arrow(),
                "counts": [encoded.counts + 1],
            }
            packed_arrays = {
                name: [pack_bits(getattr(grammar, name))]
                for name in _GRAMMAR_ARRAY_FIELDS
            }
            yield pa.record_batch(
                metadata
                | doc_index
                | {"terminals": [grammar.terminals]}
                | packed_arrays
            )
            offset += len(ids)

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    sorted_df = texts_df.orderBy("doc_id", F.xxhash64("text"))
    shards_df = save(
        sorted_df.mapInArrow(encode_partition, _SHARD_SCHEMA),
        f"{path}/shards",
        **_WRITE_OPTIONS,
    )
    parts_df = shards_df.groupBy("part").agg(F.sum("size").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    save(parts_df.select("part", base_offset.alias("base")), f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a store into rows of ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    The checksum covers the decoded token IDs, including the EOS token, as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            ids = Ragged(
                grammar.expand().astype("<u4", copy=False),
                np.array(shard["counts"], np.int64),
            )
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + counts_to_offsets(ids.counts)[:-1],
                "n_tokens": ids.counts,
                "ids_crc32": pa.array(map(zlib.crc32, ids.rows()), pa.int64()),
            }
            if with_ids:
                columns["ids"] = Ragged(
                    ids.values.view(np.int32), ids.counts
                ).to_arrow()
            yield pa.record_batch(columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return _read_shards_with_offsets(spark, path).mapInArrow(
        decode, f"{schema}, ids array<int>" if with_ids else schema
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the token IDs at positions ``[start, end)``, as one row of ``start`` and ``ids`` per overlapping shard.

    Only the files of parts that overlap the range are read, and only the symbols that cover it are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            overlap_start = max(start, shard["start"])
            ids = grammar.expand(overlap_start - shard["start"], end - shard["start"])
            yield pa.record_batch(
                {"start": [overlap_start], "ids": [ids.astype(np.int32)]}
            )

    parts_df = spark.read.parquet(f"{path}/parts").where(F.col("base") < end)
    first_part, last_part = parts_df.agg(
        F.max(F.when(F.col("base") <= start, F.col("part"))), F.max("part")
    ).first()
    shards_df = _read_shards_with_offsets(spark, path).where(
        F.col("part").between(first_part or 0, last_part or 0)
    )
    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("size"), F.lit(end)
    )
    return shards_df.where(overlaps_range).mapInArrow(
        decode, "start bigint, ids array<int>"
    )


def stored_token_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new store, then read back each document's offset, token count and checksum."""
    path = make_unique_path(spark, "tokens")
    write_tokens(
        read_corpus(spark, data_dir),
        path,
        read_tokenizer_file(TOKENIZER_FILE, tokenizer_dir),
    )
    return read_tokens(spark, path, with_ids=False)


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    # Small enough to broadcast: one row per task that wrote the store.
    parts_df = F.broadcast(spark.read.parquet(f"{path}/parts"))
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(parts_df, "part")
    )
    return shards_df.withColumn("start", F.col("base") + F.col("offset"))


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            yield shard, Grammar(
                shard["terminals"],
                *(unpack_bits(shard[name]) for name in _GRAMMAR_ARRAY_FIELDS),
            )


class TextEncoder:
    """A ``tokenizers`` wrapper that caches the encoding of each distinct word for plain byte-level tokenizers."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._chunks = (
            CachedChunkEncoder(self._encode_chunks)
            if _splits_before_words(config)
            else None
        )

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._kinds = _build_byte_class_table(
            [token["content"] for token in config["added_tokens"]]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text."""
        if self._chunks is None:
            ids_per_text = [self._ids(text) for text in texts.to_pylist()]
            return Ragged.from_arrow(pa.array(ids_per_text, pa.list_(pa.int32())))
        text_bytes = to_utf8_bytes(texts)
        return self._chunks.encode(text_bytes, self._token_starts(text_bytes))

    def _token_starts(self, texts: Ragged) -> np.ndarray:
        """Return a non-exhaustive mask of positions where the byte-level pre-tokenizer splits regardless of context."""
        byte_classes = np.frombuffer(
            texts.values.tobytes().translate(self._kinds), np.uint8
        )
        prev_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_start = np.zeros(len(byte_classes), bool)
        is_start[:-1] = (prev_class & _BLANK != 0) & (next_class & _VISIBLE != 0)
        is_start[counts_to_offsets(texts.counts)[1:][texts.counts > 0] - 1] = False
        is_start[1:] |= is_start[:-1] & (texts.values[:-1] != ord(" "))
        is_start[1:] |= (prev_class & _LETTER != 0) & (next_class & _MARK != 0)
        return is_start

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "add_special_tokens": False,
            "is_pretokenized": isinstance(text, list),
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        sizes = pc.binary_length(chunks)
        id_batches = (
            self._ids(chunks[row_slice].to_pylist())
            for row_slice in slice_by_size(sizes, _BYTES_PER_CALL)
        )
        ids = np.concatenate([np.array(batch, np.int32) for batch in id_batches])
        # Byte-level tokenization is lossless, so chunk boundaries can be recovered from the token lengths.
        return Ragged(
            ids,
            np.diff(
                np.searchsorted(
                    counts_to_offsets(self._token_bytes[ids]),
                    counts_to_offsets(sizes.to_numpy()),
                )
            ),
        )


def _build_byte_class_table(added_tokens: list[str]) -> bytes:
    byte_classes = np.where(np.arange(256) > ord(" "), _VISIBLE, 0).astype(np.uint8)
    # These bytes may start a non-ASCII whitespace character or an added token.
    byte_classes[
        [0xC2, 0xE1, 0xE2, 0xE3, *(token.encode()[0] for token in added_tokens)]
    ] = 0
    byte_classes[list(b" \t\n\r")] = _BLANK
    byte_classes[list(string.ascii_letters.encode())] |= _LETTER
    byte_classes[
        [ord(char) for char in set(string.punctuation).difference(*added_tokens)]
    ] |= _MARK
    return byte_classes.tobytes()


def _splits_before_words(config: dict) -> bool:
    """Return whether the tokenizer preserves every byte and starts a token at each space that precedes a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    visible_ascii = set(string.ascii_letters + string.digits + string.punctuation)
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            char in model["vocab"]
            for char in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            visible_ascii.issuperset(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
