import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm.arrays import Ragged, to_utf8_bytes
from rosterflow.llm.chunks import CachedChunkEncoder
from rosterflow.llm.corpus import read_corpus, read_tokenizer_file
from rosterflow.llm.grammar import compress, pack_bits, unpack_bits
from rosterflow.llm.token_files import (
    TOKENIZER_FILE,
    TextEncoder,
    read_token_range,
    read_tokens,
    stored_token_index,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_STRINGS,
    with_conflicting_columns,
    create_corpus_df,
    in_order,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples
from tests.test_task_failures import fail_first_task_attempt

REPETITIVE_TOKENS = st.lists(
    st.sampled_from([[0], [1], [1, 1, 1], [0, 1, 2], [70_000, 2]]), max_size=150
).map(lambda runs: np.array([id for run in runs for id in run], np.int32))


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_file(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return TextEncoder(definition)


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_TOKENS, st.integers(0, 200), st.integers(0, 400))
def test_grammar_expands_any_token_range(ids, start, end):
    grammar = compress(ids)
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, end).tolist() == ids[start:end].tolist()


def test_grammar_rules_nest_and_store_expanded_lengths():
    grammar = compress(np.tile(np.arange(16), 1_000))
    assert len(grammar.symbols) + len(grammar.left) < 60
    for rule, length in enumerate(grammar.lengths):
        assert (
            len(
                grammar._replace(
                    symbols=np.array([grammar.terminals + rule], np.uint32)
                ).expand()
            )
            == length
        )


def test_compress_replaces_more_frequent_overlapping_pair():
    ids = [
        id
        for filler in range(10, 19)
        for id in ([1, 2, 3, filler] if filler < 14 else [2, 3, filler])
    ]
    grammar = compress(np.array(ids))
    assert (grammar.left[0], grammar.right[0]) == (2, 3)


@given(st.lists(st.integers(0, 2**32 - 1)) | st.lists(st.just(0)))
def test_bit_packing_round_trip(values):
    assert unpack_bits(pack_bits(np.array(values, np.uint32))).tolist() == values


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from([*"as1é.'| \n\t\r  \x85\x1c", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == list(
        map(plain_ids, texts)
    )


def test_normalising_tokenizer_encodes_full_texts():
    definition = read_tokenizer_file("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_STRINGS]
    expected = tokenizers.Tokenizer.from_buffer(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert TextEncoder(definition).encode(pa.array(texts)).to_arrow().to_pylist() == [
        row.ids for row in expected
    ]


@pytest.mark.parametrize(
    ("memory_bytes", "expected"),
    [(1 << 20, ["a", " b", " c"]), (0, ["a", " b", " c", " b"])],
)
def test_chunks_are_reencoded_only_after_cache_eviction(memory_bytes, expected):
    cache_misses = []

    def encode(chunks: pa.Array) -> Ragged:
        cache_misses.extend(chunks.to_pylist())
        return Ragged(
            to_utf8_bytes(chunks).values.astype(np.int32), to_utf8_bytes(chunks).counts
        )

    chunk_encoder = CachedChunkEncoder(encode, memory_bytes)
    for text in ("a b b", "a c", "a b c"):
        raw = to_utf8_bytes(pa.array([text]))
        assert (
            bytes(chunk_encoder.encode(raw, raw.values == ord(" ")).values.tolist())
            == text.encode()
        )
    assert cache_misses == expected


def test_edge_case_rows_round_trip_with_task_retries_and_range_reads(
    spark, workspace, definition, plain_ids
):
    rows = with_edge_case_rows(
        [(100 - i, generate_text(i, 150, vocabulary=50)) for i in range(120)]
    )
    write_tokens(
        with_conflicting_columns(
            fail_first_task_attempt(create_corpus_df(spark, rows))
        ),
        workspace.root,
        definition,
        shard_text_bytes=10_000,
    )
    stored_rows = collect_sorted_tuples(
        read_tokens(spark, workspace.root), "start", "doc_id", "ids"
    )
    assert in_order(row[1:] for row in stored_rows) == in_order(
        (id, [*plain_ids(text), 2]) for id, text in rows
    )
    assert [row[1] for row in stored_rows] == [id for id, _ in in_order(rows)]
    assert [row[0] for row in stored_rows] == list(
        accumulate((len(row[2]) for row in stored_rows[:-1]), initial=0)
    )

    all_tokens = [id for row in stored_rows for id in row[2]]
    for start, end in (
        (0, 1),
        (4_321, 30_000),
        (len(all_tokens) - 5, len(all_tokens) + 5),
        (9, 9),
    ):
        range_rows = collect_sorted_tuples(
            read_token_range(spark, workspace.root, start, end)
        )
        assert [id for _, ids in range_rows for id in ids] == all_tokens[start:end]


def test_empty_input_writes_empty_token_store(spark, workspace, definition):
    write_tokens(create_corpus_df(spark, []), workspace.root, definition)
    assert (
        read_tokens(spark, workspace.root).count()
        == read_token_range(spark, workspace.root, 0, 9).count()
        == 0
    )


def test_recorded_corpus_token_index_matches_reference_tokenizer(
    spark, recorded_data, plain_ids
):
    expected, start = [], 0
    for doc_id, text in collect_sorted_tuples(
        read_corpus(spark, recorded_data), "doc_id", "text"
    ):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_sorted_tuples(stored_token_index(spark, recorded_data)) == expected
