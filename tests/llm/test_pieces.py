import itertools

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm.corpus import read_corpus, read_tokenizer_file
from rosterflow.llm.pieces import (
    MODEL_FILE,
    PieceCodec,
    decode_pieces,
    document_pieces,
    encode_pieces,
)
from rosterflow.llm.viterbi import Lattice
from tests.llm.support import (
    EDGE_CASE_STRINGS,
    with_conflicting_columns,
    create_corpus_df,
    in_order,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import explain_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text() | st.text("etaoin \n.-=▁é"), min_size=1, max_size=4))
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [
        library.decode(row) for row in token_ids.to_pylist()
    ]


def test_unigram_model_without_byte_fallback_matches_sentencepiece(model):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto.FromString(model)
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    model_proto.trainer_spec.byte_fallback = False
    del model_proto.pieces[3:259]
    for piece_id, piece in enumerate(model_proto.pieces):
        piece.score = -4 - (piece_id * 37 % 64) / 8
    unigram_model = model_proto.SerializeToString()
    texts = [*filter(None, EDGE_CASE_STRINGS), generate_text(1, 300), "𒀀𒀁 𒀂"]
    expected = sentencepiece.SentencePieceProcessor(model_proto=unigram_model).encode(
        texts
    )
    assert PieceCodec(unigram_model).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=3), st.integers(-9, -1)),
    st.text("ab", max_size=12),
)
def test_streaming_viterbi_finds_optimal_segmentation(multi_char_scores, text):
    scores = {"a": -3, "b": -4} | multi_char_scores

    def compute_best_score(suffix: str) -> int:
        return max(
            (
                scores[piece] + compute_best_score(suffix[len(piece) :])
                for piece in scores
                if suffix.startswith(piece)
            ),
            default=0,
        )

    pieces = list(Lattice(scores, merging=False).segment(text))
    assert ("".join(pieces), sum(map(scores.get, pieces))) == (
        text,
        compute_best_score(text),
    )


@pytest.mark.parametrize("merging", [True, False])
def test_segments_infinite_stream_with_bounded_lookahead(merging):
    lattice = Lattice(
        {"a": -5, "b": -5, "c": -5, "ab": -1, "bc": -2, "abc": -3}, merging
    )
    consumed_chars = []
    emitted_length = 0
    for piece in itertools.islice(
        lattice.segment(
            consumed_chars.append(c) or c for c in itertools.cycle("abcbcab")
        ),
        1_000,
    ):
        emitted_length += len(piece)
        assert len(consumed_chars) - emitted_length <= 9


def test_finds_optimal_segmentation_when_paths_never_converge():
    pieces = list(Lattice({"a": -3, "aa": -1}, merging=False).segment("a" * 50_001))
    assert (pieces.count("aa"), pieces.count("a")) == (25_000, 1)


def test_encodes_and_decodes_edge_case_rows_without_truncation(spark, model, library):
    rows = with_edge_case_rows([(1, "a literal ▁ reads as a space")])
    encoded_df = encode_pieces(
        with_conflicting_columns(create_corpus_df(spark, rows)), model
    )
    expected_ids = [library.encode(text or "") for _, text in rows]
    expected = [
        (row[0], ids, len(ids), row[0] != 1, library.decode(ids))
        for row, ids in zip(rows, expected_ids, strict=True)
    ]
    assert collect_sorted_tuples(decode_pieces(encoded_df, model)) == in_order(expected)


def test_decode_handles_null_control_invalid_byte_and_unknown_ids(
    spark, model, library
):
    rows = [(0, None), (1, [1, 261, 2]), (2, [261, 200]), (3, [None, -1, 32_000])]
    decoded_df = decode_pieces(
        table(spark, "doc_id bigint, ids array<int>", rows), model
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [
        (0, ""),
        (1, "t"),
        (2, "t�"),
        (3, library.decode([0]) * 3),
    ]


def test_empty_table_returns_no_rows(spark, model):
    assert encode_pieces(create_corpus_df(spark, []), model).count() == 0


def test_recorded_corpus_matches_sentencepiece_without_shuffle(
    spark, recorded_data, library
):
    result_df = document_pieces(spark, recorded_data)
    rows = collect_sorted_tuples(read_corpus(spark, recorded_data), "doc_id", "text")
    assert collect_sorted_tuples(result_df, "doc_id", "ids", "round_trip") == [
        (doc_id, library.encode(text), True) for doc_id, text in rows
    ]
    assert "Exchange" not in explain_plan(result_df)
