"""The abuse and the credential in these documents are made up for the test."""

import math

import sentencepiece

import corpus_pipeline
from rosterflow.llm.corpus import read_tokenizer_file
from rosterflow.llm.pieces import MODEL_FILE
from tests.llm.support import (
    create_corpus_df,
    make_near_duplicate,
    in_order,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


def data_folder(spark, workspace, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        workspace.save(
            create_corpus_df(spark, tables.get(name, []), name), f"{name}.parquet"
        )
    return workspace.root


def test_applies_all_stages_and_preserves_clean_documents_above_broadcast_threshold(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("rosterflow.operators.joins._size_as_json", lambda _: math.inf)
    benchmark_text = generate_text(-1, 30)
    clean_rows = with_edge_case_rows(
        [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100, 200)]
    )
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 120)} you worthless idiot")
        for doc_id in range(20)
    ]
    # The near-duplicate with the lower ID is toxic and is dropped before deduplication, so document 100 is retained.
    toxic_rows.append((20, f"{generate_text(100, 120)} you worthless idiot"))
    duplicate_rows = [
        (300, generate_text(101, 120)),
        (301, make_near_duplicate(generate_text(102, 120), 1, 1)),
    ]
    leak_rows = [
        (400, f"{generate_text(400, 200)} {benchmark_text} {generate_text(401, 200)}"),
        (500, "log in with password=hunter22 today"),
    ]
    labels = [(doc_id, 1, int(doc_id < 100)) for doc_id in range(0, 200, 2)]
    documents = clean_rows + toxic_rows + duplicate_rows + leak_rows
    input_dir = data_folder(
        spark,
        workspace,
        documents=documents,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(MODEL_FILE)
    )
    expected = [
        (doc_id, tokenizer.encode(text or ""))
        for doc_id, text in {*clean_rows, (500, "log in with password=[SECRET] today")}
    ]
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir), "doc_id", "ids"
    ) == in_order(expected)


def test_empty_tables_pass_through_all_stages(spark, workspace):
    assert corpus_pipeline.run(spark, data_folder(spark, workspace)).count() == 0
