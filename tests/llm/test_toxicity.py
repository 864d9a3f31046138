"""The abuse in these texts is made up for the test."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm.corpus import read_corpus
from rosterflow.llm.label_model import UNKNOWN_LABEL, fit_label_model
from rosterflow.llm.toxicity import (
    document_toxicity,
    drop_toxic,
    train_toxicity,
    read_training_labels,
)
from rosterflow.llm.voters import VOTERS, Voters, extract_terms
from tests.llm.support import (
    with_conflicting_columns,
    create_corpus_df,
    make_near_duplicate,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples

SLURS = ["zorgle", "vexnik", "quaxel", "jybbit", "wonkyx"]


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 40)} {', '.join(random.Random(seed).sample(SLURS, 2)).title()}! {generate_text(-seed, 40)}"


def test_label_model_learns_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.1, 0.03], [0.8, 0.6, 0.5, 0.7, 0.9]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(np.intp)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN_LABEL))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.firing_rates()[:, :5] == pytest.approx(rates, abs=0.04)
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.dependence()[3, 5] > 20 * model.dependence()[0, 1]
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1], [1, 0, 0, 0, 1, 0]])
    )
    assert correlated < 0.1 < 0.8 < independent


def test_labelled_texts_use_leave_one_out_voting():
    texts = pa.array(["zorg", "SHUT UP, you absolute idiot"])
    mined_terms = pa.table(
        {
            "term": extract_terms(texts[:1])[0].values.view(np.int64),
            "toxic": [3.0],
            "clean": [0.0],
        }
    )
    voters = Voters(mined_terms, toxic_share=0.1)

    def get_firing_voters(labels: np.ndarray | None) -> list[list[str]]:
        return [
            np.array(VOTERS)[row > 0].tolist()
            for row in voters.vote(voters.observe(texts), labels)
        ]

    assert get_firing_voters(None) == [
        ["suspect_words_1"],
        ["insults", "attack", "dismissal"],
    ]
    assert get_firing_voters(np.array([1, 1]))[0] == []


def test_learns_unknown_slurs_without_false_positives_from_near_duplicates(spark):
    toxic_rows = [(id, generate_toxic_text(id)) for id in range(1, 120)]
    toxic_rows += [
        (id, f"{make_near_duplicate(generate_text(0, 80), id, 1)} zorgle vexnik")
        for id in range(200, 400)
    ]
    clean_rows = with_edge_case_rows(
        [(id, generate_text(id, 80)) for id in range(1_000, 1_800)]
    )
    labels = [(id, None, int(id < 1_000)) for id in range(0, 1_800, 2)] + [
        (2, None, 0),
        (None, 1, 1),
        (1_001, 1, None),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(
            spark, [*toxic_rows, (None, generate_toxic_text(500)), *clean_rows]
        )
    )
    filtered_df = drop_toxic(
        docs_df, with_conflicting_columns(create_corpus_df(spark, labels, "labels"))
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        with_conflicting_columns(create_corpus_df(spark, clean_rows))
    )


def test_learns_rare_slur_among_many_more_predictive_terms(spark):
    common_terms = [f"{i:05}" for i in range(25_000)]
    toxic_texts = [
        " ".join(random.Random(seed).sample(common_terms, len(common_terms)))
        for seed in range(12)
    ]
    toxic_texts += [f"{generate_text(seed, 20)} zorg" for seed in range(8)]
    rows = list(
        enumerate(
            [*toxic_texts, *(generate_text(seed, 20) for seed in range(100, 500))]
        )
    )
    labels_df = create_corpus_df(
        spark, [(id, None, int(id < len(toxic_texts))) for id, _ in rows], "labels"
    )
    model = train_toxicity(create_corpus_df(spark, rows), labels_df)
    unseen_df = create_corpus_df(
        spark, [(1, f"{generate_text(600, 20)} zorg"), (2, generate_text(600, 20))]
    )
    assert collect_sorted_tuples(
        unseen_df.where(model.score(spark) >= 0.5), "doc_id"
    ) == [(1,)]
    expected_terms, _ = extract_terms(pa.array([*common_terms, "zorg"]))
    assert np.isin(
        expected_terms.values.view(np.int64), model.mined["term"].to_numpy()
    ).all()


def test_trains_on_fixed_voters_without_labels(spark):
    insults = [
        "you stupid idiot",
        "shut up, pathetic loser",
        "you are a worthless moron",
    ]
    rows = [
        (id, f"{generate_text(id, 30)} {insults[id % 3] if id < 30 else ''}")
        for id in range(300)
    ]
    docs_df = create_corpus_df(spark, rows)
    score = train_toxicity(
        docs_df, create_corpus_df(spark, [], "labels"), training_rows=200
    ).score(spark)
    assert collect_sorted_tuples(docs_df.where(score >= 0.5), "doc_id") == [
        (id,) for id in range(30)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_tables_and_texts_are_not_toxic(spark, rows):
    assert drop_toxic(
        create_corpus_df(spark, rows), create_corpus_df(spark, [(1, 1, 0)], "labels")
    ).count() == len(rows)


def test_holdout_set_has_high_precision_and_recall_without_label_leakage(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    scored_df = document_toxicity(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id", "left"
    )
    rows = collect_sorted_tuples(
        scored_df, "doc_id", "held_out", "score", "predicted", "toxic"
    )
    assert all(
        held_out == (zlib.crc32(str(id).encode()) % 5 == 0) for id, held_out, *_ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted, _ in rows
    )
    training_ids = {
        id
        for (id,) in collect_sorted_tuples(
            read_training_labels(spark, data_dir), "doc_id"
        )
    }
    assert training_ids.isdisjoint(id for id, held_out, *_ in rows if held_out)
    holdout_results = [
        (predicted, toxic)
        for _, held_out, _, predicted, toxic in rows
        if held_out and toxic is not None
    ]
    true_pos, false_neg, false_pos = map(
        holdout_results.count, [(1, 1), (0, 1), (1, 0)]
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) > 0 and true_pos >= 0.9 * (
        true_pos + false_pos
    )
