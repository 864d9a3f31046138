import random
import re
from collections import Counter

import numpy as np
import pytest

from rosterflow.llm import quality
from rosterflow.llm.corpus import read_corpus
from rosterflow.llm.quality import (
    document_quality,
    apply_quality_rules,
    fit_thresholds,
    compute_text_stats,
    sketch_metrics,
)
from rosterflow.storage import materialize
from tests.llm.support import (
    with_conflicting_columns,
    create_corpus_df,
    in_order,
    generate_text,
    with_edge_case_rows,
)
from tests.support import explain_plan, records, collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(1)
    rows = [
        (size, "".join(rng.choices(["a ", "a ", "b ", "#🙂\n", "\n", "a\r\n"], k=size)))
        for size in range(150)
    ]
    text_at_threshold = (
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}"
    )
    rows = with_edge_case_rows(
        [
            *rows,
            (200, text_at_threshold),
            (201, generate_text(3, 30_000, vocabulary=12)),
        ]
    )
    quality_table = apply_quality_rules(
        with_conflicting_columns(create_corpus_df(spark, rows))
    ).toArrow()
    assert collect_sorted_tuples(quality_table, *BASE_COLUMNS) == in_order(
        reference_quality_metrics(*row) for row in rows
    )
    assert (True, True) not in collect_sorted_tuples(
        quality_table, "base_failed", "kept"
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", " | ")

    rows = [(seed, generate_text(seed, 60), "en", "news") for seed in range(150)]
    rows += [
        (1_000 + seed, make_tabular_text(seed), "en", "tables") for seed in range(30)
    ]
    rows += [(2_000 + seed, make_tabular_text(seed), None, None) for seed in range(25)]
    rows += [
        (3_000 + seed, generate_text(seed, 60), "de", "news") for seed in range(60)
    ]
    test_strata = [
        ("en", "news"),
        ("en", "tiny"),
        ("en", None),
        ("xx", "tables"),
        (None, "tiny"),
    ]
    rows += [
        (5_000 + i, make_tabular_text(i), *stratum)
        for i, stratum in enumerate(test_strata)
    ]
    quality_df = apply_quality_rules(create_corpus_df(spark, rows), least_documents=20)
    assert collect_sorted_tuples(quality_df.where("NOT kept"), "doc_id") == [
        (5_000,),
        (5_001,),
        (5_002,),
        (5_003,),
    ]


def test_merged_sketches_approximate_exact_iqr_fences(spark):
    rows = [
        (
            seed,
            generate_text(seed, 50) + " #" * (seed % 4) + " x" + "*" * seed,
            "en",
            "web",
        )
        for seed in range(1, 200)
    ]
    stats_df = materialize(
        compute_text_stats(create_corpus_df(spark, rows)), "measured"
    )
    sketches_df = sketch_metrics(stats_df.where("doc_id < 60")).union(
        sketch_metrics(stats_df.where("doc_id >= 60"))
    )
    (thresholds,) = records(fit_thresholds(sketches_df))
    ratios = [
        n_symbols / n_words
        for n_symbols, n_words in collect_sorted_tuples(
            stats_df, "n_symbols", "n_words"
        )
    ]
    q1, q3 = np.quantile(ratios, [0.25, 0.75])
    assert thresholds["fences"]["symbols"]["most"] == pytest.approx(
        q3 + 3 * (q3 - q1), rel=3 * quality.SKETCH_RELATIVE_ACCURACY
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, None)]])
def test_rejects_all_rows_when_no_thresholds_can_be_fitted(spark, rows):
    assert collect_sorted_tuples(
        apply_quality_rules(create_corpus_df(spark, rows)), "doc_id", "kept"
    ) == [(row[0], False) for row in rows]


def test_recorded_corpus_is_filtered_by_quality_without_python_udfs(
    spark, recorded_data
):
    docs_df = read_corpus(spark, recorded_data)
    quality_df = document_quality(spark, recorded_data)
    assert collect_sorted_tuples(quality_df, *BASE_COLUMNS) == [
        reference_quality_metrics(*row)
        for row in collect_sorted_tuples(docs_df, "doc_id", "text")
    ]
    labelled_df = quality_df.where("NOT base_failed").join(
        read_corpus(spark, recorded_data, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_tuples(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        explain_plan(sketch_metrics(compute_text_stats(docs_df)))
        + explain_plan(quality_df),
    )
