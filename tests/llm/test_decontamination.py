import re

import pytest

from rosterflow.llm.corpus import read_corpus
from rosterflow.llm.decontamination import (
    BLOCK_BYTES,
    benchmark_leaks,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    with_conflicting_columns,
    create_corpus_df,
    make_near_duplicate,
    in_order,
    generate_text,
    with_edge_case_rows,
)
from tests.support import explain_plan, collect_sorted_tuples


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def extract_shingles(text: str | None, width: int) -> set[tuple]:
        words = re.findall(rb"[^\s!-/:-@\[-`{-~]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        } - {()}

    item_shingles = [
        (item_id, shingles, len(min(shingles)))
        for item_id, text in set(items)
        if (shingles := extract_shingles(text, 5))
    ]
    overlaps = []
    for doc_id, text in docs:
        doc_shingles = {
            width: extract_shingles(text, width)
            for width in {width for _, _, width in item_shingles}
        }
        overlaps += [
            (doc_id, item_id, len(shingles & doc_shingles[width]), len(shingles))
            for item_id, shingles, width in item_shingles
        ]
    return in_order(
        overlap for overlap in overlaps if 100 * overlap[2] >= 80 * overlap[3]
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 6_000])
def test_contamination_matches_brute_force_across_item_sizes(spark, block_bytes):
    sizes = [2, 4, 5, 6, 14, 24, 37, 68, 300, 900]
    items = [
        (item_id, generate_text(1_000 + item_id, size))
        for item_id, size in enumerate(sizes)
    ]
    docs = []
    for _, item in items:
        words = item.split()
        split_item = f"{' '.join(words[: len(words) // 2])} {generate_text(7, 3_000)} {' '.join(words[len(words) // 2 :])}"
        for variant in (
            item,
            item.upper().replace(" ", ",\n"),
            make_near_duplicate(item, 1, 1),
            " ".join(words[:-2]),
            split_item,
        ):
            docs.append(
                (
                    len(docs),
                    f"{generate_text(len(docs), 700)} {variant} {generate_text(-len(docs), 11 * len(docs))}",
                )
            )
    docs = with_edge_case_rows([*docs, docs[20], (None, items[5][1])])
    items += [items[4], (20, None), (21, " ?! "), (None, items[6][1]), (22, "a " * 50)]

    input_dfs = with_conflicting_columns(
        create_corpus_df(spark, docs)
    ), with_conflicting_columns(create_corpus_df(spark, items, "benchmark"))
    matches_df = find_contamination(*input_dfs, block_bytes=block_bytes)
    expected = brute_force_contamination(docs, items)
    assert (
        collect_sorted_tuples(
            matches_df, "doc_id", "item_id", "shared_shingles", "item_shingles"
        )
        == expected
    )
    assert (23, 4, 8, 10) in expected


def test_preserves_clean_rows_that_share_an_id_with_a_contaminated_row(spark):
    item = generate_text(1, 30)
    clean_rows = [
        (1, generate_text(2, 90)),
        (1, generate_text(2, 90)),
        (None, generate_text(3, 90)),
        (4, None),
        (5, make_near_duplicate(item, 1, 4)),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(
            spark, [*clean_rows, (None, f"before {item} after"), (1, item)]
        )
    )
    decontaminated_df = drop_contaminated(
        docs_df, create_corpus_df(spark, [(1, item)], "benchmark")
    )
    assert collect_sorted_tuples(decontaminated_df) == collect_sorted_tuples(
        with_conflicting_columns(create_corpus_df(spark, clean_rows))
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "a b")])],
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, docs, items):
    assert (
        find_contamination(
            create_corpus_df(spark, docs), create_corpus_df(spark, items, "benchmark")
        ).count()
        == 0
    )


def test_recorded_corpus_matches_brute_force_without_shuffle(spark, recorded_data):
    docs_df = read_corpus(spark, recorded_data)
    benchmark_df = read_corpus(spark, recorded_data, "benchmark")
    expected = brute_force_contamination(
        collect_sorted_tuples(docs_df, "doc_id", "text"),
        collect_sorted_tuples(benchmark_df),
    )
    leaks = collect_sorted_tuples(benchmark_leaks(spark, recorded_data))
    assert (
        [(row[0], item_id) for row in leaks if row[1] for item_id in row[2]]
        == [overlap[:2] for overlap in expected]
        != []
    )
    assert len(leaks) == docs_df.count()
    assert "Exchange" not in explain_plan(find_contamination(docs_df, benchmark_df))
