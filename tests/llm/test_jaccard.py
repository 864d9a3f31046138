import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import incidence, jaccard
from rosterflow.llm.arrays import Ragged, delta_decode, to_utf8_bytes, delta_encode
from rosterflow.llm.corpus import read_corpus, row_key
from rosterflow.llm.jaccard import (
    document_components,
    drop_near_duplicates,
    jaccard_join,
)
from rosterflow.llm.overlaps import overlap_counts
from rosterflow.llm.shingles import shingle_sets
from rosterflow.storage import materialize
from tests.llm.support import (
    with_conflicting_columns,
    create_corpus_df,
    make_near_duplicate,
    in_order,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_components(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    """Return (document ID, shingle count, component ID, edge count) for each row by comparing all pairs."""
    shingles = [reference_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return in_order(
        (row[0], len(shingles[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build duplicates, near-duplicates around the threshold, a transitive chain, exact ties, and boilerplate-heavy texts."""
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    chain_words = generate_text(3, 200).split()
    texts = [base_text.upper(), base_text.replace(" ", "\n\t "), *[base_text] * 20]
    texts += [make_near_duplicate(base_text, seed, 1 + seed % 4) for seed in range(70)]
    texts += [
        make_near_duplicate(make_near_duplicate(base_text, 500, 5), seed, 1)
        for seed in range(100, 104)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 7)]
    texts += [" ".join(generate_text(4, 103).split()[:length]) for length in (103, 88)]
    texts += [" ".join(generate_text(5, 103).split()[:length]) for length in (103, 87)]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 30)}" for seed in range(200, 260)
    ]
    texts += [
        "a b c",
        "A  b c",
        "a b",
        "b a",
        "a a a a a a",
        "a a a a",
        make_near_duplicate(generate_text(99, 60_000), 1, 900),
    ]
    return with_edge_case_rows(
        [(i * 37 % 211 - 50, text) for i, text in enumerate(texts)]
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé\x00 \n", max_size=30) | st.text(), max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap_counts(texts, width):
    hashed = [
        set(row.tolist())
        for row in shingle_sets(pa.array(texts, pa.string()), width).rows()
    ]
    unhashed = [reference_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 8) | st.integers(0, 60)), min_size=1, max_size=25)
)
def test_overlap_counts_match_pairwise_intersections(sets):
    counts = overlap_counts(
        Ragged.from_arrow(pa.array(map(sorted, sets), pa.list_(pa.int64())))
    )
    assert (
        counts.tolist()
        == np.triu([[len(a & b) for b in sets] for a in sets], 1).tolist()
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(-(2**63), 2**63 - 1))))
def test_delta_encoding_round_trips_int64_rows(rows):
    encoded = delta_encode(
        Ragged.from_arrow(pa.array(rows, pa.list_(pa.int64())))
    ).to_binary()
    assert delta_decode(to_utf8_bytes(encoded)).to_arrow().to_pylist() == rows
    assert delta_decode(to_utf8_bytes(encoded[1:])).to_arrow().to_pylist() == rows[1:]


def test_components_match_brute_force_when_blocks_span_many_stripes(spark, monkeypatch):
    monkeypatch.setattr(incidence, "ENTRIES_PER_GROUP", 20_000)
    rows = make_near_duplicate_rows()
    result_df = jaccard_join(
        with_conflicting_columns(create_corpus_df(spark, rows)), 4, 85, stripe_rows=8
    )
    assert collect_sorted_tuples(result_df) == [
        row[:3] for row in brute_force_components(rows, 4, 85)
    ]


def test_counts_each_edge_once_when_few_hot_columns_are_tracked(spark, monkeypatch):
    monkeypatch.setattr(incidence, "BUSY_COLUMNS", 30)
    rows = make_near_duplicate_rows()
    result_df = jaccard_join(
        create_corpus_df(spark, rows), 4, 85, count_links=True, stripe_rows=16
    )
    assert collect_sorted_tuples(result_df) == brute_force_components(rows, 4, 85)


def test_column_code_collisions_do_not_change_edges(spark, monkeypatch):
    monkeypatch.setattr(incidence, "_CODE_BITS", 12)
    rows = make_near_duplicate_rows()
    assert collect_sorted_tuples(
        jaccard_join(create_corpus_df(spark, rows), 4, 85, count_links=True)
    ) == brute_force_components(rows, 4, 85)


def test_tile_count_is_linear_for_mutually_dissimilar_near_duplicates(
    spark, monkeypatch
):
    original_multiply = jaccard._multiply
    tile_counts = []

    def multiply_spy(tiles_df, **kwargs):
        tile_counts.append(tiles_df.count())
        return original_multiply(tiles_df, **kwargs)

    def make_variant(base_seed: int, edit_seed: int, num_edits: int) -> str:
        words = generate_text(base_seed, 400).split()
        for index in random.Random(edit_seed).sample(range(4, 396, 4), num_edits):
            words[index] = f"edit{edit_seed}"
        return " ".join(words)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    # Variants in the star graph match only their original document; isolated variants match nothing.
    star_ids = range(1_000, 1_600)
    isolated_ids = range(2_000, 2_600)
    rows = [
        (9_000, generate_text(1, 400)),
        *((n, make_variant(1, n, 8)) for n in star_ids),
        *((n, make_variant(2, n, 14)) for n in isolated_ids),
    ]
    result_df = jaccard_join(create_corpus_df(spark, rows), 4, 85, stripe_rows=10)
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == sorted(
        (doc_id, doc_id if doc_id in isolated_ids else 1_000) for doc_id, _ in rows
    )
    assert sum(tile_counts) < 15 * len(rows)


def test_shared_boilerplate_alone_produces_no_blocking_candidates(spark):
    rows = [
        (seed, f"{generate_text(0, 100)} {generate_text(seed, 40)}")
        for seed in range(1, 60)
    ]
    texts_df = create_corpus_df(spark, rows).select(row_key().alias("key"), "text")
    sets_df = materialize(incidence.summarize_shingle_sets(texts_df, 5), "sets")
    assert (
        incidence.block_members(
            sets_df,
            sets_df,
            texts_df.join(sets_df, "key").select("node", "text"),
            5,
            80,
        ).count()
        == 0
    )


def test_deduplication_keeps_one_complete_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected_rows = [
        (3, text),
        (5, other_text),
        (6, None),
        (7, None),
        (8, ""),
        (None, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    duplicate_rows = [
        (3, text),
        (4, make_near_duplicate(text, 1, 2)),
        (None, text),
        (9, other_text),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_corpus_df(spark, expected_rows + duplicate_rows)
        )
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        with_conflicting_columns(create_corpus_df(spark, expected_rows))
    )


def test_empty_table_has_no_components(spark):
    assert jaccard_join(create_corpus_df(spark, [])).count() == 0


def test_recorded_corpus_matches_brute_force(spark, recorded_data):
    rows = collect_sorted_tuples(read_corpus(spark, recorded_data), "doc_id", "text")
    assert collect_sorted_tuples(document_components(spark, recorded_data)) == [
        row[:3] for row in brute_force_components(rows, 4, 85)
    ]
