"""Tests comparing near-duplicate search with brute force, and incremental clustering with a full recompute."""

import random
from itertools import combinations

import pytest

from rosterflow.operators.edit_distance import find_similar_texts
from rosterflow.plans.duplicates import similar_name_pairs, find_similar_names
from rosterflow.plans.identity import (
    IDENTITY_CLUSTERS_SQL,
    SavedClusters,
    golden_profiles,
)
from rosterflow.sources.recorded import read_table
from tests.support import create_df, records, run_sql, collect_sorted_tuples, user


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def brute_force_similar_users(users: list[dict]) -> list[tuple]:
    by_post_code = {}
    for row in users:
        first, last, post_code = (
            (row.get(key) or "").strip(" ")
            for key in ("first_name", "last_name", "post_code")
        )
        if first and last and post_code:
            by_post_code.setdefault(post_code, []).append(
                (row["id"], f"{first} {last}", row.get("address"))
            )
    return sorted(
        (a[0], b[0], post_code, distance, a[2] is not None and a[2] == b[2])
        for post_code, candidates in by_post_code.items()
        for a, b in combinations(sorted(candidates), 2)
        if (distance := levenshtein(a[1], b[1])) <= 2
    )


def text_with_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "texts_per_character"),
    [(1, 1), (2, 1), (1, 10**6), (2, 10**6), (3, 10**6)],
)
def test_finds_all_similar_pairs_regardless_of_signature_skew(
    spark, max_edits, texts_per_character
):
    rng = random.Random(max_edits)
    base_texts = {
        length: "".join(rng.choices("aé😀", k=length))
        for length in (1, 2, 3, 5, 9, 47, 48, 49, 50)
    }
    blocks = {
        block: sorted({text_with_typos(rng, base_text) for _ in range(25)})
        for block, base_text in base_texts.items()
    }
    blocks[99] = sorted(f"Annabel {n}" for n in rng.sample(range(2_000), 150))
    rows = [(block, text) for block in blocks for text in blocks[block]]
    texts_df = spark.createDataFrame(rows, "block int, text string")

    pairs = records(find_similar_texts(texts_df, max_edits, texts_per_character))
    assert sorted(
        (row["block"], *sorted([row["a"]["text"], row["b"]["text"]]), row["distance"])
        for row in pairs
    ) == [
        (block, a, b, distance)
        for block in blocks
        for a, b in combinations(blocks[block], 2)
        if (distance := levenshtein(a, b)) <= max_edits
    ]


def test_similar_name_pairs_matches_brute_force(spark, data_dir):
    expected = brute_force_similar_users(
        records(read_table(spark, data_dir, "stored_users"))
    )
    assert collect_sorted_tuples(similar_name_pairs(spark, data_dir)) == expected != []


def test_users_with_same_name_are_paired_once_across_tiles(spark):
    users = [
        user(n, first_name="Ann", last_name="Lee" if n % 3 else "Lea", post_code="1")
        for n in range(40)
    ]
    assert collect_sorted_tuples(
        find_similar_names(create_df(spark, "stored_users", users), users_per_tile=4)
    ) == brute_force_similar_users(users)


def test_id_mapping_covers_all_users_and_matches_profile_account_counts(
    spark, awkward_data, workspace
):
    profiles_df = golden_profiles(spark, awkward_data, workspace.root)
    mapping_df = spark.read.parquet(workspace.path("person_of_id"))
    assert collect_sorted_tuples(mapping_df, "id") == collect_sorted_tuples(
        read_table(spark, awkward_data, "stored_users"), "id"
    )
    assert collect_sorted_tuples(
        mapping_df.groupBy("person_id").count()
    ) == collect_sorted_tuples(profiles_df, "person_id", "accounts")


def test_incremental_clustering_matches_full_recompute(spark, recorded_data, workspace):
    initial_df, *batches = read_table(spark, recorded_data, "stored_users").randomSplit(
        [1.0, 1.0, 1.0], seed=1
    )
    SavedClusters.build(initial_df, workspace.path("0"))
    for step, batch_df in enumerate(batches):
        clusters = SavedClusters.load(spark, workspace.path(str(step))).extend(
            batch_df, workspace.path(str(step + 1))
        )
    expected = run_sql(IDENTITY_CLUSTERS_SQL, recorded_data)
    assert collect_sorted_tuples(
        clusters.members, "id", "cluster_id"
    ) == collect_sorted_tuples(expected, "id", "cluster_id")
