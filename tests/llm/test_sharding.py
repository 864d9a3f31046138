import zlib
from collections import defaultdict

import pytest

from rosterflow.llm.corpus import read_corpus
from rosterflow.llm.sharding import assign_shards, document_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_STRINGS,
    with_conflicting_columns,
    create_corpus_df,
    in_order,
    generate_text,
    table,
)
from tests.support import records, collect_sorted_tuples


def group_by_shard(assignments: list[dict], column: str) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignments:
        shards[row["shard"]].append(row[column])
    return dict(sorted(shards.items()))


def test_kd_tree_splits_on_widest_dimensions(spark):
    grid = [(8 * x + y, f"{x}{y}", x * 100, y, 5) for x in range(8) for y in range(8)]
    docs_df = table(spark, "doc_id bigint, text string, x int, y int, flat int", grid)
    assignments = records(
        assign_shards(docs_df, target_bytes=160, dimensions=["flat", "x", "y"])
    )
    quadrants = [
        sorted({(doc_id // 32, doc_id % 8 // 4) for doc_id in doc_ids})
        for doc_ids in group_by_shard(assignments, "doc_id").values()
    ]
    assert sorted(quadrants) == [[(0, 0)], [(0, 1)], [(1, 0)], [(1, 1)]]


def test_splits_at_byte_weighted_median(spark):
    rows = [
        (0, "x" * 82, None, None, 0),
        *((i, f"n{i}", None, None, i) for i in range(1, 10)),
    ]
    assignments = records(assign_shards(create_corpus_df(spark, rows), shards=2))
    assert list(map(sorted, group_by_shard(assignments, "doc_id").values())) == [
        [0],
        list(range(1, 10)),
    ]


def test_writes_balanced_shards_for_skewed_duplicate_and_edge_case_rows(
    spark, workspace
):
    rows = [
        (
            i,
            generate_text(i, 20 + i % 50),
            "en" if i % 5 else None,
            "hot" if i % 3 else f"s{i}",
        )
        for i in range(900)
    ]
    rows += [
        (1_000 + i, generate_text(-1, 60), "de", f"s{i}", i) for i in range(200)
    ] + [(2_000, generate_text(-2, 60))] * 200
    rows += [
        (3_000 + i, "a light group of copies", f"l{i}", f"s{i}", i) for i in range(8)
    ]
    rows += [(None, text) for text in EDGE_CASE_STRINGS]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    assignments_df = assign_shards(docs_df, shards=5)
    assignments = records(assignments_df)

    encoded_rows = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = in_order(
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in encoded_rows
    )
    assert (
        collect_sorted_tuples(assignments_df, "doc_id", "size", "text_crc32")
        == expected
    )
    shard_sizes = list(map(sum, group_by_shard(assignments, "size").values()))
    assert len(shard_sizes) == 5 and max(shard_sizes) - min(shard_sizes) <= max(
        size for _, size, _ in expected
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in group_by_shard(assignments, "slot").values()
    )
    assert (
        len({row["shard"] for row in assignments if (row["doc_id"] or 0) >= 3_000}) == 1
    )

    write_shards(docs_df, assignments_df, workspace.root)
    output_df = spark.read.parquet(workspace.root)
    assert collect_sorted_tuples(
        output_df, "shard", "slot", "doc_id"
    ) == collect_sorted_tuples(assignments_df, "shard", "slot", "doc_id")
    assert collect_sorted_tuples(output_df, "doc_id", "text") == in_order(
        row[:2] for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 60_000))]])
def test_handles_fewer_rows_than_shards(spark, rows):
    assert collect_sorted_tuples(
        assign_shards(create_corpus_df(spark, rows), shards=3), "doc_id", "slot"
    ) == [(1, 0)] * len(rows)


def test_recorded_corpus_is_balanced_across_all_shards(spark, recorded_data):
    assignments = records(document_shards(spark, recorded_data))
    shard_sizes = {
        shard: sum(doc_sizes)
        for shard, doc_sizes in group_by_shard(assignments, "size").items()
    }
    mean_shard_size = sum(shard_sizes.values()) / 24
    max_doc_size = max(row["size"] for row in assignments)
    assert list(shard_sizes) == list(range(24)) and all(
        abs(size - mean_shard_size) <= max_doc_size for size in shard_sizes.values()
    )
    assert sorted((row["doc_id"],) for row in assignments) == collect_sorted_tuples(
        read_corpus(spark, recorded_data), "doc_id"
    )
