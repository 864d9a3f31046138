"""The census of JSON paths, on bodies that are made up for the tests."""

import json
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.plans.schema_audits import _count_paths, compute_path_stats
from tests.support import create_df, response, collect_sorted_tuples

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('a.":\\', max_size=2), children, max_size=3),
)


def walk_json_paths(value, path="$"):
    type_names = {
        tuple: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }
    yield path, type_names[type(value)]
    for child in value if isinstance(value, list | tuple) else ():
        yield from (
            walk_json_paths(child, f"{path}[]")
            if isinstance(value, list)
            else walk_json_paths(child[1], f"{path}.{child[0]}")
        )


@settings(max_examples=600, deadline=None)
@given(
    JSON_VALUES,
    st.integers(0, 30),
    st.integers(0, 1),
    st.sampled_from(["", *'"\\{}[],:0-e. \n']),
)
def test_path_counts_match_strict_parser_for_valid_and_malformed_json(
    value, position, num_deleted, inserted
):
    text = json.dumps(value)
    body = text[:position] + inserted + text[position + num_deleted :]
    try:
        expected = Counter(
            walk_json_paths(
                json.loads(
                    body, object_pairs_hook=tuple, parse_int=float, parse_constant=int
                )
            )
        )
    except ValueError:
        expected = {}
    rows = [
        row
        for batch in _count_paths([pa.record_batch({"body": [body]})])
        for row in batch.to_pylist()
    ]
    assert {
        (row["json_path"], row["json_type"]): row["occurrences"] for row in rows
    } == expected


def test_counts_paths_in_deeply_nested_json(spark):
    bodies = ["[" * 1_200 + "]" * 1_200, '{"a":' * 1_200 + "1" + "}" * 1_200]
    stats_df = compute_path_stats(
        create_df(
            spark,
            "api_responses",
            [response(n, body=body) for n, body in enumerate(bodies)],
        )
    )
    segment_types = {"[]": "array", ".a": "object"}
    expected = [
        (f"${segment * depth}", json_type)
        for segment, json_type in segment_types.items()
        for depth in range(1_200)
    ]
    assert collect_sorted_tuples(stats_df, "json_path", "json_type") == sorted(
        [*expected, (f"${'.a' * 1_200}", "number")]
    )
