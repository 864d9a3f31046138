"""Audits that infer the actual schema of JSON data without knowing its keys in advance."""

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.jsontext import evaluate_once, json_type, members
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.schema import MESSAGE_ORDER, USER_FIELDS, to_ddl
from rosterflow.session import pickle_module_by_value
from rosterflow.sources.recorded import read_table, open_user_topic

pickle_module_by_value(__name__)

_JSON_WHITESPACE = " \t\r\n"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_TAIL_PATTERN = r'''(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'''
# Matches a JSON token and drops its value: numbers capture nothing, strings their opening quote, and keys their
# full text through the colon. Invalid input captures the rest of the text.
_TOKEN_PATTERN = re.compile(
    rf"""[{_JSON_WHITESPACE}]*+(?:{_NUMBER_PATTERN}|([\[\]{{}},]|"{_STRING_TAIL_PATTERN}[{_JSON_WHITESPACE}]*+:|"(?={_STRING_TAIL_PATTERN})|true|false|null|.+)"""
    rf"""(?:(?<="){_STRING_TAIL_PATTERN})?)""",
    re.DOTALL,
)
_SCALARS = {
    '"': "string",
    "": "number",
    "true": "boolean",
    "false": "boolean",
    "null": "null",
}
_TYPES = {"{": "object", "[": "array"} | _SCALARS
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_PATH_STATS_COLUMNS = {
    "json_path": "string",
    "json_type": "string",
    "occurrences": "bigint",
    "responses": "bigint",
}


def detect_schema_drift(
    messages: DataFrame, schema_fields: tuple[str, ...] = USER_FIELDS
) -> DataFrame:
    """Count messages by top-level key and JSON type, with first/last seen times. Missing schema fields are ``absent``."""
    fields = F.col("fields")
    parsed = members(F.try_parse_json(F.col("msg_value").cast("string")))
    keys = F.map_keys(fields).alias("keys")
    types = F.transform(F.map_values(fields), json_type).alias("types")
    timestamp = F.col("msg_timestamp")
    schema_counts = (
        messages.select(*MESSAGE_ORDER, evaluate_once(parsed).alias("fields"))
        .select(*MESSAGE_ORDER, keys, types)
        .distinct()
        # Most messages share a few schemas, so aggregate by schema before exploding into fields.
        .groupBy("keys", "types")
        .agg(
            F.count("*").alias("messages"),
            F.min(timestamp).alias("first"),
            F.max(timestamp).alias("last"),
        )
    )
    field_names = F.concat("keys", F.array_except(F.lit(list(schema_fields)), "keys"))
    return (
        schema_counts.select(
            "*",
            F.inline(
                F.arrays_zip(
                    field_names.alias("field_name"), F.col("types").alias("type")
                )
            ),
        )
        .groupBy("field_name", F.coalesce("type", F.lit("absent")).alias("json_type"))
        .agg(
            F.col("field_name").isin(*schema_fields).alias("in_schema"),
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def compute_path_stats(responses: DataFrame) -> DataFrame:
    """Count values and responses for each JSON path and type, at any depth of the response bodies.

    Spark has no built-in for recursive traversal, so tasks parse the bodies in Python. Most bodies share a few
    structures; each distinct structure is traversed once per batch, and only the counts are emitted.
    """
    bodies = deduplicate_by_key(
        responses.where(F.isnotnull("body")), ["request_id"]
    ).select("body")
    partial_counts = bodies.mapInArrow(_count_paths, to_ddl(_PATH_STATS_COLUMNS))
    return partial_counts.groupBy("json_path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("responses").alias("responses")
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # The trailing space prevents a malformed remainder from being mistaken for a valid token.
        structure_counts = Counter(
            tuple(_TOKEN_PATTERN.findall(f"{body.rstrip(_JSON_WHITESPACE)} "))
            for body in batch["body"].to_pylist()
        )
        occurrence_counts = Counter()
        response_counts = Counter()
        for tokens, body_count in structure_counts.items():
            for path_and_type, value_count in Counter(
                _extract_paths_and_types(tokens)
            ).items():
                occurrence_counts[path_and_type] += value_count * body_count
                response_counts[path_and_type] += body_count
        if occurrence_counts:
            paths, types = zip(*occurrence_counts, strict=True)
            columns = [
                paths,
                types,
                list(occurrence_counts.values()),
                list(response_counts.values()),
            ]
            yield pa.record_batch(dict(zip(_PATH_STATS_COLUMNS, columns, strict=True)))


def _extract_paths_and_types(tokens: Sequence[str]) -> list[tuple[str, str]]:
    """Return the path and type of every value, or an empty list for invalid JSON. Uses a stack instead of recursion."""
    paths_and_types = []
    stack = []
    path = "$"
    expected = "value"
    can_close = False
    for token in tokens:
        if expected == "value" and token in _TYPES:
            paths_and_types.append((path, _TYPES[token]))
            expected, can_close = "comma", True
            if token in _CLOSING_BRACKETS:
                stack.append((path, _CLOSING_BRACKETS[token]))
                expected = "key" if token == "{" else "value"
                path = f"{path}[]"
        elif not stack:
            return []
        elif expected == "key" and token.endswith(":"):
            # A key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
            key = json.loads(token[:-1]).encode(errors="replace").decode()
            expected = "value"
            can_close = False
            path = f"{stack[-1][0]}.{key}"
        elif expected == "comma" and token == ",":
            parent_path, closing_bracket = stack[-1]
            expected = "key" if closing_bracket == "}" else "value"
            can_close = False
            path = f"{parent_path}[]"
        elif can_close and token == stack.pop()[1]:
            expected = "comma"
        else:
            return []
    return [] if stack else paths_and_types


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keys and types on the user topic that the consumer's fixed schema ignores, coerces or finds missing."""
    return detect_schema_drift(open_user_topic(spark, data_dir).read())


def response_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the profile service's actual nested schema from its responses."""
    return compute_path_stats(read_table(spark, data_dir, "api_responses"))


_SCHEMA_FIELDS = f"""[{sql.render_for_fields("'{0}'", USER_FIELDS)}]"""
SCHEMA_DRIFT_SQL = f"""
WITH {sql.MESSAGES_CTE},
sightings AS (
    SELECT msg_timestamp, member.key AS field_name, {sql.json_type_name("member.type")} AS json_type
    FROM judged_messages, LATERAL json_each(record) AS member
    UNION ALL
    SELECT msg_timestamp, unnest(list_filter({_SCHEMA_FIELDS}, lambda name: name NOT IN json_keys(record))), 'absent'
    FROM judged_messages WHERE record IS NOT NULL)
SELECT field_name, json_type, field_name IN {_SCHEMA_FIELDS} AS in_schema, count(*) AS messages,
    min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM sightings GROUP BY field_name, json_type
"""

PATH_STATS_SQL = f"""
WITH RECURSIVE nodes(request_id, json_path, kind, node) AS (
    SELECT request_id, '$', json_type(document), document::JSON
    FROM (SELECT DISTINCT request_id, if(json_valid(body), body, NULL) AS document FROM api_responses)
    WHERE document IS NOT NULL
    UNION ALL
    SELECT request_id, json_path || if(kind = 'ARRAY', '[]', '.' || child.key), child.type, child.value
    FROM nodes, LATERAL json_each(node) AS child WHERE kind IN ('OBJECT', 'ARRAY'))
SELECT json_path, {sql.json_type_name("kind")} AS json_type, count(*) AS occurrences,
    count(DISTINCT request_id) AS responses
FROM nodes GROUP BY ALL
"""
