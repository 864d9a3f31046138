"""Shared DuckDB SQL fragments for the ``*_SQL`` reference queries defined alongside the jobs.

Each reference query defines a job's expected output over views named after the recorded tables. Only the tests run
these queries, to cross-check the jobs against an independent implementation.
"""

from rosterflow.schema import DATA_FIELDS, FIELD_PATHS, PROFILE_PATHS

DATA_COLUMNS_SQL = ", ".join(DATA_FIELDS)
USER_COLUMNS_SQL = f"id, {DATA_COLUMNS_SQL}"
FLAT_COLUMNS_SQL = ", ".join(FIELD_PATHS)
UUID_PATTERN_SQL = "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"
OLDEST_FIRST = "msg_timestamp, msg_partition, msg_offset"
NEWEST_FIRST = "msg_timestamp DESC, msg_partition DESC, msg_offset DESC"
FETCH_FAILED = "(error IS NOT NULL OR status IS NULL OR status BETWEEN 400 AND 599)"


def render_for_fields(
    template: str, fields: tuple[str, ...] = DATA_FIELDS, separator: str = ", "
) -> str:
    """Render ``template`` for each field, substituting the field name for ``{0}``, and join the results."""
    return separator.join(template.format(field) for field in fields)


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def period_start(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def parse_strict_timestamp(text: str) -> str:
    pattern = r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND {text} >= '0001' THEN TRY_CAST({text} AS TIMESTAMP) END"


def is_json_object(text: str) -> str:
    return f"coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END, false)"


def json_type_name(duckdb_type: str) -> str:
    return f"""CASE WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
        WHEN {duckdb_type} IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower({duckdb_type}) ELSE 'number' END"""


COUNTRY_EXPR = "CASE WHEN contains(address, ', ') THEN string_split(address, ', ')[-1] ELSE 'None' END"

# Defines ``delivered``, ``judged_messages``, ``valid`` and ``latest``.
MESSAGES_CTE = f"""
delivered AS (SELECT DISTINCT * FROM topic_messages WHERE topic = 'users_created'),
judged_messages AS (
    SELECT *, decode(msg_value, 'replace') AS payload,
        CASE WHEN {is_json_object("payload")} THEN payload END AS record,
        CASE WHEN coalesce(trim(payload, E' \\t\\r\\n'), '') = '' THEN 'empty_payload'
             WHEN record IS NULL THEN 'malformed_json'
             WHEN (record ->> 'id') IS NULL THEN 'missing_key'
             WHEN NOT regexp_full_match(record ->> 'id', {UUID_PATTERN_SQL}) THEN 'invalid_key' END AS reason
    FROM delivered),
valid AS (
    SELECT *, lower(record ->> 'id') AS id, {render_for_fields("record ->> '{0}' AS {0}", tuple(FIELD_PATHS))}
    FROM judged_messages WHERE reason IS NULL),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1)"""

# Defines ``writes`` (valid messages and tombstones) and ``last_writes`` (latest per id). Must follow ``MESSAGES_CTE``.
WRITES_CTE = f"""
writes AS (
    SELECT *, false AS deletes FROM valid
    UNION ALL BY NAME
    SELECT *, lower(decode(msg_key, 'replace')) AS id, true AS deletes
    FROM delivered WHERE msg_value IS NULL AND regexp_full_match(decode(msg_key, 'replace'), {UUID_PATTERN_SQL})),
last_writes AS (FROM writes QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1)"""

# Defines ``consumed``: valid messages with the time their offset was first committed. Must follow ``MESSAGES_CTE``.
CONSUMED_CTE = """
consumed AS (
    SELECT *, (
        SELECT min(c.committed_at) FROM consumer_commits AS c
        WHERE c.msg_partition = valid.msg_partition AND c.end_offset > valid.msg_offset) AS committed_at
    FROM valid)"""

_MISSING_PATH_TEMPLATE = "WHEN NOT json_exists(profile, '$.{0}') THEN '{0}'"
MISSING_PATH_EXPR = (
    f"CASE {render_for_fields(_MISSING_PATH_TEMPLATE, PROFILE_PATHS, ' ')} END"
)
FLATTEN_PROFILE_SQL = """
    profile ->> '$.name.first' AS first_name, profile ->> '$.name.last' AS last_name, profile ->> '$.gender' AS gender,
    coalesce(profile ->> '$.location.street.number', 'None') || ' '
        || coalesce(profile ->> '$.location.street.name', 'None') || ', '
        || coalesce(profile ->> '$.location.city', 'None') || ', '
        || coalesce(profile ->> '$.location.state', 'None') || ', '
        || coalesce(profile ->> '$.location.country', 'None') AS address,
    profile ->> '$.location.postcode' AS post_code, profile ->> '$.email' AS email,
    profile ->> '$.login.username' AS username, profile ->> '$.dob.date' AS dob,
    profile ->> '$.registered.date' AS registered_date, profile ->> '$.phone' AS phone,
    profile ->> '$.picture.medium' AS picture"""

# Defines ``responses``, ``judged_responses`` and ``records``.
RESPONSES_CTE = f"""
responses AS (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses),
judged_responses AS (
    SELECT *, json_extract(document, '$.results[0]') AS profile, {MISSING_PATH_EXPR} AS absent_path,
        CASE WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
             WHEN status BETWEEN 400 AND 599 THEN 'http_error'
             WHEN document IS NULL THEN 'malformed_json'
             WHEN NOT json_exists(document, '$.results[0]') THEN 'no_result'
             WHEN CAST(profile AS VARCHAR) IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}') THEN 'empty_result'
             WHEN absent_path IS NOT NULL THEN 'missing_field' END AS reason
    FROM responses),
records AS (
    SELECT request_id, profile, {FLATTEN_PROFILE_SQL}, sha256('users:' || request_id) AS h,
        h[1:8] || '-' || h[9:12] || '-8' || h[14:16] || '-8' || h[18:20] || '-' || h[21:32] AS id
    FROM judged_responses WHERE reason IS NULL)"""
