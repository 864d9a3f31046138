"""Batch runs of the ingest pipeline, end to end or up to one stage, for inspecting its output on recorded data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.ids import id_problem, repeatable_id
from rosterflow.functions.jsontext import (
    get_variant_array,
    evaluate_once,
    json_type,
    decode_utf8,
)
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.operators.messages import (
    decode_payloads,
    validate_messages,
    get_latest_messages,
    get_valid_messages,
)
from rosterflow.operators.profiles import (
    FIRST_RESULT,
    get_missing_paths,
    get_fetch_failure_reason,
    validate_responses,
    parse_responses,
    get_result_rejection_reason,
)
from rosterflow.operators.routing import accepted
from rosterflow.schema import (
    DATA_FIELDS,
    MESSAGE_COLUMNS,
    POSITION_KEY,
    PROFILE_PATHS,
    USER_FIELDS,
    to_ddl,
)
from rosterflow.sources.files import read_parquet
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.streaming.producer import build_user_payload
from rosterflow.workspace import Workspace


def created_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the producer and consumer, returning the users that the recorded responses would create."""
    return decode_payloads(_build_messages(spark, data_dir)).select(*USER_FIELDS)


def parsed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type (null for invalid JSON) and result count of each successfully fetched response body."""
    document = F.col("document")
    return (
        parse_responses(
            read_table(spark, data_dir, "api_responses").where(
                get_fetch_failure_reason().isNull()
            )
        )
        .select(
            "request_id",
            json_type(document).alias("json_type"),
            F.array_size(get_variant_array(document, "$.results")).alias("results"),
        )
        .distinct()
    )


def offered_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first result of each successful, non-empty response as a string."""
    profile = F.get_json_object("body", FIRST_RESULT).alias("profile")
    return deduplicate_by_key(
        _read_nonempty_responses(spark, data_dir).select("request_id", profile),
        ["request_id"],
    )


def missing_profile_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all required paths missing from each incomplete profile, not just the first."""
    missing_path = F.explode(get_missing_paths(F.col("document"))).alias("missing_path")
    return (
        _read_nonempty_responses(spark, data_dir)
        .select("request_id", missing_path)
        .distinct()
    )


def encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload that the producer would send for each valid response."""
    return _build_messages(spark, data_dir).select(
        "request_id", decode_utf8(F.col("msg_value")).alias("payload")
    )


def replayed_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the user topic from the earliest offset, returning every record with its key and payload as strings."""
    workspace = Workspace(spark, "replayed_topic", work_dir)
    workspace.runner().append_to(
        open_user_topic(spark, data_dir).stream(), workspace.path("records")
    )
    records_df = read_parquet(spark, workspace.path("records"), MESSAGE_COLUMNS)
    decoded_cols = (
        decode_utf8(F.col(raw)).alias(name)
        for raw, name in (("msg_key", "key_text"), ("msg_value", "payload"))
    )
    return records_df.select(*POSITION_KEY, "msg_timestamp", *decoded_cols)


def coerced_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-string JSON value in the valid messages, with the string that the consumer coerces it to."""
    typed_payload = F.from_json(
        F.col("msg_value").cast("string"), to_ddl(dict.fromkeys(DATA_FIELDS, "variant"))
    )
    field_structs = (
        F.struct(
            F.lit(field).alias("field_name"),
            json_type(F.col("typed")[field]).alias("json_type"),
            F.col(field).alias("stored_text"),
        )
        for field in DATA_FIELDS
    )
    return (
        get_valid_messages(open_user_topic(spark, data_dir).read())
        .select("*", evaluate_once(typed_payload).alias("typed"))
        .select(*POSITION_KEY, F.inline(F.array(*field_structs)))
        .where(F.isnotnull("stored_text") & (F.col("json_type") != "string"))
        .distinct()
    )


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the expected user table directly from the topic: the latest valid message for each id."""
    return get_latest_messages(open_user_topic(spark, data_dir).read())


def intake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses, messages and import rows that are accepted, and those rejected for each reason."""
    imports_df = read_table(spark, data_dir, "user_imports")
    validated_dfs = {
        "responses": validate_responses(
            read_table(spark, data_dir, "api_responses")
        ).select("request_id", "reason"),
        "messages": validate_messages(
            open_user_topic(spark, data_dir).read(), fields=()
        ).select(*POSITION_KEY, "reason"),
        "imports": imports_df.select(
            "import_seq", id_problem(F.col("id")).alias("reason")
        ),
    }
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    outcome_dfs = (
        df.distinct().select(F.lit(source).alias("source"), outcome)
        for source, df in validated_dfs.items()
    )
    combined_df = reduce(lambda acc, df: acc.union(df), outcome_dfs)
    return combined_df.groupBy("source", "outcome").agg(F.count("*").alias("records"))


def _read_nonempty_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = parse_responses(read_table(spark, data_dir, "api_responses"))
    return parsed_df.where(get_result_rejection_reason(F.col("document")).isNull())


def _build_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = accepted(
        validate_responses(read_table(spark, data_dir, "api_responses"))
    )
    payload = build_user_payload(repeatable_id(F.col("request_id")), F.col("profile"))
    return deduplicate_by_key(
        valid_df.select("request_id", payload.alias("msg_value")), ["request_id"]
    )


CREATED_USERS_SQL = (
    f"WITH {sql.RESPONSES_CTE} SELECT {sql.USER_COLUMNS_SQL} FROM records"
)

PARSED_BODIES_SQL = f"""
WITH {sql.RESPONSES_CTE}
SELECT request_id, if(document IS NULL, NULL, {sql.json_type_name("json_type(document)")}) AS json_type,
    if(json_type(document, '$.results') = 'ARRAY', json_array_length(document, '$.results'), NULL)::INT AS results
FROM responses WHERE NOT {sql.FETCH_FAILED}
"""

MISSING_PATHS_SQL = f"""
WITH {sql.RESPONSES_CTE},
required AS (
    SELECT request_id, profile, unnest([{sql.render_for_fields("'{0}'", PROFILE_PATHS)}]) AS missing_path
    FROM judged_responses WHERE reason = 'missing_field')
SELECT request_id, missing_path FROM required WHERE NOT json_exists(profile, '$.' || missing_path)
"""

COERCED_VALUES_SQL = f"""
WITH {sql.MESSAGES_CTE},
fields AS (SELECT msg_partition, msg_offset, record, unnest([{sql.render_for_fields("'{0}'")}]) AS field_name FROM valid)
SELECT msg_partition, msg_offset, field_name, {sql.json_type_name("json_type(record, field_name)")} AS json_type,
    record ->> field_name AS stored_text
FROM fields WHERE json_type(record, field_name) NOT IN ('VARCHAR', 'NULL')
"""

CURRENT_USERS_SQL = f"WITH {sql.MESSAGES_CTE} SELECT {sql.USER_COLUMNS_SQL}, {sql.OLDEST_FIRST} FROM latest"

INTAKE_FUNNEL_SQL = f"""
WITH {sql.RESPONSES_CTE}, {sql.MESSAGES_CTE},
judged AS (
    SELECT 'responses' AS source, reason FROM judged_responses
    UNION ALL
    SELECT 'messages', reason FROM judged_messages
    UNION ALL
    SELECT 'imports',
        CASE WHEN id IS NULL THEN 'missing_key' WHEN NOT regexp_full_match(id, {sql.UUID_PATTERN_SQL}) THEN 'invalid_key' END
    FROM (SELECT DISTINCT * FROM user_imports))
SELECT source, coalesce(reason, 'accepted') AS outcome, count(*) AS records FROM judged GROUP BY ALL
"""
