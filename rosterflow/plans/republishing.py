"""Jobs that republish stored users, recovered dead letters and topic history."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.ids import repaired_id
from rosterflow.functions.jsontext import encode_json, evaluate_once, decode_utf8
from rosterflow.operators.latest import latest_per_key
from rosterflow.operators.messages import (
    DEAD_LETTER_COLUMNS,
    accept_tombstones,
    decode_payloads,
    deduplicate_messages,
    validate_messages,
    message_version,
    get_upserts_and_deletes,
)
from rosterflow.operators.ordered import running_count, scan_slices, slice_by_sample
from rosterflow.operators.routing import accepted, rejected
from rosterflow.schema import (
    MESSAGE_FIELDS,
    MESSAGE_ORDER,
    POSITION_KEY,
    USER_FIELDS,
    text_columns,
)
from rosterflow.sinks.keyed import align_to_schema
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.sources.topics import Topic
from rosterflow.storage import Scratch
from rosterflow.workspace import Workspace


def publish_users(users: DataFrame, topic: Topic) -> None:
    """Publish each row as a twelve-field message, filling missing fields with null and keeping its timestamp, if any."""
    topic.publish(
        users.withColumn(
            "msg_value",
            encode_json(*align_to_schema(users, text_columns(MESSAGE_FIELDS))),
        )
    )


def recover_records(dead_letters: DataFrame) -> DataFrame:
    """Recover dead-lettered records that were wrapped in a JSON array or string, or had a non-canonical id.

    Payloads are unwrapped by one level only. Missing ids are not generated and truncated payloads are not repaired.
    Each record keeps its original message timestamp, so republishing it cannot overwrite a later update.
    """
    text = F.btrim(decode_utf8(F.col("msg_value")), F.lit(" \t\r\n"))
    first_char = F.left(text, F.lit(1))
    wrapper_type = (
        F.when(first_char == "{", "none")
        .when(first_char == "[", "array")
        .when(first_char.isin('"', "'"), "string")
    )
    candidates = (
        F.when(wrapper_type == "none", F.array(text))
        .when(wrapper_type == "array", _extract_array_objects(text))
        .when(
            wrapper_type == "string",
            F.array(_parse_strict(text, lambda json: F.get_json_object(json, "$"))),
        )
    )
    unwrapped = dead_letters.select(
        *MESSAGE_ORDER,
        F.posexplode(candidates).alias("element_index", "msg_value"),
        wrapper_type.alias("wrapping"),
    )
    records = decode_payloads(unwrapped, MESSAGE_FIELDS).withColumn(
        "id", repaired_id(F.col("id"))
    )
    return records.where(F.col("id").isNotNull()).drop("msg_value")


def _parse_strict(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Parse JSON, rejecting trailing content, which Spark ignores: ``text`` must not parse without its last character."""
    return F.when(parse(F.left(text, F.length(text) - 1)).isNull(), parse(text))


def _extract_array_objects(text: Column) -> Column:
    """Return the elements of a JSON array as strings, replacing non-object elements with null."""
    parse_array = partial(F.from_json, schema="array<string>")
    # An object and a string containing that object parse identically. Add a space after each quote to tell them apart.
    padded_elements = parse_array(F.regexp_replace(text, "[\"']", "$0 "))
    return F.zip_with(
        _parse_strict(text, parse_array),
        padded_elements,
        lambda element, padded: F.when(padded.startswith("{"), element),
    )


def get_latest_payloads(messages: DataFrame) -> DataFrame:
    """Return the latest valid payload (byte for byte) or tombstone for each id, with the id as ``msg_key``."""
    changes = get_upserts_and_deletes(messages, fields=())
    keyed = changes.select(F.col("id").alias("msg_key"), "msg_value", *MESSAGE_ORDER)
    return latest_per_key(keyed, ["msg_key"], message_version())


def republish_stored_users(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill an empty topic from the stored users to bootstrap a new consumer, and summarize each message."""
    topic = topic or Workspace(spark, "republish_stored_users", work_dir).topic()
    publish_users(read_table(spark, data_dir, "stored_users"), topic)
    messages = topic.read().withColumn("payload", decode_utf8(F.col("msg_value")))
    fields = F.col("fields")
    return messages.select(
        "*",
        evaluate_once(F.from_json("payload", "map<string, string>")).alias("fields"),
    ).select(
        fields["id"].alias("id"),
        "topic",
        F.isnotnull("msg_key").alias("has_key"),
        "payload",
        F.size(fields).alias("field_count"),
        F.size(F.filter(F.map_values(fields), F.isnull)).alias("null_count"),
    )


def redrive_dead_letters(
    spark: SparkSession,
    data_dir: str,
    retry_topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish records recovered from rejected messages to a retry topic, and dead-letter the unrecoverable messages."""
    workspace = Workspace(spark, "redrive_dead_letters", work_dir)
    source = open_user_topic(spark, data_dir)
    rejects = rejected(validate_messages(source.read(), fields=())).select(
        *DEAD_LETTER_COLUMNS
    )
    rejects = workspace.save(deduplicate_messages(rejects), "rejects")
    recovered = workspace.save(recover_records(rejects), "recovered")
    publish_users(recovered, retry_topic or workspace.topic(f"{source.name}_retry"))
    workspace.dead_letters().append(
        rejects.join(recovered, list(POSITION_KEY), "left_anti")
    )
    return recovered.select(*POSITION_KEY, "element_index", "wrapping", *USER_FIELDS)


def compact_user_topic(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish one keyed message per id so a new consumer can rebuild the table without replaying the full history."""
    source = open_user_topic(spark, data_dir)
    topic = topic or Workspace(spark, "compact_user_topic", work_dir).topic(
        f"{source.name}_compacted"
    )
    topic.publish(get_latest_payloads(source.read()))
    return topic.read().select(
        decode_utf8(F.col("msg_key")).alias("id"),
        F.isnull("msg_value").alias("deleted"),
        decode_utf8(F.col("msg_value")).alias("payload"),
    )


def rekey_user_topic(
    spark: SparkSession,
    data_dir: str,
    partitions: int = 16,
    topic: Topic | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Copy the user topic's full history to a topic keyed by id, preserving per-user order, and list its messages.

    Tombstones are copied too. Other records that fail validation are dead-lettered.
    """
    workspace = Workspace(spark, "rekey_user_topic", work_dir)
    source = open_user_topic(spark, data_dir)
    topic = topic or workspace.topic(f"{source.name}_keyed")
    with Scratch() as scratch:
        validated = scratch.keep(
            accept_tombstones(
                validate_messages(deduplicate_messages(source.read()), fields=())
            ),
            "judged",
        )
        workspace.dead_letters().append(rejected(validated))
        topic.create().publish_in_order(
            accepted(validated).withColumn("msg_key", F.col("id")),
            MESSAGE_ORDER,
            partitions,
        )

    rekeyed = topic.read().select(
        decode_utf8(F.col("msg_key")).alias("id"),
        "msg_timestamp",
        F.sha2("msg_value", 256).alias("payload_sha256"),
        F.col("msg_partition").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"),
    )
    sliced = slice_by_sample(rekeyed, "id", F.array("new_offset"))
    return scan_slices(sliced, ["id"], seq_no=running_count(F.lit(True))).select(
        "id", "seq_no", *rekeyed.columns[1:]
    )


LATEST_PAYLOADS_SQL = f"WITH {sql.MESSAGES_CTE}, {sql.WRITES_CTE} SELECT id, deletes AS deleted, payload FROM last_writes"

RECOVERED_RECORDS_SQL = f"""
WITH {sql.MESSAGES_CTE},
dead AS (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM judged_messages WHERE reason IS NOT NULL),
wrapped AS (
    SELECT msg_partition, msg_offset,
        CASE json_type(document) WHEN 'OBJECT' THEN 'none' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' END
            AS wrapping,
        CASE wrapping WHEN 'none' THEN [document] WHEN 'array' THEN json_extract(document, '$[*]')::VARCHAR[]
            WHEN 'string' THEN [json_extract_string(document, '$')] END AS candidates
    FROM dead),
unwrapped AS (SELECT *, unnest(range(len(candidates)))::INT AS element_index, unnest(candidates) AS text FROM wrapped),
objects AS (
    SELECT *, if({sql.is_json_object("text")}, text, NULL) AS record,
        lower(regexp_replace(record ->> 'id', '[ \\t\\r\\n{{}}-]', '', 'g')) AS h
    FROM unwrapped)
SELECT msg_partition, msg_offset, element_index, wrapping,
    concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32]) AS id, {sql.render_for_fields("record ->> '{0}' AS {0}")}
FROM objects WHERE regexp_full_match(h, '[0-9a-f]{{32}}')
"""
