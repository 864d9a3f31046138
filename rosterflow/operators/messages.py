"""Parse and validate topic messages into user rows, with a rejection reason for each invalid message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.ids import canonical_id, id_problem
from rosterflow.functions.jsontext import (
    CORRUPT_RECORD_FIELD,
    decode_json,
    evaluate_once,
    decode_utf8,
)
from rosterflow.operators.latest import latest_per_key, deduplicate_by_key
from rosterflow.operators.routing import accepted
from rosterflow.schema import (
    DATA_FIELDS,
    MESSAGE_ORDER,
    POSITION_KEY,
    POSITION_COLUMNS,
    USER_FIELDS,
)

DEAD_LETTER_COLUMNS = POSITION_COLUMNS | {
    "msg_timestamp": "timestamp",
    "reason": "string",
    "raw_id": "string",
    "msg_key": "binary",
    "msg_value": "binary",
}


def message_version() -> Column:
    """Return a sortable row version: the producer timestamp, with partition and offset as tiebreakers."""
    return F.array(F.unix_micros("msg_timestamp"), *POSITION_KEY)


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate one topic's messages by partition and offset. Prune columns first, as all of them are shuffled."""
    return deduplicate_by_key(messages, ["msg_offset", "msg_partition"])


def decode_payloads(
    messages: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Add the payload's ``fields`` as unvalidated string columns. All are null if the payload is not a JSON object."""
    record = F.col("_record")
    columns = {
        field: F.when(record[CORRUPT_RECORD_FIELD].isNull(), record[field])
        for field in fields
    }
    return _with_parsed_record(messages, fields).withColumns(columns).drop("_record")


def validate_messages(
    messages: DataFrame, fields: Sequence[str] = DATA_FIELDS
) -> DataFrame:
    """Add each message's rejection ``reason`` (null if valid), lowercased ``id`` and the requested ``fields``.

    The reasons are ``empty_payload``, ``malformed_json``, ``missing_key`` and ``invalid_key``. For ``invalid_key``,
    ``raw_id`` holds the invalid value. Request only the fields you need: the parser skips the others.
    """
    record = F.col("_record")
    reason = (
        F.when(record.isNull(), "empty_payload")
        .when(record[CORRUPT_RECORD_FIELD].isNotNull(), "malformed_json")
        .otherwise(id_problem(record["id"]))
    )
    columns = {
        "raw_id": F.when(F.col("reason") == "invalid_key", record["id"]),
        "id": F.lower(record["id"]),
        **{field: record[field] for field in fields},
    }
    return (
        _with_parsed_record(messages, ["id", *fields])
        .withColumn("reason", reason)
        .withColumns(columns)
        .drop("_record")
    )


def accept_tombstones(validated: DataFrame) -> DataFrame:
    """Mark tombstones (messages with a valid id as key and a null payload) as valid and flag them in ``deletes``."""
    deleted_id = F.when(
        F.col("msg_value").isNull(), canonical_id(decode_utf8(F.col("msg_key")))
    )
    is_tombstone = deleted_id.isNotNull()
    return validated.withColumns(
        {
            "deletes": is_tombstone,
            "id": F.coalesce(deleted_id, "id"),
            "reason": F.when(~is_tombstone, F.col("reason")),
        }
    )


def get_valid_messages(
    messages: DataFrame, fields: Sequence[str] = DATA_FIELDS
) -> DataFrame:
    """Return the valid messages with ``id`` and ``fields`` added. Redelivered messages are not deduplicated."""
    return accepted(validate_messages(messages, fields)).drop("reason", "raw_id")


def get_upserts_and_deletes(
    messages: DataFrame, fields: Sequence[str] = DATA_FIELDS
) -> DataFrame:
    """Like ``get_valid_messages``, but also return tombstones, for which ``deletes`` is true."""
    return accepted(accept_tombstones(validate_messages(messages, fields))).drop(
        "reason", "raw_id"
    )


def get_latest_messages(
    messages: DataFrame, fields: Sequence[str] = DATA_FIELDS
) -> DataFrame:
    """Return the latest valid message for each id, with its ``fields``, timestamp, partition and offset."""
    versions = get_valid_messages(messages, fields).select(
        "id", *fields, *MESSAGE_ORDER
    )
    return latest_per_key(versions, ["id"], message_version())


def _with_parsed_record(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    # The JSON reader already replaces invalid UTF-8, so a plain cast saves a pass over the bytes.
    record = decode_json(F.col("msg_value").cast("string"), fields)
    return messages.select("*", evaluate_once(record).alias("_record"))
