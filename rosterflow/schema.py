"""The single definition of the user record, and the table schemas derived from it."""

from collections.abc import Iterable, Mapping

# Default names of the topic and its target namespace and table.
USER_TOPIC = "users_created"
NAMESPACE = "spark_streams"
USER_TABLE = "created_users"
USER_TABLE_NAME = f"{NAMESPACE}.{USER_TABLE}"

# Flattened record fields (excluding id) in message order, mapped to their source paths in the profile.
FIELD_PATHS = {
    "first_name": ("name.first",),
    "last_name": ("name.last",),
    "gender": ("gender",),
    "address": (
        "location.street.number",
        "location.street.name",
        "location.city",
        "location.state",
        "location.country",
    ),
    "post_code": ("location.postcode",),
    "email": ("email",),
    "username": ("login.username",),
    "dob": ("dob.date",),
    "registered_date": ("registered.date",),
    "phone": ("phone",),
    "picture": ("picture.medium",),
}
PROFILE_PATHS = tuple(path for paths in FIELD_PATHS.values() for path in paths)

MESSAGE_FIELDS = ("id", *FIELD_PATHS)
# The birth date is published but not stored.
USER_FIELDS = tuple(field for field in MESSAGE_FIELDS if field != "dob")
DATA_FIELDS = USER_FIELDS[1:]

# The unique key of a message within a topic, and the sort order that determines the latest message.
POSITION_KEY = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_timestamp", *POSITION_KEY)
# The unique key of a message across topics. Spark sorts fastest with the highest-cardinality column first.
MESSAGE_DEDUP_KEY = ("msg_offset", "msg_partition", "topic")


def text_columns(names: Iterable[str]) -> dict[str, str]:
    """Map each column name to the ``string`` type."""
    return dict.fromkeys(names, "string")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def build_struct_type(leaf_types: Mapping[str, str]) -> str:
    """Build a nested struct type string from a mapping of dotted leaf paths to SQL types."""
    children: dict[str, dict[str, str]] = {}
    for path, sql_type in leaf_types.items():
        head, _, rest = path.partition(".")
        children.setdefault(head, {})[rest] = sql_type
    fields = (
        f"`{head}`: {subtree.get('') or build_struct_type(subtree)}"
        for head, subtree in children.items()
    )
    return f"struct<{', '.join(fields)}>"


USER_COLUMNS = text_columns(USER_FIELDS)
POSITION_COLUMNS = dict.fromkeys(POSITION_KEY, "bigint")
MESSAGE_COLUMNS = {
    "msg_offset": "bigint",
    "msg_partition": "bigint",
    "topic": "string",
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_timestamp": "timestamp",
    "timestamp_type": "int",
}
RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "status": "int",
    "body": "string",
    "error": "string",
    "finished_at": "timestamp",
}
TYPED_PROFILE = build_struct_type(
    text_columns(PROFILE_PATHS) | {"location.street.number": "bigint"}
)

TABLE_COLUMNS = {
    "ingest_runs": {
        "run_id": "bigint",
        "run_type": "string",
        "started_at": "timestamp",
    },
    "api_requests": {
        "request_id": "bigint",
        "run_id": "bigint",
        "requested_at": "timestamp",
        "url": "string",
    },
    "api_responses": RESPONSE_COLUMNS,
    "typed_responses": {"archive_id": "bigint", "results": f"array<{TYPED_PROFILE}>"},
    "topic_messages": MESSAGE_COLUMNS,
    "consumer_commits": {
        "batch_id": "bigint",
        "msg_partition": "bigint",
        "start_offset": "bigint",
        "end_offset": "bigint",
        "planned_at": "timestamp",
        "committed_at": "timestamp",
    },
    "stored_users": USER_COLUMNS | {"written_at": "timestamp"},
    "user_imports": {
        "import_seq": "bigint",
        **text_columns(field for field in MESSAGE_FIELDS if field != "picture"),
        "source_system": "string",
    },
    "pair_reviews": {
        "review_id": "bigint",
        "id_a": "string",
        "id_b": "string",
        "same_person": "boolean",
        "held_out": "boolean",
    },
}
