"""Privacy jobs that erase deleted users' personal data and detect PII leaked to other topics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.contacts import email_key
from rosterflow.functions.ids import extract_uuids, repaired_id
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.latest import latest_per_key, deduplicate_by_key
from rosterflow.operators.messages import (
    decode_payloads,
    message_version,
    get_upserts_and_deletes,
    get_valid_messages,
)
from rosterflow.plans.delivery_audits import FINGERPRINT_FIELDS
from rosterflow.schema import FIELD_PATHS, MESSAGE_DEDUP_KEY, MESSAGE_ORDER, USER_TOPIC
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.storage import Scratch, materialize
from rosterflow.workspace import Workspace


def deleted_users(messages: DataFrame) -> DataFrame:
    """Return the ids whose latest write on the topic is a tombstone, with its timestamp as ``deleted_at``."""
    writes = get_upserts_and_deletes(messages, fields=()).select(
        "id", "deletes", *MESSAGE_ORDER
    )
    latest_writes = latest_per_key(writes, ["id"], message_version())
    return latest_writes.where("deletes").select(
        "id", F.col("msg_timestamp").alias("deleted_at")
    )


@dataclass(frozen=True)
class ErasureResult:
    """The result of erasing users from a table.

    ``remaining`` holds the retained rows, and ``traces`` pairs each erased row's key with every ``erased_id`` it matched.
    """

    remaining: DataFrame
    traces: DataFrame


def erase_matching_rows(
    df: DataFrame, key_columns: list[str], match_keys: Column, erasure_keys: DataFrame
) -> ErasureResult:
    """Remove rows where any of ``match_keys`` appears in ``erasure_keys``, and deduplicate the rest by ``key_columns``.

    ``erasure_keys`` maps each match key (``clue``) to an ``erased_id``.
    """
    candidates = df.select(*key_columns, F.explode(match_keys).alias("clue")).distinct()
    matches = lookup_join(candidates, erasure_keys, ["clue"], spread_by=key_columns[0])
    audit_trail = materialize(
        matches.select(*key_columns, "erased_id").distinct(), "traces"
    )
    return ErasureResult(
        deduplicate_by_key(df, key_columns)
        .join(audit_trail, key_columns, "left_anti")
        .select(df.columns),
        audit_trail,
    )


def _build_profile_fingerprint(get_field: Callable[[str], Column]) -> Column:
    """Build a fingerprint to identify a profile, which has no id. Return null if all fingerprint fields are null."""
    values = [get_field(field) for field in FINGERPRINT_FIELDS]
    return F.when(F.coalesce(*values).isNotNull(), F.to_json(F.array(*values)))


def get_profile_erasure_keys(users: DataFrame, *source_dfs: DataFrame) -> DataFrame:
    """Return the fingerprint (``clue``) and ``erased_id`` of each profile of ``users`` in the flattened ``source_dfs``."""
    fingerprint = _build_profile_fingerprint(F.col).alias("clue")
    profiles = reduce(
        DataFrame.union,
        (
            df.select(repaired_id(F.col("id")).alias("id"), fingerprint)
            for df in source_dfs
        ),
    )
    matches = lookup_join(
        profiles.dropna(), users.select("id"), ["id"], "left_semi", spread_by="clue"
    )
    return matches.distinct().withColumnRenamed("id", "erased_id")


def _extract_body_fingerprints() -> Column:
    """Extract the fingerprint of every result in the body, even if the response or profile is invalid."""

    def build_fingerprint(profile: Column) -> Column:
        return _build_profile_fingerprint(
            lambda field: F.get_json_object(profile, f"$.{FIELD_PATHS[field][0]}")
        )

    return F.transform(
        F.from_json("body", "results array<string>")["results"], build_fingerprint
    )


def _extract_typed_fingerprints() -> Column:
    def build_fingerprint(profile: Column) -> Column:
        return _build_profile_fingerprint(
            lambda field: reduce(getitem, FIELD_PATHS[field][0].split("."), profile)
        )

    return F.transform("results", build_fingerprint)


def get_message_text() -> Column:
    """Concatenate a message's key and payload. Return null for tombstones, which must be retained for lagging consumers."""
    key = F.col("msg_key").cast("string")
    payload = F.col("msg_value").cast("string")
    return F.when(payload.isNotNull(), F.concat_ws(" ", key, payload))


def find_leaked_users(
    messages: DataFrame, stored_users: DataFrame, topic: str = USER_TOPIC
) -> DataFrame:
    """Find real user ids (stored or sent on ``topic``) on other topics, and count how often a real email leaked too."""
    # Explode each row into an id-only row and an id-plus-email row, so a single join checks both.
    contact = F.explode(
        F.array_compact(F.array(F.lit(""), email_key(F.col("email"))))
    ).alias("contact")
    topic_users = get_valid_messages(messages.where(F.col("topic") == topic), ["email"])
    known_contacts = (
        topic_users.select("id", contact)
        .union(stored_users.select("id", contact))
        .distinct()
    )
    has_email = F.col("contact") != ""
    return (
        get_valid_messages(messages.where(F.col("topic") != topic), ["email"])
        .select(*MESSAGE_DEDUP_KEY, "msg_timestamp", "id", contact)
        .distinct()
        .groupBy("topic", "id", "contact")
        .agg(F.count("*").alias("messages"), F.max("msg_timestamp").alias("last_at"))
        .join(known_contacts, ["id", "contact"])
        .groupBy("topic", "id")
        .agg(
            F.sum(F.when(~has_email, F.col("messages"))).alias("messages"),
            F.sum(F.when(has_email, F.col("messages")).otherwise(0)).alias(
                "with_real_email"
            ),
            F.max("last_at").alias("last_at"),
        )
    )


def erase_deleted_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy every table with user data, excluding deleted users, and return erased row counts per user and table.

    Ids are matched in the raw text, so truncated, wrapped and otherwise rejected records are found too. An API response
    is erased if any of its results matches any version of a deleted user's profile. The source tables are not modified;
    their owner is responsible for replacing them with the copies.
    """
    workspace = Workspace(spark, "erase_deleted_users", work_dir)
    read = partial(read_table, spark, data_dir)
    report = users = workspace.save(
        deleted_users(open_user_topic(spark, data_dir).read()), "deleted_users"
    )
    id_keys = users.select(F.col("id").alias("clue"), F.col("id").alias("erased_id"))
    source_dfs = (
        decode_payloads(read("topic_messages"), ["id", *FINGERPRINT_FIELDS]),
        read("stored_users"),
        read("user_imports"),
    )
    with Scratch() as scratch:
        profile_keys = scratch.keep(
            get_profile_erasure_keys(users, *source_dfs), "profiles"
        )
        erasure_specs = {
            "topic_messages": (
                list(MESSAGE_DEDUP_KEY),
                extract_uuids(get_message_text()),
                id_keys,
            ),
            "stored_users": (["id"], extract_uuids(F.col("id")), id_keys),
            "user_imports": (["import_seq"], extract_uuids(F.col("id")), id_keys),
            "pair_reviews": (
                ["review_id"],
                extract_uuids(F.concat_ws(" ", "id_a", "id_b")),
                id_keys,
            ),
            "api_responses": (
                ["request_id"],
                _extract_body_fingerprints(),
                profile_keys,
            ),
            "typed_responses": (
                ["archive_id"],
                _extract_typed_fingerprints(),
                profile_keys,
            ),
        }
        erasures = {
            table: erase_matching_rows(read(table), *spec)
            for table, spec in erasure_specs.items()
        }
    for table, erasure in erasures.items():
        workspace.save(erasure.remaining, f"{table}.parquet")
        erased_counts = erasure.traces.groupBy(F.col("erased_id").alias("id")).agg(
            F.count("*").alias(table)
        )
        report = report.join(erased_counts, "id", "left")
    return report.fillna(0, list(erasure_specs))


def cross_topic_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find real user ids and emails leaked to other topics, such as test topics with broader read access."""
    return find_leaked_users(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "stored_users"),
    )


def _mentions_sql(table: str, text_sql: str) -> str:
    matches_sql = f"regexp_extract_all(lower({text_sql}), '[0-9a-f]{{8}}(-?[0-9a-f]{{4}}){{3}}-?[0-9a-f]{{12}}')"
    normalized_ids_sql = (
        f"unnest(list_distinct([replace(one, '-', '') FOR one IN {matches_sql}]))"
    )
    return f"""(SELECT count(*) FROM (SELECT {normalized_ids_sql} AS digits FROM (SELECT DISTINCT * FROM {table}))
        WHERE digits = replace(w.id, '-', '')) AS {table}"""


def _profiles_sql(table: str) -> str:
    return f"""(SELECT count(DISTINCT row_id) FROM {table}_profiles JOIN held USING (profile)
        WHERE digits = replace(w.id, '-', '')) AS {table}"""


ERASED_ROWS_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.WRITES_CTE},
payloads AS (
    SELECT decode(msg_value, 'replace') AS payload, if({sql.is_json_object("payload")}, payload, NULL) AS record
    FROM topic_messages),
held AS (
    SELECT lower(regexp_replace(id, '[ \\t\\r\\n{{}}-]', '', 'g')) AS digits,
        to_json([username, email, registered_date]) AS profile
    FROM (SELECT {sql.render_for_fields("record ->> '{0}' AS {0}", ("id", *FINGERPRINT_FIELDS))} FROM payloads
          UNION ALL BY NAME FROM stored_users UNION ALL BY NAME FROM user_imports)
    WHERE coalesce(username, email, registered_date) IS NOT NULL),
api_responses_profiles AS (
    SELECT row_id, to_json([one ->> '$.login.username', one ->> '$.email', one ->> '$.registered.date']) AS profile
    FROM (SELECT request_id AS row_id, unnest(json_extract(if(json_valid(body), body, NULL), '$.results[*]')) AS one
          FROM api_responses)),
typed_responses_profiles AS (
    SELECT row_id, to_json([one.login.username, one.email, one.registered.date]) AS profile
    FROM (SELECT archive_id AS row_id, unnest(results) AS one FROM typed_responses))
SELECT id, msg_timestamp AS deleted_at,
    {_mentions_sql("topic_messages", "concat(decode(msg_key, 'replace'), ' ') || decode(msg_value, 'replace')")},
    {_mentions_sql("stored_users", "id")}, {_mentions_sql("user_imports", "id")},
    {_mentions_sql("pair_reviews", "id_a || ' ' || id_b")},
    {_profiles_sql("api_responses")}, {_profiles_sql("typed_responses")}
FROM last_writes AS w WHERE deletes
"""

LEAKED_USERS_SQL = f"""
WITH sent AS (
    SELECT topic, msg_timestamp, decode(msg_value, 'replace') AS payload,
        if({sql.is_json_object("payload")}, payload, NULL) AS record,
        lower(record ->> 'id') AS id, record ->> 'email' AS email
    FROM (SELECT DISTINCT * FROM topic_messages) WHERE regexp_full_match(id, {sql.UUID_PATTERN_SQL})),
known AS (SELECT id, email FROM sent WHERE topic = 'users_created' UNION SELECT id, email FROM stored_users),
emails AS (SELECT id, list(lower(trim(email, ' '))) FILTER (contains(email, '@')) AS real_emails FROM known GROUP BY id)
SELECT topic, id, count(*) AS messages,
    count(*) FILTER (list_contains(real_emails, lower(trim(email, ' ')))) AS with_real_email,
    max(msg_timestamp) AS last_at
FROM sent JOIN emails USING (id) WHERE topic <> 'users_created' GROUP BY ALL
"""
