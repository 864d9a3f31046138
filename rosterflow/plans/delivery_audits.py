"""End-to-end audits of delivery from the profile service to the store: completeness, timing and ordering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.jsontext import digest
from rosterflow.operators.commits import with_commit_time
from rosterflow.operators.joins import salted_join
from rosterflow.operators.messages import get_valid_messages
from rosterflow.operators.ordered import running_min, scan_slices, slice_by_sample
from rosterflow.plans.responses import build_flat_records
from rosterflow.schema import DATA_FIELDS, MESSAGE_ORDER
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.storage import materialize

# Ids on the topic are random, so these fields serve as the join key between responses and messages.
FINGERPRINT_FIELDS = ("username", "email", "registered_date")


def find_undelivered_responses(
    requests: DataFrame, responses: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the valid responses that match no valid message on username, email and registration date."""
    fingerprint = F.struct(*FINGERPRINT_FIELDS).alias("fingerprint")
    fetched = materialize(
        build_flat_records(responses).select("request_id", fingerprint).distinct(),
        "fetched",
    )
    published = (
        get_valid_messages(messages, FINGERPRINT_FIELDS).select(fingerprint).distinct()
    )
    undelivered = salted_join(
        fetched, published, ["fingerprint"], "left_anti", spread_by="request_id"
    )
    return undelivered.join(requests, "request_id", "left").select(
        "request_id", "run_id", "fingerprint.*"
    )


def trace_deliveries(
    requests: DataFrame, responses: DataFrame, messages: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return the profile's publish and commit times for each request with a valid response.

    A request matches the first message with the same username, email and registration date sent at or after the
    request time, at millisecond precision. ``stage`` is the last stage reached: ``fetched``, ``published`` or ``stored``.
    """
    fingerprint = digest(*FINGERPRINT_FIELDS).alias("fingerprint")
    fetched = build_flat_records(responses).select("request_id", fingerprint).distinct()
    # Force a sort-merge join: requests compress so well that Spark could broadcast millions based on their file size.
    successful_requests = fetched.join(
        requests.select("request_id", "run_id", "requested_at").hint("merge"),
        "request_id",
    )
    published = with_commit_time(
        get_valid_messages(messages, FINGERPRINT_FIELDS).select(
            *MESSAGE_ORDER, fingerprint
        ),
        commits,
    )
    deliveries = published.select(
        "fingerprint", F.struct(*MESSAGE_ORDER, "committed_at").alias("delivery")
    )

    # Forward as-of join: in descending time order, the running minimum is the first delivery at or after the request.
    is_request = F.isnotnull("request_id")
    event_millis = F.unix_millis(F.coalesce("requested_at", "delivery.msg_timestamp"))
    events = successful_requests.unionByName(deliveries, allowMissingColumns=True)
    sliced = slice_by_sample(
        events, "fingerprint", F.array(-event_millis, is_request.cast("bigint"))
    )
    stage = (
        F.when(F.isnull("next"), "fetched")
        .when(F.isnull("next.committed_at"), "published")
        .otherwise("stored")
    )
    return (
        scan_slices(sliced, ["fingerprint"], next=running_min(F.col("delivery")))
        .where(is_request)
        .select("request_id", "run_id", "requested_at", "next.*", stage.alias("stage"))
        .withColumnRenamed("msg_timestamp", "published_at")
    )


def find_stale_overwrites(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find ids whose newest consumed message was followed, in a later batch, by an older one with different values.

    A last-write-wins consumer ends up storing that ``stale`` message instead of the ``newest``.
    Within a batch, the newest message is assumed to take precedence.
    """
    versions = get_valid_messages(messages).select(
        "id", *MESSAGE_ORDER, digest(*DATA_FIELDS).alias("state")
    )
    message = F.struct(*MESSAGE_ORDER, "state")
    aggregates = {
        "stale": F.max_by(message, F.struct("committed_at", *MESSAGE_ORDER)),
        "newest": F.max(message),
    }

    def get_metadata_columns(struct_name: str) -> list[Column]:
        return [
            F.col(struct_name)[name].alias(name.replace("msg", struct_name))
            for name in MESSAGE_ORDER
        ]

    return (
        with_commit_time(versions, commits)
        .where(F.isnotnull("committed_at"))
        .groupBy("id")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .where(F.col("stale.state") != F.col("newest.state"))
        .select("id", *get_metadata_columns("stale"), *get_metadata_columns("newest"))
    )


def lost_send_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid profiles that were fetched but never reached the topic."""
    return find_undelivered_responses(*_read_delivery_inputs(spark, data_dir))


def trace_profile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fetched profile through the topic to the consumer's commit to locate delays."""
    return trace_deliveries(
        *_read_delivery_inputs(spark, data_dir),
        read_table(spark, data_dir, "consumer_commits"),
    )


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose newest values the previous consumer overwrote with a late-arriving message."""
    return find_stale_overwrites(
        open_user_topic(spark, data_dir).read(),
        read_table(spark, data_dir, "consumer_commits"),
    )


def _read_delivery_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "api_requests")
    responses = read_table(spark, data_dir, "api_responses")
    return requests, responses, open_user_topic(spark, data_dir).read()


_PROFILE_JOIN_CONDITION = sql.render_for_fields(
    "m.{0} IS NOT DISTINCT FROM r.{0}", FINGERPRINT_FIELDS, " AND "
)

UNDELIVERED_RESPONSES_SQL = f"""
WITH {sql.RESPONSES_CTE}, {sql.MESSAGES_CTE}
SELECT request_id, run_id, username, email, registered_date FROM records AS r LEFT JOIN api_requests USING (request_id)
WHERE NOT EXISTS (SELECT 1 FROM valid AS m WHERE {_PROFILE_JOIN_CONDITION})
"""

DELIVERY_TRACES_SQL = f"""
WITH {sql.RESPONSES_CTE}, {sql.MESSAGES_CTE}, {sql.CONSUMED_CTE}
SELECT request_id, run_id, requested_at, msg_timestamp AS published_at, msg_partition, msg_offset, committed_at,
    CASE WHEN msg_offset IS NULL THEN 'fetched' WHEN committed_at IS NULL THEN 'published' ELSE 'stored' END AS stage
FROM records AS r JOIN api_requests USING (request_id)
    LEFT JOIN consumed AS m ON {_PROFILE_JOIN_CONDITION} AND msg_timestamp >= date_trunc('millisecond', requested_at)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {sql.OLDEST_FIRST}) = 1
"""

STALE_OVERWRITES_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.CONSUMED_CTE},
ranked AS (
    SELECT *, [{sql.DATA_COLUMNS_SQL}] AS state, row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) AS by_sending,
        row_number() OVER (PARTITION BY id ORDER BY committed_at DESC, {sql.NEWEST_FIRST}) AS by_writing
    FROM consumed WHERE committed_at IS NOT NULL)
SELECT id, s.msg_timestamp AS stale_timestamp, s.msg_partition AS stale_partition, s.msg_offset AS stale_offset,
    n.msg_timestamp AS newest_timestamp, n.msg_partition AS newest_partition, n.msg_offset AS newest_offset
FROM ranked AS s JOIN ranked AS n USING (id) WHERE s.by_writing = 1 AND n.by_sending = 1 AND s.state <> n.state
"""
