"""Reconstruct full responses from a crawl's "not modified" revisit records.

A crawler stores no payload for a 304. The payload is taken from the latest earlier full response for the same URL,
provided that their validators match, and its headers are updated from the 304 (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.warc import canonical_url, header, parse_records
from rosterflow.operators.joins import broadcast_if_small
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.operators.ordered import (
    SORT_KEY_COLUMN,
    running_max,
    scan_slices,
    slice_by_sample,
)
from rosterflow.storage import materialize

# Headers that a 304 may update. Those describing the stored payload, the connection or the client are never updated.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# A response matched by more revisits than this is replicated across tasks to limit skew.
REVISITS_PER_PART = 2_000


def resolve_revisits(
    records: DataFrame, revisits_per_part: int = REVISITS_PER_PART
) -> DataFrame:
    """One row for each ``record`` that is a revisit with the profile ``server-not-modified``.

    Rows have ``record_id``, ``url``, ``canonical_url``, ``captured_at``, and an ``outcome``:

    * ``malformed``: the revisit has no usable URL or date.
    * ``no_earlier_response``: no complete 200 response for the URL is strictly earlier.
    * ``validator_mismatch``: the latest one has another payload digest, entity tag or modification time.
    * ``unverified``: the two records have no kind of validator in common.
    * ``resolved``: ``headers`` and ``payload`` are set, and null otherwise.

    ``response_id`` and ``response_at`` name that latest response. Of several at one instant, the greatest record id
    wins. A repeated revisit is resolved each time, and a repeated response counts once. Null records, records of
    other kinds and other columns are ignored.
    """
    parsed = parse_records(records)
    is_full = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.col("complete")
        & ~F.col("truncated")
    )
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").contains(
        "/revisit/server-not-modified"
    )
    response_key = F.when(
        is_full,
        F.concat_ws(" ", "record_id", F.xxhash64("captured_at", "url", "headers")),
    )

    captures = parsed.drop("payload").withColumns(
        {
            "canonical_url": canonical_url(F.col("url")),
            "key": response_key,
            "revisit": is_revisit,
        }
    )
    matched = materialize(_judge(_with_latest_response(captures)), "revisits")
    return _join_payloads(
        matched, parsed.select(response_key.alias("key"), "payload"), revisits_per_part
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join revisits to responses with a time-ordered running maximum per URL. Hot URLs are split into slices."""
    responses_last = F.col("key").isNotNull().cast("bigint")
    sort_key = F.array(
        F.coalesce(F.unix_micros("captured_at"), F.lit(0)), responses_last
    )
    columns = [
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "payload_digest",
        "headers",
        "key",
        "revisit",
    ]
    keyed = captures.select(
        *columns, F.coalesce("canonical_url", F.lit("")).alias("resource")
    )
    is_valid_response = (
        F.col("key").isNotNull()
        & F.col("canonical_url").isNotNull()
        & F.col("captured_at").isNotNull()
    )
    response = F.when(
        is_valid_response,
        F.struct("captured_at", "record_id", "key", "payload_digest", "headers"),
    )
    scanned = scan_slices(
        slice_by_sample(keyed, "resource", sort_key),
        ["resource"],
        stored=running_max(response),
    )
    return scanned.where("revisit")


def _judge(revisits: DataFrame) -> DataFrame:
    revisit_headers = F.col("headers")
    stored_headers = F.col("stored.headers")
    validators_match = _validators_match(revisit_headers, stored_headers)
    digests_match = F.upper("payload_digest") == F.upper("stored.payload_digest")
    outcome = (
        F.when(
            F.col("canonical_url").isNull() | F.col("captured_at").isNull(), "malformed"
        )
        .when(F.col("stored").isNull(), "no_earlier_response")
        .when(~validators_match | ~digests_match, "validator_mismatch")
        .when(validators_match | digests_match, "resolved")
        .otherwise("unverified")
    )
    is_resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        F.col("stored.record_id").alias("response_id"),
        F.col("stored.captured_at").alias("response_at"),
        F.when(is_resolved, _merge_headers(revisit_headers, stored_headers)).alias(
            "headers"
        ),
        F.when(is_resolved, F.col("stored.key")).alias("key"),
        F.xxhash64(SORT_KEY_COLUMN).alias("spread"),
    )


def _validators_match(revisit_headers: Column, stored_headers: Column) -> Column:
    """Compare ETags if both sides have one, falling back to Last-Modified. Return null if neither can be compared."""
    revisit_etag = header(revisit_headers, "etag")
    stored_etag = header(stored_headers, "etag")
    # A weak ETag validates a strong one with the same value, but a strong ETag does not validate a weak one.
    etags_match = (revisit_etag == stored_etag) | (
        revisit_etag == F.concat(F.lit("W/"), stored_etag)
    )
    return F.coalesce(
        etags_match,
        header(revisit_headers, "last-modified")
        == header(stored_headers, "last-modified"),
    )


def _merge_headers(revisit_headers: Column, stored_headers: Column) -> Column:
    updates = F.filter(
        revisit_headers, lambda field: F.lower(field["name"]).isin(*PERMITTED_HEADERS)
    )

    def should_keep(stored_header: Column) -> Column:
        name = F.lower(stored_header["name"])
        return ~(
            name.isin(*PERMITTED_HEADERS)
            & F.exists(revisit_headers, lambda field: F.lower(field["name"]) == name)
        )

    return F.concat(F.filter(stored_headers, should_keep), updates)


def _join_payloads(
    revisits: DataFrame, payloads: DataFrame, revisits_per_part: int
) -> DataFrame:
    """Attach payloads with a salted join. Each payload is shuffled once, or once per salt bucket for hot keys."""
    resolved = revisits.where("key IS NOT NULL")
    unresolved = revisits.where("key IS NULL")
    bucket_counts = resolved.groupBy("key").agg(
        F.ceil(F.count("*") / revisits_per_part).alias("parts")
    )
    hot_keys = broadcast_if_small(
        materialize(bucket_counts.where("parts > 1"), "busy-responses")
    )
    n_buckets = F.coalesce("parts", F.lit(1).cast("bigint"))

    # Drop null keys with explode: a filter would be pushed down below the parser and parse each record twice.
    responses = payloads.select(
        F.explode(F.array_compact(F.array("key"))).alias("key"), "payload"
    )
    replicas = responses.join(hot_keys, "key", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    salted_revisits = resolved.join(hot_keys, "key", "left").withColumn(
        "part", F.pmod("spread", n_buckets)
    )
    with_payloads = salted_revisits.join(
        deduplicate_by_key(replicas.drop("parts"), ["key", "part"]), ["key", "part"]
    )
    combined = with_payloads.unionByName(unresolved, allowMissingColumns=True)
    return combined.select(
        *(name for name in revisits.columns if name not in ("key", "spread")), "payload"
    )
