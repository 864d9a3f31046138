"""All crawl records are synthetic, and some are intentionally malformed."""

import gzip
import random

from pyspark.sql import functions as F

from rosterflow.llm.revisits import resolve_revisits
from rosterflow.llm.warc import canonical_url, parse_records, read_archives
from tests.llm.support import with_conflicting_columns, table
from tests.support import at, records, collect_sorted_tuples

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
LAST_MODIFIED_HEADER = "Last-Modified: Thu, 29 Feb 2024 12:00:00 GMT"


def record(
    warc_type: str,
    record_id: str,
    url: str,
    timestamp: int | str,
    http_lines: list[str],
    payload: bytes,
    extra,
) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + payload
    warc_date = (
        timestamp
        if isinstance(timestamp, str)
        else at(timestamp).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    fields = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {warc_date}",
        *extra,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(
    record_id: str,
    url: str,
    timestamp: int,
    *headers: str,
    payload=b"page",
    status=200,
    extra=(),
) -> bytes:
    return record(
        "response",
        record_id,
        url,
        timestamp,
        [f"HTTP/1.1 {status} X", *headers],
        payload,
        extra,
    )


def revisit(
    record_id: str,
    url: str,
    timestamp: int | str,
    *headers: str,
    profile=NOT_MODIFIED_PROFILE,
    extra=(),
) -> bytes:
    return record(
        "revisit",
        record_id,
        url,
        timestamp,
        ["HTTP/1.1 304 X", *headers],
        b"",
        [f"WARC-Profile: {profile}", *extra],
    )


def resolve(spark, warc_records: list[bytes | None], **options):
    return resolve_revisits(
        with_conflicting_columns(
            table(spark, "record binary", [(row,) for row in warc_records])
        ),
        **options,
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTP://User@Site.Test.:80": "http://site.test/",
        "<https://site.test:443/a/./b/../C?z=1&utm_source=x&a=2#top>": "https://site.test/a/C?a=2&z=1",
        "https://site.test:80/a/b/..?": "https://site.test:80/a/",
        "https://site.test/../a//b/": "https://site.test/a//b/",
        "dns:site.test": None,
        None: None,
    }
    urls_df = table(spark, "number int, url string", enumerate(cases))
    assert collect_sorted_tuples(
        urls_df.select("number", canonical_url(F.col("url")).alias("url"))
    ) == list(enumerate(cases.values()))


def test_validates_each_revisit_against_latest_prior_response(spark):
    url = "https://site.test/é"
    weak_etag_url = "https://weak.test/"
    tie_url = "https://tied.test/"
    warc_records = [
        response("v1", url, 10, 'ETag: "1"'),
        *[
            response(
                "v2",
                url,
                20,
                'etag: "2"',
                LAST_MODIFIED_HEADER,
                extra=["WARC-Payload-Digest: sha1:AB"],
            )
        ]
        * 2,
        response("error", url, 21, 'ETag: "3"', status=500),
        response("truncated", url, 22, 'ETag: "3"', extra=["WARC-Truncated: length"]),
        response("cut", url, 23, 'ETag: "3"')[:-6],
        response("weak", weak_etag_url, 1, 'ETag: W/"w"'),
        response("tie-a", tie_url, 1, 'ETag: "t"'),
        response("tie-b", tie_url, 1, 'ETag: "t"'),
        revisit(
            "other profile", url, 30, 'ETag: "2"', profile="identical-payload-digest"
        ),
        *(None, b"", b"\xff\xfe no record\r\n\r\n", b"WARC/1.1\r\n"),
    ]
    cases = [
        (revisit("a", url, 10, 'ETag: "1"'), "no_earlier_response", None),
        (revisit("b", url, 20, 'ETag: "1"'), "resolved", "v1"),
        *[
            (
                revisit("c", "HTTPS://SITE.test:443/é#x", 30, 'ETag: "2"'),
                "resolved",
                "v2",
            )
        ]
        * 2,
        (
            revisit("d", url, 30, 'ETag: "1"', LAST_MODIFIED_HEADER),
            "validator_mismatch",
            "v2",
        ),
        (revisit("e", url, 30, 'ETag: W/"2"'), "resolved", "v2"),
        (revisit("f", weak_etag_url, 30, 'ETag: "w"'), "validator_mismatch", "weak"),
        (revisit("g", url, 30, LAST_MODIFIED_HEADER), "resolved", "v2"),
        (revisit("h", url, 30), "unverified", "v2"),
        (
            revisit("i", url, 30, extra=["WARC-Payload-Digest: sha1:ab"]),
            "resolved",
            "v2",
        ),
        (
            revisit("j", url, 30, 'ETag: "2"', extra=["WARC-Payload-Digest: sha1:CD"]),
            "validator_mismatch",
            "v2",
        ),
        (revisit("k", url, "no date", 'ETag: "2"'), "malformed", None),
        (revisit("l", "no url", 30, 'ETag: "2"'), "malformed", None),
        (revisit("m", tie_url, 30, 'ETag: "t"'), "resolved", "tie-b"),
    ]
    resolved_df = resolve(spark, warc_records + [case[0] for case in cases])
    actual = collect_sorted_tuples(
        resolved_df, "record_id", "outcome", "response_id", "payload"
    )
    assert [row[1:] for row in actual] == [
        (*case[1:], b"page" if case[1] == "resolved" else None) for case in cases
    ]


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    payload = bytes(range(256)) * 4_000 + b"\r\n\r\nWARC/1.1\r\n"
    url = "https://site.test/"
    response_headers = [
        "Content-Type: image/png",
        "Vary: a",
        "vary: b",
        'ETag: "1"',
        "X-Note: folded\r\n\tline",
    ]
    revisit_headers = [
        'ETag: "1"',
        "VARY: c",
        "Content-Type: text/plain",
        "Content-Length: 0",
        "Set-Cookie: x=1",
        "Age: 3",
    ]
    (row,) = records(
        resolve(
            spark,
            [
                response("r", url, 1, *response_headers, payload=payload),
                revisit("v", url, 2, *revisit_headers),
            ],
        )
    )
    expected_headers = [
        "Content-Type: image/png",
        "X-Note: folded line",
        'ETag: "1"',
        "VARY: c",
        "Age: 3",
    ]
    assert (
        [f"{header['name']}: {header['value']}" for header in row["headers"]],
        row["payload"],
    ) == (expected_headers, payload)


def test_as_of_join_handles_skewed_urls(spark):
    rng = random.Random(1)
    urls = ["https://busy.test/"] * 6 + [f"https://site{i}.test/" for i in range(4)]
    responses = [(rng.randrange(200), f"r{i:03d}", rng.choice(urls)) for i in range(40)]
    revisits = [
        (rng.choice([150, rng.randrange(200)]), f"v{i:03d}", rng.choice(urls))
        for i in range(600)
    ]
    warc_records = [
        response(
            record_id, url, timestamp, LAST_MODIFIED_HEADER, payload=record_id.encode()
        )
        for timestamp, record_id, url in responses
    ]
    warc_records += [
        revisit(record_id, url, timestamp, LAST_MODIFIED_HEADER)
        for timestamp, record_id, url in revisits
    ]

    expected = []
    for timestamp, record_id, url in revisits:
        latest = max(
            (
                candidate
                for candidate in responses
                if candidate[2] == url and candidate[0] < timestamp
            ),
            default=None,
        )
        expected.append((record_id, latest and latest[1].encode()))
    assert (
        collect_sorted_tuples(
            resolve(spark, warc_records, revisits_per_part=10), "record_id", "payload"
        )
        == expected
    )


def test_empty_crawl_has_no_revisits(spark):
    assert resolve(spark, []).count() == 0


def test_splits_plain_and_gzipped_archives_by_content_length(spark, tmp_path):
    payloads = [b"", b"WARC/1.1\r\nContent-Length: 5\r\n\r\n", bytes(range(256))]
    warc_records = [
        response(str(i), "https://site.test/", 1, payload=payload)
        for i, payload in enumerate(payloads)
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(warc_records) + warc_records[2][:-50]
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, warc_records))
    )
    parsed_df = parse_records(read_archives(spark, str(tmp_path)))
    assert collect_sorted_tuples(parsed_df, "payload") == [
        (None,),
        *sorted((payload,) for payload in payloads * 2),
    ]
