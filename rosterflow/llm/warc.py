"""Read WARC files (ISO 28500) and parse their records into columns."""

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.corpus import ascii_lower, let

# Query parameters used only for visitor tracking.
TRACKING_PARAMETERS = "(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|jsessionid|phpsessid)(=|$)"

_HEADER_TERMINATOR = "\r\n\r\n"
_URL_PATTERN = (
    r"^<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#>]*)([^?#>]*)\??([^#>]*)"
)
_BATCH_BYTES = 8 << 20


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB into a binary ``record`` column, one row per record.

    A record whose content length is invalid or runs past the end of the file is passed through as is. A corrupt gzip
    stream raises an error.
    """
    files = spark.read.format("binaryFile").load(location)
    return files.select("content").mapInArrow(_split_files, "record binary")


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for content in (
        value.as_buffer() for batch in batches for value in batch["content"]
    ):
        stream = io.BufferedReader(pa.BufferReader(content))
        for record in _iter_records(
            gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
        ):
            records.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": records})
                records, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for first_line in stream:
        if first_line.startswith(b"WARC/"):
            header_lines, content_length = [first_line], 0
            while (line := stream.readline()).strip():
                header_lines.append(line)
                name, _, value = line.partition(b":")
                if name.lower() == b"content-length" and value.strip().isdigit():
                    content_length = int(value)
            yield b"".join([*header_lines, line, stream.read(content_length)])


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into its main WARC fields and its HTTP ``status``, ``headers`` and ``payload``, in the JVM.

    ``headers`` is an array of ``name``/``value`` structs. Missing fields are null. A record shorter than its declared
    length is not ``complete`` and has no payload; ``truncated`` means the crawler itself reported truncating it.
    """
    record = F.col("record")
    # The cast and the search operate on raw bytes, so the payload is neither decoded nor copied.
    raw_headers = records.select(
        "record",
        F.substring_index(record.cast("string"), _HEADER_TERMINATOR, 2).alias("heads"),
    )
    warc_bytes = F.substring_index("heads", _HEADER_TERMINATOR, 1)
    warc = F.make_valid_utf8(warc_bytes)
    warc_length = F.octet_length(warc_bytes)
    http = F.decode(
        F.substr(
            F.col("heads").cast("binary"), warc_length + len(_HEADER_TERMINATOR) + 1
        ),
        "ISO-8859-1",
    )
    sections = raw_headers.select(
        "record",
        F.when(warc.startswith("WARC/"), _parse_headers(warc)).alias("warc"),
        F.when(http.startswith("HTTP/"), http).alias("http"),
        (warc_length + len(_HEADER_TERMINATOR)).alias("block_start"),
    )

    def get_field(name: str) -> Column:
        return header(F.col("warc"), name)

    block_length = get_field("content-length").try_cast("int")
    http_length = F.length("http") + len(_HEADER_TERMINATOR)
    is_complete = F.length(record) - F.col("block_start") >= block_length
    payload_length = F.greatest(block_length, http_length) - http_length
    payload = F.substring(
        record, F.col("block_start") + http_length + 1, payload_length
    )
    return sections.select(
        get_field("warc-record-id").alias("record_id"),
        F.lower(get_field("warc-type")).alias("warc_type"),
        get_field("warc-target-uri").alias("url"),
        get_field("warc-date").try_cast("timestamp").alias("captured_at"),
        get_field("warc-profile").alias("profile"),
        get_field("warc-payload-digest").alias("payload_digest"),
        get_field("warc-truncated").isNotNull().alias("truncated"),
        F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.coalesce(_parse_headers(F.col("http")), F.array()).alias("headers"),
        F.coalesce(is_complete, F.lit(False)).alias("complete"),
        F.when(is_complete, payload).alias("payload"),
    )


def _parse_headers(header_block: Column) -> Column:
    lines = F.split(F.regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")

    def parse_line(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.trim(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name``, or null. ``name`` must be lower-case."""
    return F.get(F.filter(headers, lambda entry: F.lower(entry["name"]) == name), 0)[
        "value"
    ]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lower-cases the scheme and host. Removes user info, the default port, the host's trailing dot, dot segments,
    tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = ascii_lower(F.concat(scheme, F.lit("://"), host))
    origin = F.regexp_replace(
        F.regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$", "$1$2"),
        r"\.(?=$|:)",
        "",
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETERS),
    )
    sorted_query = let(
        F.array_join(F.sort_array(parameters), "&"),
        lambda text: F.when(text != "", text),
    )
    return F.when(
        host != "",
        F.concat_ws(
            "?", F.concat(origin, let(path, _remove_dot_segments)), sorted_query
        ),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
