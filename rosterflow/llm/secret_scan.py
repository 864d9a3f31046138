"""Detect and redact credentials in text.

Three regex patterns match secrets with a known format. A token-efficiency check catches the rest: a vocabulary trained
on natural language encodes words and identifiers in few tokens, but random text needs almost one token per character.
"""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.corpus import read_corpus, read_tokenizer_file, sanitized_text
from rosterflow.llm.tasks import once_per_worker, sliced_udf
from rosterflow.storage import generate_unique_token

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Random Base64 averages about 1.4 characters per token and random hex 1.7; word-based identifiers average 3 or more.
MAX_CHARS_PER_TOKEN = 1.9
REDACTION = "[SECRET]"

# Maps each kind to (regex, minimum secret length). The secret is the last capture group, or the whole match if none.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
    "random": (r"[A-Za-z0-9+/_-]{16,}={0,2}", 16),
}
# Pre-tokenization regex used by the vocabulary's tokenizer.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Known false positives: UUIDs, hex digests from MD5 to SHA-512, integrity hashes, ULIDs, content IDs and timestamps.
_ALLOWLIST_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
      | (?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))
      | sha(?:1|256|384|512)-[A-Za-z0-9+/]+
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
      | [0-9]{4}(?:-?[0-9]{2}){2}T[0-9]{2}(?:-?[0-9]{2}){0,2}Z?
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_MIN_MEAN_PART_LENGTH = 3.5
# Shorter sequences of random letters too often match a real word by chance.
_MIN_KNOWN_WORD_LENGTH = 4


def find_secrets(
    docs: DataFrame, vocabulary: bytes, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``) sorted by start and then by kind.

    ``vocabulary`` is the content of a tiktoken rank file. Offsets are in code points. Spans of the same kind never
    overlap, but spans of different kinds may. A span covers the whole match, so an assignment runs from its keyword to
    the end of its value. A ``random`` span is a long string that is not covered by another secret, is not a recognized
    digest, ID, number or word-based identifier, and has at most ``max_chars_per_token`` characters per token.

    Returns one row per input row, regardless of its ID. Null text is treated as empty, and other columns are ignored.
    """
    return docs.select(
        "doc_id",
        _detect_secret_spans(docs.sparkSession, vocabulary, max_chars_per_token).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, vocabulary: bytes, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
) -> DataFrame:
    """Replace secrets in ``text`` with ``REDACTION`` and update ``n_chars`` if present, keeping all rows and columns.

    Overlapping or adjacent secrets are merged, and only the value of an assignment is redacted. Rows without secrets,
    including those with null text, are unchanged.
    """
    get_scanner = once_per_worker(
        docs.sparkSession, _SecretScanner, vocabulary, max_chars_per_token
    )
    redacted_col = f"redacted_{generate_unique_token()}"
    updates = {"text": F.coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(redacted_col), "n_chars")
    redact_udf = sliced_udf(
        docs.sparkSession, lambda texts: get_scanner().redact(texts), "string"
    )
    return (
        docs.withColumn(redacted_col, redact_udf(sanitized_text()))
        .withColumns(updates)
        .drop(redacted_col)
    )


def document_secrets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secret counts by kind, a SHA-256 digest of its non-``random`` spans, and all its spans."""
    secrets_df = find_secrets(
        read_corpus(spark, data_dir),
        read_tokenizer_file(VOCABULARY_FILE, tokenizer_dir),
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != "random")
    return secrets_df.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def _detect_secret_spans(
    spark: SparkSession, vocabulary: bytes, max_chars_per_token: float
) -> Column:
    get_scanner = once_per_worker(
        spark, _SecretScanner, vocabulary, max_chars_per_token
    )
    spans_schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    return sliced_udf(spark, lambda texts: get_scanner().scan(texts), spans_schema)(
        sanitized_text()
    )


class _Match(NamedTuple):
    """A matched span and the offset in the text where the secret value starts."""

    kind: str
    start: int
    end: int
    secret_start: int


class _SecretScanner:
    def __init__(self, vocabulary: bytes, max_chars_per_token: float):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self._tokenizer = tiktoken.Encoding(
            "scan", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._most_per_token = max_chars_per_token
        self._patterns = {
            kind: (re.compile(regex, re.ASCII), min_len)
            for kind, (regex, min_len) in PATTERNS.items()
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans in each text."""
        spans = {
            row: [(m.kind, m.start, m.end) for m in matches]
            for row, _, matches in self._findings(texts)
        }
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [spans.get(row, []) for row in range(len(texts))], pa.list_(span_type)
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Return each text with its secrets redacted, or null if it contains none."""
        redacted_texts = [None] * len(texts)
        for row, text, matches in self._findings(texts):
            parts, cursor = [], 0
            for start, end in sorted(
                (match.secret_start, match.end) for match in matches
            ):
                if start > cursor or not parts:
                    parts += [text[cursor:start], REDACTION]
                cursor = max(cursor, end)
            redacted_texts[row] = "".join([*parts, text[cursor:]])
        return pa.array(redacted_texts, pa.string())

    def _findings(self, texts: pa.Array) -> Iterator[tuple[int, str, list[_Match]]]:
        # Prefilter in one linear Arrow pass so that only texts with a match are converted to Python strings.
        combined_regex = "|".join(f"(?:{regex})" for regex, _ in PATTERNS.values())
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, combined_regex)
        ).tolist():
            text = texts[row].as_py()
            if matches := self._matches_in(text):
                yield row, text, matches

    def _matches_in(self, text: str) -> list[_Match]:
        matches, covered = [], np.zeros(len(text), bool)
        for kind, (pattern, min_len) in self._patterns.items():
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if kind == "random" and (
                    covered[start:end].all() or not self._is_random(text[start:end])
                ):
                    continue
                if end - start >= min_len:
                    matches.append(_Match(kind, *match.span(), start))
                    covered[start:end] = True
        return sorted(matches, key=lambda match: match.start)

    def _is_random(self, candidate: str) -> bool:
        stripped = _ALLOWLIST_PATTERN.sub("", candidate).rstrip("=")
        if len(stripped) < PATTERNS["random"][1]:
            return False
        num_tokens = len(self._tokenizer.encode_ordinary(stripped))
        return len(stripped) <= self._most_per_token * num_tokens and not self._is_name(
            stripped
        )

    def _is_name(self, text: str) -> bool:
        """Return whether the text looks like an identifier made of delimited or camel-case words and numbers."""
        parts = _IDENTIFIER_PART_PATTERN.findall(text)
        segments = re.findall("[A-Za-z0-9]+", text)
        if len(parts) != len(segments) and sum(
            map(len, parts)
        ) < _MIN_MEAN_PART_LENGTH * len(parts):
            return False
        letter_runs = [part for part in parts if part.isalpha() and len(part) > 1]
        if not letter_runs:
            # Numbers may contain single letters, such as an exponent marker.
            return sum(map(str.isalpha, text)) <= sum(map(str.isdigit, text))
        # Also check key-length runs individually, so that neighboring words cannot mask a secret.
        long_runs = [[run] for run in letter_runs if len(run) >= PATTERNS["random"][1]]
        return all(map(self._are_words, [letter_runs, *long_runs]))

    def _are_words(self, letter_runs: list[str]) -> bool:
        return sum(map(len, letter_runs)) > self._most_per_token * sum(
            map(self._word_tokens, letter_runs)
        )

    def _word_tokens(self, run: str) -> int:
        """Count tokens, treating a vocabulary word as one token even in uppercase, which would encode to several."""
        in_vocab = (
            len(run) >= _MIN_KNOWN_WORD_LENGTH
            and len(self._tokenizer.encode_ordinary(f" {run.lower()}")) == 1
        )
        return 1 if in_vocab else len(self._tokenizer.encode_ordinary(run))
