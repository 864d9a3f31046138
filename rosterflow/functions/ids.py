"""Generate, validate and repair user ids, which are UUID strings."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_GROUPS = tuple(rf"\p{{XDigit}}{{{length}}}" for length in (8, 4, 4, 4, 12))
_UUID_PATTERN = rf"\A{'-'.join(_UUID_GROUPS)}\z"
_UNHYPHENATED_UUID_PATTERN = rf"\A({')('.join(_UUID_GROUPS)})\z"


def is_uuid(text: Column) -> Column:
    """Check whether text is exactly 8-4-4-4-12 hex digits, case-insensitively and without trimming."""
    return text.rlike(_UUID_PATTERN)


def canonical_id(text: Column) -> Column:
    """Return the lowercased id, or null if it is not a valid UUID."""
    return F.when(is_uuid(text), F.lower(text))


def id_problem(text: Column) -> Column:
    """Return the rejection reason for an id (``missing_key`` or ``invalid_key``), or null if it is valid."""
    return F.when(text.isNull(), "missing_key").when(~is_uuid(text), "invalid_key")


def repaired_id(text: Column) -> Column:
    """Normalize an id with extra whitespace, braces or misplaced hyphens, or return null if it cannot be repaired."""
    digits = F.translate(text, " \t\r\n{}-", "")
    hyphenated = F.regexp_replace(digits, _UNHYPHENATED_UUID_PATTERN, "$1-$2-$3-$4-$5")
    return F.when(digits.rlike(_UNHYPHENATED_UUID_PATTERN), F.lower(hyphenated))


def extract_uuids(text: Column) -> Column:
    """Extract all distinct UUIDs from text in canonical form. Matching is case-insensitive and hyphens are optional."""
    matches = F.regexp_extract_all(text, F.lit("-?".join(_UUID_GROUPS)), 0)
    return F.array_distinct(F.transform(matches, repaired_id))


def repeatable_id(key: Column, scope: str = "users") -> Column:
    """Derive a deterministic version-8 UUID from ``scope`` and ``key``, so resent records upsert idempotently."""
    return _hashed_uuid(scope, key, version=8)


def generate_secret() -> str:
    """Generate the secret salt that makes random ids unpredictable."""
    return secrets.token_hex(16)


def random_id(key: Column, secret: str | None = None) -> Column:
    """Generate a version-4 UUID per distinct ``key``, unpredictable without ``secret`` (newly generated by default).

    The random bits come from hashing the key with the secret. Unlike ``uuid()``, this does not depend on row order, so
    a retried task never assigns one record's id to another.
    """
    return _hashed_uuid(secret or generate_secret(), key, version=4)


def _hashed_uuid(scope: str, key: Column, version: int) -> Column:
    text = F.substring(
        F.sha2(F.concat(F.lit(f"{scope}:"), key.cast("string")), 256), 1, 32
    )
    # Insert right to left so positions stay valid. The 17th digit becomes the UUID variant and the 13th the version.
    for position, digit in ((21, ""), (17, "8"), (13, str(version)), (9, "")):
        text = F.overlay(text, F.lit(f"-{digit}"), position, len(digit))
    return text
