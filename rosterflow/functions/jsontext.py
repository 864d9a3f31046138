"""JSON column helpers: serialize records, parse them against a schema, and inspect semi-structured values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.schema import to_ddl, text_columns

# Field of a parsed record that holds the raw input when it is not a valid JSON object.
CORRUPT_RECORD_FIELD = "_unreadable"

# Maps non-numeric variant types to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that selecting it evaluates it once per row, regardless of downstream transformations.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same JSON again for every
    condition. Filters on a generator's output cannot be pushed down, so a single-row generator acts as a barrier.
    """
    return F.explode(F.array(value))


def encode_json(*fields: Column | str) -> Column:
    """Serialize the fields as a UTF-8 JSON object, preserving field order and including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def digest(*fields: Column | str) -> Column:
    """Return a SHA-256 hash of the fields for compact, null-safe equality comparison."""
    return F.unhex(F.sha2(encode_json(*fields), 256))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def decode_json(text: Column, fields: Sequence[str]) -> Column:
    """Parse the given top-level keys of a JSON object into a struct of strings, plus ``CORRUPT_RECORD_FIELD``.

    Numbers, booleans and containers are returned as JSON text, and missing keys as null. Blank input yields a null
    struct. Truncated JSON may be partially parsed, so check ``CORRUPT_RECORD_FIELD`` before using the other fields.
    """
    return F.from_json(
        text,
        to_ddl(text_columns([*fields, CORRUPT_RECORD_FIELD])),
        {"columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )


def parse_json_strict(
    text: Column,
    schema: Mapping[str, str],
    extract_fn: Callable[[Column], Column],
    options: Mapping[str, str] | None = None,
) -> Column:
    """Parse a JSON object and apply ``extract_fn``; return null if any part is malformed or violates ``schema``."""
    options = {**(options or {}), "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    parsed = F.from_json(
        text, to_ddl({**schema, CORRUPT_RECORD_FIELD: "string"}), options
    )
    # Bind the record to a lambda variable so it is parsed once, however often it is referenced.
    return F.transform(
        F.array(parsed),
        lambda record: F.when(
            record[CORRUPT_RECORD_FIELD].isNull(), extract_fn(record)
        ),
    )[0]


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *(F.lit(type_name) for entry in _JSON_TYPES.items() for type_name in entry)
    )
    return F.coalesce(
        F.try_element_at(type_map, sql_type), F.when(value.isNotNull(), "number")
    )


def members(value: Column) -> Column:
    """Return a variant object as a map from key to variant, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def get_variant_array(value: Column, path: str = "$") -> Column:
    """Return the value at ``path`` as an array of variants, or null if it is not an array."""
    return F.try_variant_get(value, path, "array<variant>")
