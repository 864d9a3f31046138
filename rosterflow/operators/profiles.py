"""Parse profile service responses into flat user records, with a rejection reason for each invalid response.

A missing key makes a profile invalid while an explicit null does not, and only a variant distinguishes the two. Parsing
to a variant takes twice as long as parsing with a schema, so it is only a fallback for bodies where schema-based
parsing finds a null or an error. All transformations are narrow and support streaming DataFrames.
"""

from collections.abc import Collection
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.addresses import format_address
from rosterflow.functions.jsontext import (
    get_variant_array,
    evaluate_once,
    parse_json_strict,
)
from rosterflow.schema import (
    FIELD_PATHS,
    PROFILE_PATHS,
    build_struct_type,
    text_columns,
)

REJECTED_RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "status": "int",
    "reason": "string",
    "missing_path": "string",
    "body": "string",
    "error": "string",
}
# Rejection reasons caused by a failed request rather than an invalid body.
FETCH_FAILURE_REASONS = ("transport_error", "http_error")
FIRST_RESULT = "$.results[0]"

# The post code is published with its original JSON type (number or string).
_PROFILE = build_struct_type(
    text_columns(PROFILE_PATHS) | {"location.postcode": "variant"}
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARENT_PATHS = tuple(
    dict.fromkeys(path.rpartition(".")[0] for path in PROFILE_PATHS if "." in path)
)
# JSON values that are treated as an empty result.
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def get_fetch_failure_reason() -> Column:
    """Return ``transport_error`` or ``http_error`` for a failed request, otherwise null. The body is ignored."""
    status = F.col("status")
    is_transport_error = F.col("error").isNotNull() | status.isNull()
    return F.when(is_transport_error, "transport_error").when(
        status.between(400, 599), "http_error"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``document``: the body as a variant, or null if the request failed or the body is not valid JSON."""
    return responses.select(
        "*", evaluate_once(F.try_parse_json(_get_successful_body())).alias("document")
    )


def get_first_result(document: Column) -> Column:
    """Return the first element of ``results``, or null if there is none."""
    return F.try_variant_get(document, FIRST_RESULT, "variant")


def get_result_rejection_reason(document: Column) -> Column:
    """Return ``malformed_json``, ``no_result`` or ``empty_result`` if a parsed body has no profile, otherwise null."""
    result = get_first_result(document)
    # Serializing a whole profile is slow, so skip it for profiles that have a name and therefore cannot be empty.
    is_name_missing = F.try_variant_get(result, "$.name", "variant").isNull()
    return (
        F.when(document.isNull(), "malformed_json")
        .when(result.isNull(), "no_result")
        .when(is_name_missing & F.to_json(result).isin(*_EMPTY_VALUES), "empty_result")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's first ``profile``, rejection ``reason`` (null if valid) and ``missing_path``."""
    document = F.col("document")
    complete_results = F.col("filled")
    missing_path = F.col("missing_path")
    reason = F.coalesce(
        get_fetch_failure_reason(),
        get_result_rejection_reason(document),
        F.when(missing_path.isNotNull(), "missing_field"),
    )
    return (
        _parse_bodies(responses)
        .withColumn(
            "profile",
            F.coalesce(
                F.get(complete_results, 0),
                F.try_variant_get(document, FIRST_RESULT, _PROFILE),
            ),
        )
        .withColumn(
            "missing_path",
            F.when(
                document.isNotNull(),
                F.coalesce(*_check_required_paths(document, FIRST_RESULT)),
            ),
        )
        .withColumn("reason", F.when(complete_results.isNull(), reason))
        .withColumn(
            "missing_path", F.when(F.col("reason") == "missing_field", missing_path)
        )
        .drop("document", "filled")
    )


def validate_typed_responses(responses: DataFrame) -> DataFrame:
    """Like ``validate_responses``, for ``results`` that are already parsed into structs.

    A struct cannot distinguish a missing leaf field from a null one, so only a null parent makes a profile invalid.
    """
    profile = F.get("results", 0)
    missing_path = F.when(
        profile.isNotNull(), _get_first_null_path(profile, _PARENT_PATHS)
    )
    reason = (
        F.when(F.coalesce(F.array_size("results"), F.lit(0)) == 0, "no_result")
        .when(profile.isNull(), "empty_result")
        .when(missing_path.isNotNull(), "missing_field")
    )
    return responses.withColumns(
        {"profile": profile, "reason": reason, "missing_path": missing_path}
    )


def extract_valid_profiles(responses: DataFrame) -> DataFrame:
    """Explode all valid elements of ``results``, not just the first, into rows of ``result_index`` and ``profile``."""

    def cast_if_valid(result: Column) -> Column:
        return F.when(
            F.coalesce(*_check_required_paths(result, "$")).isNull(),
            F.try_variant_get(result, "$", _PROFILE),
        )

    profiles = F.coalesce(
        "filled",
        F.transform(get_variant_array(F.col("document"), "$.results"), cast_if_valid),
    )
    exploded = _parse_bodies(responses).select(
        "request_id", F.posexplode(profiles).alias("result_index", "profile")
    )
    return exploded.where(F.isnotnull("profile"))


def get_missing_paths(document: Column) -> Column:
    """Return an array of all required paths missing from the first result of a parsed body."""
    return F.array_compact(F.array(*_check_required_paths(document, FIRST_RESULT)))


def flatten_profile(profile: Column, keep_type: Collection[str] = ()) -> list[Column]:
    """Return the flat record's columns, excluding the id. All but those in ``keep_type`` are cast to string."""
    fields = []
    for name, paths in FIELD_PATHS.items():
        leaf_values = [_get_nested_field(profile, path) for path in paths]
        value = format_address(*leaf_values) if name == "address" else leaf_values[0]
        fields.append(
            (value if name in keep_type else value.cast("string")).alias(name)
        )
    return fields


def _get_successful_body() -> Column:
    return F.when(get_fetch_failure_reason().isNull(), F.col("body"))


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """Add the results as ``filled`` if they are non-empty and null-free, else fall back to a variant ``document``."""

    def get_results_if_complete(body: Column) -> Column:
        results = body["results"]
        has_no_nulls = F.forall(
            results, lambda result: _get_first_null_path(result, PROFILE_PATHS).isNull()
        )
        return F.when((F.array_size(results) > 0) & has_no_nulls, results)

    complete_results = parse_json_strict(
        _get_successful_body(),
        {"results": f"array<{_PROFILE}>"},
        get_results_if_complete,
        _STRICT_JSON,
    )
    document = F.when(F.isnull("filled"), F.try_parse_json(_get_successful_body()))
    parsed = responses.select("*", evaluate_once(complete_results).alias("filled"))
    return parsed.select("*", evaluate_once(document).alias("document"))


def _check_required_paths(variant: Column, root: str) -> list[Column]:
    """Return one column per required path: the path if it is missing from the profile at ``root``, otherwise null."""
    return [
        F.when(F.try_variant_get(variant, f"{root}.{path}", "variant").isNull(), path)
        for path in PROFILE_PATHS
    ]


def _get_nested_field(profile: Column, path: str) -> Column:
    return reduce(getitem, path.split("."), profile)


def _get_first_null_path(profile: Column, paths: tuple[str, ...]) -> Column:
    return F.coalesce(
        *(F.when(_get_nested_field(profile, path).isNull(), path) for path in paths)
    )
