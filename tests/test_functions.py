"""Edge-case tests for column expressions."""

import hashlib
import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from rosterflow.functions import addresses, contacts, dates, ids, jsontext
from tests.support import records, uid

CANONICAL_UUID = uid(1)


def apply(spark, function, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [
        row["result"]
        for row in records(df.select(function(F.col("value")).alias("result")))
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            ids.canonical_id,
            {
                CANONICAL_UUID.upper(): CANONICAL_UUID,
                f"{CANONICAL_UUID}\n": None,
                f" {CANONICAL_UUID}": None,
                CANONICAL_UUID[:-1]: None,
                None: None,
            },
        ),
        (
            ids.id_problem,
            {
                CANONICAL_UUID: None,
                None: "missing_key",
                "": "invalid_key",
                CANONICAL_UUID.replace("0", "٠"): "invalid_key",
            },
        ),
        (
            ids.repaired_id,
            {
                f" {{{CANONICAL_UUID.upper()}}}\r\n": CANONICAL_UUID,
                CANONICAL_UUID.replace("-", ""): CANONICAL_UUID,
                f"{CANONICAL_UUID}0": None,
            },
        ),
        (
            addresses.country_of,
            {"a, b": "b", "a, ": "", "a,b": "None", None: "None", "a,  b ": " b "},
        ),
        (
            addresses.is_complete_address,
            {
                "a, b, c, d": True,
                ", b, c, d": True,
                "b, c, d": False,
                "a, None, c, d": False,
            },
        ),
        (
            contacts.email_key,
            {" A@B.c ": "a@b.c", "\ta@b": "\ta@b", "@": "@", "ab": None},
        ),
        (contacts.email_domain, {"a@b@ C.D ": "c.d", "a@": "", "a": None}),
        (
            contacts.is_plausible_email,
            {
                "a@b.c": True,
                "a@.": True,
                "a.b@c": False,
                "@b.c": False,
                "a @b.c": False,
            },
        ),
        (contacts.phone_key, {"+1 (02)-3": "1023", "n/a": None, "٥": None}),
        (contacts.is_blank, {None: True, "": True, "  ": True, "\t": False}),
        (
            dates.parse_instant,
            {
                "2024-02-29T23:59:59.999Z": datetime(
                    2024, 2, 29, 23, 59, 59, 999_000, UTC
                ),
                "0001-01-01T00:00:00.000Z": datetime(1, 1, 1, tzinfo=UTC),
                "0000-01-01T00:00:00.000Z": None,
                "2023-02-29T00:00:00.000Z": None,
                "2024-02-29T23:59:59.999+00:00": None,
            },
        ),
    ],
)
def test_string_functions(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


def test_json_type_identifies_all_value_types(spark):
    cases = {
        '{"a": 1}': "object",
        "[]": "array",
        '"1"': "string",
        "1e3": "number",
        "1.5": "number",
        "2": "number",
    }
    cases |= {"false": "boolean", "null": "null", "{": None}
    assert apply(
        spark, lambda json_col: jsontext.json_type(F.try_parse_json(json_col)), cases
    ) == list(cases.values())


def test_age_increments_on_birthday(spark):
    cases = {
        date(1994, 3, 31): 30,
        date(1994, 4, 1): 29,
        date(2024, 3, 31): 0,
        date(2024, 4, 1): None,
    }
    assert apply(
        spark, lambda dob: dates.age_in_years(dob, date(2024, 3, 31)), cases, "date"
    ) == [30, 29, 0, None]


def test_utc_date_handles_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    assert apply(spark, dates.utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_repeatable_id_derives_uuid_v8_from_scope_and_key(spark):
    digest = hashlib.sha256(b"users:-42").hexdigest()
    [generated_id] = apply(spark, ids.repeatable_id, [-42], "bigint")
    assert generated_id == str(
        uuid.UUID(f"{digest[:12]}8{digest[13:16]}8{digest[17:32]}")
    )
    assert apply(
        spark, lambda key: ids.repeatable_id(key, "other"), [-42], "bigint"
    ) != [generated_id]


def test_random_ids_are_unique_per_call_and_stable_on_recomputation(spark):
    first_id_col = ids.random_id(F.col("id"))
    second_id_col = ids.random_id(F.col("id"))
    keys_df = spark.range(500)
    ids_by_key = dict(keys_df.select("id", first_id_col).collect())
    assert (
        dict(keys_df.repartition(7).select("id", first_id_col).collect()) == ids_by_key
    )
    assert (
        len(
            {
                *ids_by_key.values(),
                *dict(keys_df.select("id", second_id_col).collect()).values(),
            }
        )
        == 1_000
    )
    assert all(
        uuid.UUID(value).version == 4 and value == value.lower()
        for value in ids_by_key.values()
    )
