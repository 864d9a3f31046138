"""Data quality jobs that check stored users against the table's declared but unenforced schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.addresses import is_complete_address
from rosterflow.functions.contacts import is_blank, is_plausible_email
from rosterflow.functions.dates import parse_instant
from rosterflow.schema import DATA_FIELDS, USER_FIELDS
from rosterflow.sources.recorded import read_table


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts, min/max length and the mode of each text column in one scan."""
    value, count = F.col("value"), F.col("count")
    is_not_null = value.isNotNull()
    most_frequent = F.min(F.when(is_not_null, F.struct(-count, value)))
    statistics = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(F.when(~is_not_null, count)).alias("null_count"),
            F.sum(F.when(is_not_null & is_blank(value), count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(F.when(is_not_null, count)).alias("top_count"),
        )
    )
    # Left join from the column names so every column is reported even when the table is empty.
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    count_columns = [
        "total_rows",
        "null_count",
        "blank_count",
        "distinct_count",
        "top_count",
    ]
    return column_names.join(statistics, "column_name", "left").fillna(0, count_columns)


def find_field_errors(users: DataFrame) -> DataFrame:
    """Return one row per missing value, invalid email, invalid date or incomplete address."""
    checks = (
        F.struct(
            F.lit(field).alias("field_name"),
            _validate_field(field).alias("problem"),
            F.col(field).alias("field_value"),
        )
        for field in DATA_FIELDS
    )
    return users.select("id", F.inline(F.array(*checks))).where(
        F.col("problem").isNotNull()
    )


def _validate_field(field: str) -> Column:
    value = F.col(field)
    error = F.when(is_blank(value), "missing")
    if field == "email":
        return error.when(~is_plausible_email(value), "bad_email")
    if field == "registered_date":
        return error.when(parse_instant(value).isNull(), "bad_date")
    if field == "address":
        return error.when(~is_complete_address(value), "incomplete_address")
    return error


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the stored users."""
    return profile_text_columns(
        read_table(spark, data_dir, "stored_users"), USER_FIELDS
    )


def validate_stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing or invalid values in the stored users, each with its validation error."""
    return find_field_errors(read_table(spark, data_dir, "stored_users"))


_COLUMN_PROFILE_TEMPLATE = """
SELECT '{0}' AS column_name, count(*) AS total_rows, count(*) - count({0}) AS null_count,
    count(*) FILTER (trim({0}, ' ') = '') AS blank_count, count(DISTINCT {0}) AS distinct_count,
    min(length({0}))::INT AS min_length, max(length({0}))::INT AS max_length,
    first({0} ORDER BY frequency DESC, {0}) AS top_value, coalesce(max(frequency), 0) AS top_count
FROM (SELECT {0}, count({0}) OVER (PARTITION BY {0}) AS frequency FROM stored_users)
"""
TEXT_PROFILE_SQL = sql.render_for_fields(
    _COLUMN_PROFILE_TEMPLATE, USER_FIELDS, "UNION ALL"
)

FIELD_ERRORS_SQL = f"""
WITH fields AS (
    SELECT id, unnest([{sql.render_for_fields("'{0}'")}]) AS field_name, unnest([{sql.DATA_COLUMNS_SQL}]) AS field_value FROM stored_users),
split AS (SELECT *, string_split(field_value, '@') AS sides, string_split(field_value, ', ') AS pieces FROM fields)
SELECT id, field_name,
    CASE WHEN coalesce(trim(field_value, ' '), '') = '' THEN 'missing'
         WHEN field_name = 'email'
             AND (contains(field_value, ' ') OR len(sides) <> 2 OR sides[1] = '' OR NOT contains(sides[2], '.'))
             THEN 'bad_email'
         WHEN field_name = 'registered_date' AND {sql.parse_strict_timestamp("field_value")} IS NULL THEN 'bad_date'
         WHEN field_name = 'address' AND (len(pieces) < 4 OR 'None' IN pieces[-3:]) THEN 'incomplete_address'
    END AS problem,
    field_value
FROM split WHERE problem IS NOT NULL
"""
