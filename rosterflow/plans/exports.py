"""User table export jobs: text dumps, a typed table, and a masked export for analysts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.addresses import split_address, country_of
from rosterflow.functions.contacts import email_domain
from rosterflow.functions.dates import parse_instant, utc_date
from rosterflow.operators.joins import lookup_join
from rosterflow.sinks.dumps import DUMP_FORMATS, dump, restore, verify_round_trip
from rosterflow.sources.recorded import read_table
from rosterflow.storage import materialize
from rosterflow.workspace import Workspace


def typed_users(users: DataFrame) -> DataFrame:
    """Parse each user's address components and registration timestamp. Unparseable values become null."""
    typed = users.select(
        "id",
        *(part.alias(name) for name, part in split_address(F.col("address")).items()),
        "post_code",
        email_domain(F.col("email")).alias("email_domain"),
        parse_instant(F.col("registered_date")).alias("registered_at"),
    )
    return typed.withColumn("registered_year", F.year(utc_date(F.col("registered_at"))))


def masked_users(users: DataFrame, salt: str, least_group_size: int) -> DataFrame:
    """Return a salted id hash and three generalized attributes per user.

    The attributes are suppressed when fewer than ``least_group_size`` users share the same combination.
    """
    attributes = {
        "country": country_of(F.col("address")),
        "gender": F.col("gender"),
        "registered_year": F.year(utc_date(parse_instant(F.col("registered_date")))),
    }
    generalized = users.withColumns(attributes).select(
        "id", F.struct(*attributes).alias("group")
    )
    common_groups = materialize(
        generalized.groupBy("group").count().where(F.col("count") >= least_group_size),
        "common-groups",
    )
    is_suppressed = F.isnull("count")
    return lookup_join(
        generalized, common_groups, ["group"], "left", spread_by="id"
    ).select(
        F.sha2(F.concat(F.lit(salt), "id"), 256).alias("user_token"),
        *(
            F.when(~is_suppressed, F.col("group")[name]).alias(name)
            for name in attributes
        ),
        is_suppressed.alias("suppressed"),
    )


def export_and_restore_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the stored users as JSON Lines and CSV, verify both round trips, and return both restored copies."""
    workspace = Workspace(spark, "export_and_restore_users", work_dir)
    users = read_table(spark, data_dir, "stored_users")
    restored_dfs = []
    for file_format in DUMP_FORMATS:
        dump(users, workspace.path(file_format), file_format)
        restored = restore(
            spark, workspace.path(file_format), file_format, users.schema
        )
        verify_round_trip(users, restored)
        restored_dfs.append(
            restored.select(F.lit(file_format).alias("file_format"), "*")
        )
    return reduce(lambda acc, df: acc.union(df), restored_dfs)


def typed_user_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a typed copy of the all-string user table for analytics, partitioned by registration year."""
    typed = typed_users(read_table(spark, data_dir, "stored_users"))
    return Workspace(spark, "typed_user_table", work_dir).save(
        typed, "typed_users", partition_by=["registered_year"]
    )


def masked_user_export(
    spark: SparkSession,
    data_dir: str,
    salt: str = "export:",
    least_group_size: int = 5,
    work_dir: str | None = None,
) -> DataFrame:
    """Export the stored users for analysts, without names, contact details or rare attribute combinations."""
    masked = masked_users(
        read_table(spark, data_dir, "stored_users"), salt, least_group_size
    )
    return Workspace(spark, "masked_user_export", work_dir).save(masked, "masked_users")


RESTORED_DUMPS_SQL = f"SELECT unnest(['json', 'csv']) AS file_format, {sql.USER_COLUMNS_SQL}, written_at FROM stored_users"

TYPED_USERS_SQL = f"""
WITH split AS (
    SELECT *, if(len(string_split(address, ', ')) >= 4, string_split(address, ', '), NULL) AS pieces,
        {sql.parse_strict_timestamp("registered_date")} AS instant
    FROM stored_users)
SELECT id, array_to_string(pieces[:-4], ', ') AS street_line, nullif(pieces[-3], 'None') AS city,
    nullif(pieces[-2], 'None') AS state, nullif(pieces[-1], 'None') AS country, post_code,
    if(contains(email, '@'), lower(trim(string_split(email, '@')[-1], ' ')), NULL) AS email_domain,
    instant AT TIME ZONE 'UTC' AS registered_at, year(instant)::INT AS registered_year
FROM split
"""

MASKED_USERS_SQL = f"""
WITH coarse AS (
    SELECT id, {sql.COUNTRY_EXPR} AS country, gender, year({sql.parse_strict_timestamp("registered_date")})::INT AS registered_year,
        count(*) OVER (PARTITION BY country, gender, registered_year) < 5 AS suppressed
    FROM stored_users)
SELECT sha256('export:' || id) AS user_token,
    {sql.render_for_fields("if(suppressed, NULL, {0}) AS {0}", ("country", "gender", "registered_year"))}, suppressed
FROM coarse
"""
