"""Jobs that detect duplicate users. Ids are random, so a profile that is fetched twice is stored under two ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.contacts import email_key, is_blank
from rosterflow.operators.edit_distance import find_similar_texts
from rosterflow.operators.groups import row_count, with_group_totals
from rosterflow.sources.recorded import read_table
from rosterflow.storage import materialize

# Users sharing a name and post code are salted into tiles of about this size to spread skewed groups across tasks.
USERS_PER_TILE = 1_000


def find_shared_emails(users: DataFrame) -> DataFrame:
    """Return the emails shared by multiple ids, with their account count, distinct name count and newest id."""
    newest_first = F.struct((-F.unix_micros("written_at")).alias("age"), "id")
    name_stats = (
        users.withColumn("email_key", email_key(F.col("email")))
        .where(F.col("email_key").isNotNull())
        .groupBy("email_key", "first_name", "last_name")
        .agg(
            F.count("*").alias("accounts"),
            F.min(newest_first).alias("newest"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
        )
    )
    email_stats = name_stats.groupBy("email_key").agg(
        F.sum("accounts").alias("accounts"),
        F.count("*").alias("distinct_names"),
        F.min("newest")["id"].alias("newest_id"),
        F.min("first_written_at").alias("first_written_at"),
        F.max("last_written_at").alias("last_written_at"),
    )
    return email_stats.where(F.col("accounts") > 1)


def has_name_and_post_code() -> Column:
    """Check that the first name, last name and post code required for matching are all non-blank."""
    return ~(
        is_blank(F.col("first_name"))
        | is_blank(F.col("last_name"))
        | is_blank(F.col("post_code"))
    )


def find_similar_names(
    users: DataFrame, max_edits: int = 2, users_per_tile: int = USERS_PER_TILE
) -> DataFrame:
    """Return all pairs of users with the same post code whose full names are within edit distance ``max_edits``.

    Distances are computed between distinct names. Users are joined back afterwards, only to names that already match.
    """
    candidates = users.where(has_name_and_post_code()).select(
        "id",
        "address",
        F.trim("post_code").alias("block"),
        F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")).alias("text"),
    )
    with_counts = with_group_totals(
        candidates, ["block", "text"], "id", namesakes=row_count()
    )
    num_tiles = F.ceil(F.col("namesakes") / users_per_tile)
    salted_users = materialize(
        with_counts.withColumns(
            {"tiles": num_tiles, "tile": F.pmod(F.xxhash64("id"), num_tiles)}
        ),
        "names",
    )

    distinct_names = salted_users.select(
        "block", "text", "namesakes", "tiles"
    ).distinct()
    fuzzy_matches = find_similar_texts(distinct_names.drop("namesakes"), max_edits)
    exact_matches = distinct_names.where(F.col("namesakes") > 1).select(
        "block",
        *(F.struct("text", "tiles").alias(side) for side in ("a", "b")),
        F.lit(0).alias("distance"),
    )
    pairs = fuzzy_matches.unionByName(exact_matches)
    for side in ("a", "b"):
        side_users = salted_users.select(
            "block", "text", "tile", F.struct("id", "address").alias(f"user_{side}")
        )
        pairs = (
            pairs.withColumn("text", F.col(side)["text"])
            .withColumn(
                "tile", F.explode(F.sequence(F.lit(0), F.col(side)["tiles"] - 1))
            )
            .join(side_users, ["block", "text", "tile"])
        )
    # Drop the self-pairs and mirrored pairs produced by exact matches.
    return pairs.where(
        (F.col("distance") > 0) | (F.col("user_a.id") < F.col("user_b.id"))
    ).select(
        F.least("user_a.id", "user_b.id").alias("id_a"),
        F.greatest("user_a.id", "user_b.id").alias("id_b"),
        F.col("block").alias("post_code"),
        "distance",
        (F.col("user_a.address") == F.col("user_b.address"))
        .eqNullSafe(True)
        .alias("same_address"),
    )


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the emails shared by multiple stored users."""
    return find_shared_emails(read_table(spark, data_dir, "stored_users"))


def similar_name_pairs(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate registrations: stored users with the same post code and identical or similar names."""
    return find_similar_names(read_table(spark, data_dir, "stored_users"), max_edits)


SHARED_EMAILS_SQL = """
SELECT lower(trim(email, ' ')) AS email_key, count(*) AS accounts,
    count(DISTINCT [first_name, last_name]) AS distinct_names,
    first(id ORDER BY written_at DESC, id) AS newest_id, min(written_at) AS first_written_at,
    max(written_at) AS last_written_at
FROM stored_users WHERE contains(email, '@') GROUP BY 1 HAVING count(*) > 1
"""
