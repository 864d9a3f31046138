"""Screen a batch of imports against the stored users before loading it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.contacts import email_key, phone_key, normalize_text
from rosterflow.functions.ids import canonical_id
from rosterflow.operators.joins import salted_join
from rosterflow.sources.recorded import read_table

# Field combinations that match an import row to a stored user, in priority order. A phone number or an address alone
# is not enough, because members of a household share them.
MATCH_RULES = (
    ("id",),
    ("email",),
    ("username", "registered_date"),
    ("first_name", "last_name", "phone"),
    ("first_name", "last_name", "address"),
)


def classify_imports(imports_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Classify each import row by the effect of loading it, and report its highest-priority match to a stored user.

    ``effect`` is ``refused``, ``update``, ``duplicate`` (a stored user under a new id) or ``new``. ``stored_matches``
    counts the users that match on the fields in ``matched_by``, and ``stored_id`` is their minimum id. Stored users
    are aggregated by match key first, so common placeholder values do not cause join fan-out.
    """
    join_keys = ["rule", "values"]
    stored_keys_df = (
        stored_df.select("id", F.inline(_build_match_keys()))
        .groupBy(*join_keys)
        .agg(F.min("id").alias("stored_id"), F.count("*").alias("stored_matches"))
    )
    normalized_df = imports_df.withColumn("id", canonical_id(F.col("id")))
    import_keys_df = normalized_df.select(
        "import_seq", "id", F.inline_outer(_build_match_keys())
    ).distinct()
    match = F.when(
        F.isnotnull("stored_id"), F.struct("rule", "stored_id", "stored_matches")
    )
    matched_by = F.get(
        F.lit([",".join(fields) for fields in MATCH_RULES]), F.col("best.rule")
    )
    effect = (
        F.when(F.isnull("id"), "refused")
        .when(matched_by.isNull(), "new")
        .when(matched_by == "id", "update")
        .otherwise("duplicate")
    )
    return (
        salted_join(
            import_keys_df, stored_keys_df, join_keys, "left", spread_by="import_seq"
        )
        .groupBy("import_seq", "id")
        .agg(F.min(match).alias("best"))
        .withColumns({"effect": effect, "matched_by": matched_by})
        .select(
            "import_seq",
            "id",
            "effect",
            "matched_by",
            "best.stored_id",
            "best.stored_matches",
        )
        .fillna({"stored_matches": 0})
    )


def _build_match_keys() -> Column:
    """Build an array with the normalized ``values`` for each ``rule`` whose fields are all populated."""
    overrides = {
        "id": F.col("id"),
        "email": email_key(F.col("email")),
        "phone": phone_key(F.col("phone")),
    }
    match_keys = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.array(
                *(
                    overrides.get(field, normalize_text(F.col(field)))
                    for field in fields
                )
            ).alias("values"),
        )
        for rule, fields in enumerate(MATCH_RULES)
    )
    return F.filter(
        F.array(*match_keys),
        lambda match_key: F.forall(match_key["values"], F.isnotnull),
    )


def screen_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which import rows would update a user, insert a new one, or duplicate an existing one."""
    return classify_imports(
        read_table(spark, data_dir, "user_imports"),
        read_table(spark, data_dir, "stored_users"),
    )


_TEXT_FIELDS = ("username", "registered_date", "first_name", "last_name", "address")
_NORMALIZED_FIELDS_SQL = f"""if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS email,
    nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
    {sql.render_for_fields("nullif(lower(trim({0}, ' ')), '') AS {0}", _TEXT_FIELDS)}"""
_MATCHES_SQL = " UNION ALL ".join(
    f"""SELECT import_seq, {rule} AS rule, '{",".join(fields)}' AS matched_by, min(s.id) AS stored_id, count(*) AS found
    FROM offered JOIN stored AS s USING ({", ".join(fields)}) GROUP BY import_seq"""
    for rule, fields in enumerate(MATCH_RULES)
)

SCREENED_IMPORTS_SQL = f"""
WITH offered AS (
    SELECT DISTINCT import_seq, if(regexp_full_match(id, {sql.UUID_PATTERN_SQL}), lower(id), NULL) AS id, {_NORMALIZED_FIELDS_SQL}
    FROM user_imports),
stored AS (SELECT id, {_NORMALIZED_FIELDS_SQL} FROM stored_users),
best AS (FROM ({_MATCHES_SQL}) QUALIFY row_number() OVER (PARTITION BY import_seq ORDER BY rule) = 1)
SELECT import_seq, id,
    CASE WHEN id IS NULL THEN 'refused' WHEN rule IS NULL THEN 'new' WHEN rule = 0 THEN 'update' ELSE 'duplicate' END
        AS effect,
    matched_by, stored_id, coalesce(found, 0) AS stored_matches
FROM offered LEFT JOIN best USING (import_seq)
"""
