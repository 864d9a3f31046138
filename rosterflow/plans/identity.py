"""Identity resolution jobs that link user ids by shared email addresses and phone numbers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.contacts import email_key, is_blank, phone_key
from rosterflow.functions.ids import is_uuid
from rosterflow.operators.components import connected_components, build_star_edges
from rosterflow.operators.groups import row_count, with_group_totals
from rosterflow.operators.joins import lookup_join, salted_join
from rosterflow.schema import DATA_FIELDS, text_columns
from rosterflow.sources.files import read_parquet
from rosterflow.sources.recorded import read_table
from rosterflow.storage import materialize, save
from rosterflow.workspace import Workspace


def get_contact_match_keys() -> Column:
    """Return a user's email and phone match keys. Only email keys contain ``@``, so the two never collide."""
    return F.array_compact(
        F.array(email_key(F.col("email")), phone_key(F.col("phone")))
    )


def get_person_match_keys() -> Column:
    """Like ``get_contact_match_keys``, but the phone key includes the name to avoid merging household members."""
    # The length prefix delimits the first name. The leading space prevents collisions with email keys.
    name_key = F.concat(
        F.length("first_name").cast("string"), F.lit(" "), "first_name", "last_name"
    )
    phone_name_key = F.concat(
        F.lit(" "), phone_key(F.col("phone")), F.lit(" "), name_key
    )
    return F.array_compact(F.array(email_key(F.col("email")), phone_name_key))


def find_connected_components(users: DataFrame, match_keys: Column) -> DataFrame:
    """For each ``id`` that shares a match key, return the minimum id and the size of its connected component."""
    node_keys = users.select(
        F.col("id").alias("node"), F.explode(match_keys).alias("token")
    )
    components = connected_components(build_star_edges(node_keys)).withColumnRenamed(
        "node", "id"
    )
    aggregations = {"cluster_id": (F.min, F.col("id")), "cluster_size": row_count()}
    return with_group_totals(components, ["component"], "id", **aggregations).drop(
        "component"
    )


def cluster_users(users: DataFrame, match_keys: Column) -> DataFrame:
    """Like ``find_connected_components``, but include unmatched users as singleton clusters."""
    all_users = users.select("id").join(
        find_connected_components(users, match_keys), "id", "left"
    )
    return all_users.withColumn("cluster_id", F.coalesce("cluster_id", "id")).fillna(
        {"cluster_size": 1}
    )


def merge_accounts(users: DataFrame, person_mapping: DataFrame) -> DataFrame:
    """Merge accounts into one profile per person, taking the latest non-blank value of each field.

    ``person_mapping`` maps each linked ``id`` to a ``person_id``. Unlinked users, usually the majority, skip aggregation.
    """
    accounts = users.withColumns(
        {field: F.when(~is_blank(F.col(field)), F.col(field)) for field in DATA_FIELDS}
    )
    newest_first = F.struct((-F.unix_micros("written_at")).alias("age"), "id")
    latest_values = (
        F.min_by(field, F.when(F.isnotnull(field), newest_first)).alias(field)
        for field in DATA_FIELDS
    )
    merged = (
        accounts.join(person_mapping, "id")
        .groupBy("person_id")
        .agg(F.count("*").alias("accounts"), *latest_values)
    )
    return merged.union(
        accounts.join(person_mapping, "id", "left_anti").select(
            "id", F.lit(1), *DATA_FIELDS
        )
    )


@dataclass(frozen=True)
class SavedClusters:
    """Identity clusters persisted on disk.

    ``members`` maps each id to its cluster, and ``holders`` maps each match key to one representative id.
    """

    members: DataFrame
    holders: DataFrame

    @classmethod
    def build(cls, users: DataFrame, location: str) -> "SavedClusters":
        """Cluster users by their contact match keys and save the result to a new location."""
        user_keys = users.select(
            "id", F.explode(get_contact_match_keys()).alias("token")
        )
        return cls._save(
            cluster_users(users, get_contact_match_keys()).drop("cluster_size"),
            user_keys,
            location,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "SavedClusters":
        """Load clusters that an earlier job built or extended."""
        return cls(
            read_parquet(
                spark, f"{location}/members", text_columns(["id", "cluster_id"])
            ),
            read_parquet(spark, f"{location}/holders", text_columns(["token", "id"])),
        )

    def extend(self, users: DataFrame, location: str) -> "SavedClusters":
        """Incrementally add new or existing users and save to a new location. Ids retain their previous match keys.

        Existing clusters are not recomputed: each enters the graph as a single node, and only if the batch affects it.
        The resulting ``members`` also records each id's previous cluster (``old_cluster_id``) and the number of
        previous clusters merged into its current one (``old_clusters``).
        """
        batch_keys = materialize(
            users.select(
                "id", F.explode_outer(get_contact_match_keys()).alias("token")
            ).distinct(),
            "added",
        )
        affected = batch_keys.unionByName(
            self.holders.join(
                batch_keys.select("token").distinct(), "token", "left_semi"
            )
        )
        existing_members = self.members.select(
            "id", F.col("cluster_id").alias("old_cluster_id")
        )
        node = F.coalesce("old_cluster_id", "id")
        is_existing = F.isnotnull("old_cluster_id")
        affected = materialize(
            salted_join(affected, existing_members, ["id"], "left", spread_by="token"),
            "touched",
        )
        new_members = (
            affected.where(~is_existing).select("id", "old_cluster_id").distinct()
        )

        components = connected_components(
            build_star_edges(
                affected.select(node.alias("node"), "token").dropna().distinct()
            )
        )
        node_clusters = with_group_totals(
            components.join(new_members, F.col("node") == F.col("id"), "left"),
            ["component"],
            "node",
            cluster_id=(F.min, F.col("node")),
            old_clusters=(F.sum, F.isnull("id").cast("int")),
        )
        node_clusters = materialize(
            node_clusters.select("node", "cluster_id", "old_clusters"), "merges"
        )
        all_members = existing_members.unionByName(new_members).withColumn("node", node)
        members = lookup_join(
            all_members, node_clusters, ["node"], "left", spread_by="id"
        ).select(
            "id",
            F.coalesce("cluster_id", "node").alias("cluster_id"),
            "old_cluster_id",
            F.coalesce("old_clusters", is_existing.cast("bigint")).alias(
                "old_clusters"
            ),
        )
        return self._save(
            members, self.holders.unionByName(batch_keys.dropna()), location
        )

    @classmethod
    def _save(
        cls, members: DataFrame, user_keys: DataFrame, location: str
    ) -> "SavedClusters":
        representatives = user_keys.groupBy("token").agg(F.min("id").alias("id"))
        return cls(
            save(members, f"{location}/members"),
            save(representatives, f"{location}/holders"),
        )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored ids that are directly or transitively linked by a shared email or phone number."""
    return cluster_users(
        read_table(spark, data_dir, "stored_users"), get_contact_match_keys()
    )


def golden_profiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge each person's accounts into one profile, and write both the profiles and the id-to-person mapping."""
    workspace = Workspace(spark, "golden_profiles", work_dir)
    users = read_table(spark, data_dir, "stored_users")
    linked_ids = find_connected_components(users, get_person_match_keys()).select(
        "id", F.col("cluster_id").alias("person_id")
    )
    person_mapping = materialize(linked_ids, "persons")
    all_users = users.select("id").join(person_mapping, "id", "left")
    workspace.save(
        all_users.withColumn("person_id", F.coalesce("person_id", "id")), "person_of_id"
    )
    return workspace.save(merge_accounts(users, person_mapping), "profiles")


def identity_clusters_after_import(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the stored users' clusters, extend them with the imported users, and report which clusters merge."""
    workspace = Workspace(spark, "identity_clusters_after_import", work_dir)
    clusters = SavedClusters.build(
        read_table(spark, data_dir, "stored_users"), workspace.path("before")
    )
    imports = (
        read_table(spark, data_dir, "user_imports")
        .where(is_uuid(F.col("id")))
        .withColumn("id", F.lower("id"))
    )
    return clusters.extend(imports, workspace.path("after")).members


def _clusters_sql(
    cte_name: str, users_table: str, phone_key_sql: str = "[digits]"
) -> str:
    return f"""
{cte_name}_tokens AS (
    SELECT id, [lower(trim(email, ' '))] AS token FROM {users_table} WHERE contains(email, '@')
    UNION
    SELECT id, {phone_key_sql} AS token FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM {users_table})
    WHERE digits <> '' AND list_count(token) = len(token)),
{cte_name}_ties AS (SELECT id, min(id) OVER (PARTITION BY token) AS other FROM {cte_name}_tokens),
{cte_name}_reach(id, origin) AS (
    SELECT id, id FROM {users_table}
    UNION
    SELECT other, origin FROM {cte_name}_reach JOIN (FROM {cte_name}_ties UNION SELECT other, id FROM {cte_name}_ties) USING (id)
    WHERE origin < other),
{cte_name} AS (SELECT id, min(origin) AS cluster_id FROM {cte_name}_reach GROUP BY id)"""


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_clusters_sql("clusters", "stored_users")}
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""

GOLDEN_PROFILES_SQL = f"""
WITH RECURSIVE {_clusters_sql("persons", "stored_users", "[digits, first_name, last_name]")}
SELECT cluster_id AS person_id, count(*) AS accounts,
    {sql.render_for_fields("first({0} ORDER BY written_at DESC, id) FILTER (trim({0}, ' ') <> '') AS {0}")}
FROM stored_users JOIN persons USING (id) GROUP BY cluster_id
"""

CLUSTERS_AFTER_IMPORT_SQL = f"""
WITH RECURSIVE everyone AS (
    SELECT id, email, phone FROM stored_users
    UNION ALL
    SELECT lower(id), email, phone FROM user_imports WHERE regexp_full_match(id, {sql.UUID_PATTERN_SQL})),
{_clusters_sql("earlier", "stored_users")}, {_clusters_sql("later", "everyone")}
SELECT id, later.cluster_id, earlier.cluster_id AS old_cluster_id,
    count(DISTINCT earlier.cluster_id) OVER (PARTITION BY later.cluster_id) AS old_clusters
FROM later LEFT JOIN earlier USING (id)
"""
