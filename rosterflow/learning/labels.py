"""Consistency checks for manual labels, since label quality limits model quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.components import connected_components
from rosterflow.operators.groups import row_count, with_group_totals
from rosterflow.operators.joins import lookup_join
from rosterflow.sources.recorded import read_table
from rosterflow.storage import materialize


def find_label_inconsistencies(labels: DataFrame) -> DataFrame:
    """Return pairs that are not labelled as a match but are transitively connected by pairs that are.

    ``finding`` is ``contradicted`` if the pair is labelled as a non-match, and ``implied`` if it is unlabelled.
    ``person_id`` is the minimum id in the connected component, and ``accounts`` is the component size. An id always
    matches itself.
    """
    edges = (
        labels.where(F.col("same_person") | (F.col("id_a") == F.col("id_b")))
        .select("id_a", "id_b")
        .distinct()
    )
    components = connected_components(edges.toDF("a", "b"))
    with_stats = with_group_totals(
        components,
        ["component"],
        "node",
        person_id=(F.min, F.col("node")),
        accounts=row_count(),
    )
    person_cols = ["person_id", "accounts"]
    persons = materialize(with_stats.select("node", *person_cols), "persons")

    pairs = labels.where(~F.col("same_person").eqNullSafe(True))
    pairs = lookup_join(
        pairs, persons.toDF("id_a", *person_cols), ["id_a"], spread_by="review_id"
    )
    pairs = lookup_join(
        pairs,
        persons.toDF("id_b", *person_cols),
        ["id_b", *person_cols],
        spread_by="review_id",
    )
    finding = F.when(F.isnull("same_person"), "implied").otherwise("contradicted")
    return pairs.select(
        "review_id", "id_a", "id_b", finding.alias("finding"), *person_cols
    )


def label_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contradictory manual labels, and unlabelled pairs whose match is implied by existing labels."""
    return find_label_inconsistencies(read_table(spark, data_dir, "pair_reviews"))


LABEL_INCONSISTENCIES_SQL = """
WITH RECURSIVE same AS (FROM pair_reviews WHERE same_person OR id_a = id_b),
links AS (SELECT id_a, id_b FROM same UNION SELECT id_b, id_a FROM same),
reach(id_a, id_b) AS (FROM links UNION SELECT reach.id_a, links.id_b FROM reach JOIN links ON links.id_a = reach.id_b),
persons AS (SELECT id_a, min(id_b) AS person_id, count(*) AS accounts FROM reach GROUP BY id_a)
SELECT review_id, id_a, id_b, if(same_person IS NULL, 'implied', 'contradicted') AS finding, person_id, accounts
FROM pair_reviews JOIN reach USING (id_a, id_b) JOIN persons USING (id_a) WHERE same_person IS NOT TRUE
"""
