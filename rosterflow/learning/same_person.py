"""Entity resolution: a classifier trained on manually labelled pairs to predict whether two users are one person."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.contacts import phone_key, normalize_text
from rosterflow.functions.jsontext import digest
from rosterflow.learning.evaluation import report_holdout_metrics
from rosterflow.operators.groups import with_group_totals
from rosterflow.operators.joins import salted_join
from rosterflow.plans.duplicates import has_name_and_post_code, find_similar_names
from rosterflow.schema import DATA_FIELDS
from rosterflow.sources.recorded import read_table
from rosterflow.storage import Scratch, SharedPath, materialize
from rosterflow.workspace import Workspace

# Maximum edit distance at which a difference between two values counts as a typo.
MAX_TYPO_EDITS = 2
# Pairs that score in this range are worth labelling manually.
UNCERTAIN_SCORE_RANGE = (0.1, 0.9)


def compare_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Add the binary feature array ``agreement`` to distinct pairs, dropping those with an id not in ``users``.

    Each field has three indicators: exact match, within ``MAX_TYPO_EDITS`` edits, and beyond that distance. All three
    are 0 if either value is null. The features are symmetric in ``id_a`` and ``id_b``.
    """
    profile = F.struct(
        *(_normalize_field(field).alias(field) for field in DATA_FIELDS)
    ).alias("profile")
    pair_ids = pairs.distinct().select(
        F.struct("*").alias("pair"), F.explode(F.array("id_a", "id_b")).alias("id")
    )
    profiles = F.col("both")
    joined = (
        salted_join(pair_ids, users.select("id", profile), ["id"], spread_by="pair")
        .groupBy("pair")
        .agg(F.collect_list("profile").alias("both"))
        .where(F.size(profiles) == 2)
        .select("pair.*", profiles[0].alias("a"), profiles[1].alias("b"))
    )
    distances = {
        field: F.levenshtein(f"a.{field}", f"b.{field}", MAX_TYPO_EDITS)
        for field in DATA_FIELDS
    }
    conditions = (
        condition
        for dist in map(F.col, distances)
        for condition in (dist == 0, dist >= 0, dist < 0)
    )
    agreement = F.array(
        *(F.when(condition, 1.0).otherwise(0.0) for condition in conditions)
    )
    return joined.withColumns(distances).select(
        *pairs.columns, agreement.alias("agreement")
    )


def _normalize_field(field: str) -> Column:
    value = F.col(field)
    return phone_key(value) if field == "phone" else normalize_text(value)


@dataclass(frozen=True)
class SamePersonModel:
    """Logistic regression on agreement features. ``regression`` is None if the training data lacked either class."""

    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, pair_features: DataFrame) -> "SamePersonModel":
        """Train on the pairs that have a ``same_person`` label."""
        # Agreement patterns repeat heavily, so train on distinct patterns weighted by count rather than on all pairs.
        patterns = (
            pair_features.where(F.isnotnull("same_person"))
            .groupBy("agreement", "same_person")
            .count()
        )
        patterns = materialize(patterns, "patterns")
        if patterns.select("same_person").distinct().count() < 2:
            return cls(None)
        examples = patterns.select(
            _feature_vector(),
            F.col("same_person").cast("double").alias("label"),
            "count",
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=0.002,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return cls(estimator.fit(examples))

    def save(self, spark: SparkSession, location: str) -> None:
        SharedPath(spark, location).make_folder()
        if self.regression:
            self.regression.save(f"{location}/regression")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "SamePersonModel":
        if not SharedPath(spark, location).exists():
            raise FileNotFoundError(location)
        is_trained = SharedPath(spark, f"{location}/regression").exists()
        return cls(
            LogisticRegressionModel.load(f"{location}/regression")
            if is_trained
            else None
        )

    def score(self, pair_features: DataFrame) -> DataFrame:
        """Add the match probability ``score`` and the boolean ``predicted`` to each pair."""
        if self.regression:
            scored = self.regression.transform(
                pair_features.select("*", _feature_vector())
            )
            scored = scored.select(
                *pair_features.columns,
                vector_to_array(F.col("probability"))[1].alias("score"),
            )
        else:
            scored = pair_features.withColumn("score", F.lit(0.5))
        return scored.withColumn("predicted", F.col("score") >= 0.5)


def _feature_vector() -> Column:
    return array_to_vector(F.col("agreement")).alias("features")


def generate_candidate_pairs(users: DataFrame) -> DataFrame:
    """Pair distinct profiles that have similar names, and pair each exact duplicate with its profile's minimum id."""
    with Scratch() as scratch:
        profiles = users.withColumn("profile", digest(*DATA_FIELDS)).where(
            has_name_and_post_code()
        )
        projected = profiles.select(
            "id", "first_name", "last_name", "post_code", "address", "profile"
        )
        with_min_id = scratch.keep(
            with_group_totals(projected, ["profile"], "id", first=(F.min, F.col("id"))),
            "profiles",
        )
        similar_pairs = find_similar_names(with_min_id.where("id = first")).select(
            "id_a", "id_b"
        )
        return materialize(
            similar_pairs.union(with_min_id.where("id != first").select("first", "id")),
            "candidates",
        )


def learn_same_person(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on labelled pairs outside the holdout set, save the model, and score all pairs, labelled or not."""
    workspace = Workspace(spark, "learn_same_person", work_dir)
    features = compare_pairs(
        read_table(spark, data_dir, "pair_reviews"),
        read_table(spark, data_dir, "stored_users"),
    )
    features = workspace.save(features.drop("id_a", "id_b"), "compared_pairs")
    model = SamePersonModel.fit(features.where(~F.col("held_out")))
    model.save(spark, workspace.path("model"))
    scored = model.score(features).select(
        "review_id", "held_out", "same_person", "score", "predicted"
    )
    report_holdout_metrics(
        scored, "same_person", "predicted", workspace.path("quality")
    )
    return scored


def score_similar_users(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score users with the same post code and similar names to separate duplicate accounts from different people.

    Uses the model that ``learn_same_person`` saved in ``model_dir``, or else trains one in the same way. Pairs flagged
    ``doubtful`` are the most informative to label next. Users with identical fields are represented by their minimum
    id, and each of the other duplicates is paired only with that id.
    """
    users = read_table(spark, data_dir, "stored_users")
    if model_dir:
        model = SamePersonModel.load(spark, model_dir)
    else:
        training_pairs = read_table(spark, data_dir, "pair_reviews").where(
            ~F.col("held_out")
        )
        model = SamePersonModel.fit(compare_pairs(training_pairs, users))
    scored = model.score(compare_pairs(generate_candidate_pairs(users), users)).drop(
        "agreement"
    )
    return scored.withColumn("doubtful", F.col("score").between(*UNCERTAIN_SCORE_RANGE))
