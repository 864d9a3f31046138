"""Impute the country missing from an address with a classifier trained on phone, post code and name features."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow import storage
from rosterflow.functions.addresses import NULL_TEXT, country_of
from rosterflow.learning.evaluation import report_holdout_metrics
from rosterflow.operators.joins import lookup_join
from rosterflow.sources.recorded import read_table
from rosterflow.workspace import Workspace

# Additive smoothing: the assumed vocabulary size and the pseudocount per feature and country.
NUM_FEATURES = 4096
SMOOTHING = 0.005
# Constant feature present for every user. Its counts give the class priors.
_PRIOR_FEATURE = ""
# Scores are summed as fixed-point integers at this scale, so the result does not depend on row order.
_SCORE_SCALE = 10**9


def clues() -> Column:
    """Extract an array of feature tokens from a user's phone, post code and name. The address is never used."""
    phone = F.trim("phone")
    post_code = F.upper(F.trim("post_code"))
    non_ascii_letters = F.regexp_extract_all(
        F.lower(F.concat_ws("", "first_name", "last_name")),
        F.lit(r"[\p{L}&&[^a-z]]"),
        0,
    )
    # Accented Latin letters are informative individually; for other scripts, the script itself is the signal.
    letter_features = F.transform(
        non_ascii_letters,
        lambda letter: F.when(letter < "ɐ", letter).otherwise(_unicode_page(letter)),
    )
    named_features = {
        "phone form": _text_shape(phone),
        "dialling code": F.regexp_extract(phone, r"\A\D*\d{0,2}", 0),
        "post code form": _text_shape(post_code),
        "post code area": F.regexp_extract(post_code, r"\A.", 0),
        "plain name": (F.array_size(non_ascii_letters) == 0).cast("string"),
    }
    tokens = F.array(
        *(
            F.concat(F.lit(f"{name}: "), F.nullif(value, F.lit("")))
            for name, value in named_features.items()
        )
    )
    return F.array_union(
        F.array_prepend(F.array_compact(tokens), _PRIOR_FEATURE), letter_features
    )


def _text_shape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\d", "9"), r"\p{L}", "A")


def _unicode_page(letter: Column) -> Column:
    return F.shiftright(F.ascii(letter), 8).cast("string")


@dataclass(frozen=True)
class CountryModel:
    """A naive Bayes classifier over any number of countries, stored as a table and applied with joins.

    ``counts`` has one row per feature (``clue``) and ``country``, with the number of matching ``users`` and their total
    feature count (``clues``).
    """

    counts: DataFrame

    @classmethod
    def fit(cls, users_df: DataFrame) -> "CountryModel":
        """Train on the users that have a ``known_country``."""
        labeled_df = users_df.where(F.isnotnull("known_country"))
        pattern_counts_df = labeled_df.groupBy(
            F.col("known_country").alias("country"), clues().alias("pattern")
        ).count()
        grouped = pattern_counts_df.withColumn("clue", F.explode("pattern")).groupBy(
            "clue", "country"
        )
        return cls(
            grouped.agg(
                F.sum("count").alias("users"),
                F.sum(F.col("count") * F.size("pattern")).alias("clues"),
            )
        )

    def save(self, location: str) -> "CountryModel":
        """Write the counts and return a model backed by the saved table, to avoid recomputing them."""
        return CountryModel(storage.save(self.counts, location))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "CountryModel":
        return cls(spark.read.parquet(location))

    def predict(self, users_df: DataFrame) -> DataFrame:
        """Add each user's most likely ``predicted_country`` and its probability, ``confidence``; null if untrained.

        Each distinct feature array is scored only once.
        """
        features_df = users_df.withColumn("pattern", clues())
        patterns_df = (
            features_df.select("pattern")
            .distinct()
            .withColumn("clue", F.explode("pattern"))
        )
        unseen_log_prob = F.size("pattern") * F.log(
            SMOOTHING / (F.col("clues") + SMOOTHING * NUM_FEATURES)
        )
        log_term = F.when(
            F.col("clue") == _PRIOR_FEATURE, F.log("users") + unseen_log_prob
        ).otherwise(F.log1p(F.col("users") / SMOOTHING))
        score_gap = F.max("score").over(Window.partitionBy("pattern")) - F.col("score")
        predictions_df = (
            lookup_join(patterns_df, self.counts, ["clue"], spread_by="pattern")
            .groupBy("pattern", "country")
            .agg(F.sum((log_term * _SCORE_SCALE).cast("bigint")).alias("score"))
            .withColumn("behind", score_gap / _SCORE_SCALE)
            .groupBy("pattern")
            .agg(
                F.min(F.struct("behind", "country"))["country"].alias(
                    "predicted_country"
                ),
                F.round(1 / F.sum(F.exp(-F.col("behind"))), 9).alias("confidence"),
            )
        )
        predictions_df = storage.materialize(predictions_df, "country-verdicts")
        return lookup_join(
            features_df, predictions_df, ["pattern"], "left", spread_by="id"
        ).drop("pattern")


def learn_missing_country(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on three quarters of the stored users, save the model, and predict the country for all users."""
    workspace = Workspace(spark, "learn_missing_country", work_dir)
    country = country_of(F.col("address"))
    users_df = read_table(spark, data_dir, "stored_users").withColumns(
        {
            "known_country": F.when(~country.isin("", NULL_TEXT), country),
            "held_out": F.col("id").rlike(r"[0-3]\z"),
        }
    )
    model = CountryModel.fit(users_df.where(~F.col("held_out"))).save(
        workspace.path("model")
    )
    predictions_df = model.predict(users_df).select(
        "id", "known_country", "held_out", "predicted_country", "confidence"
    )
    predictions_df = workspace.save(predictions_df, "predictions")
    report_holdout_metrics(
        predictions_df, "known_country", "predicted_country", workspace.path("quality")
    )
    return predictions_df
