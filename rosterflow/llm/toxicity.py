"""Train and apply a toxicity classifier using weak supervision.

1. Lexicons mined from labeled documents, fixed word lists and patterns serve as labeling functions (``voters``).
2. The labeling functions vote on every document, and a ``label_model`` is fitted to the vote pattern counts.
3. A logistic regression over terms, votes and length is trained on that model's posterior labels.

The score depends only on the document text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.arrays import Ragged
from rosterflow.llm.corpus import read_corpus, row_key, sanitized_text
from rosterflow.llm.label_model import (
    UNKNOWN_LABEL,
    LabelModel,
    fit_label_model,
    logistic,
)
from rosterflow.llm.shingles import PUNCTUATION_TRANSLATION, shingle_hashes, split_words
from rosterflow.llm.tasks import once_per_worker, sliced_udf
from rosterflow.llm.voters import VOTERS, TextFeatures, Voters, mine_terms
from rosterflow.operators.groups import row_count, with_group_totals
from rosterflow.operators.joins import broadcast_if_small, lookup_join, sparse_join
from rosterflow.storage import Scratch

# Maximum size of the classifier's training sample, selected by hash. All counts still cover the full corpus.
TRAINING_ROWS = 100_000
NUM_FOLDS = 5

_STEPS, _LEARNING_RATE = 400, 0.15
_TERM_PENALTY, _VOTE_PENALTY = 2.0, 0.1
_TYPICAL_WORD_COUNT = 200
_TEXT_FEATURES_SCHEMA = "struct<terms: array<int>, patterns: int, words: bigint>"


class ToxicityModel(NamedTuple):
    """A trained toxicity model. ``label_model`` describes voter accuracy and correlation; scoring does not use it."""

    mined: pa.Table
    toxic_share: float
    weights: np.ndarray
    label_model: LabelModel

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that ``text`` is toxic. Null text is treated as empty."""
        get_voters = once_per_worker(spark, Voters, self.mined, self.toxic_share)
        weights = self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_features = get_voters().observe(texts)
            features = _dense_features(text_features, get_voters().vote(text_features))
            return pa.array(logistic(_log_odds(weights, features, text_features.terms)))

        return sliced_udf(spark, predict_proba, "double")(sanitized_text())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Train a model on the ``text`` of all documents and the binary ``toxic`` column of ``labels`` (1 means toxic).

    Label rows with a null label or ID are ignored, and an ID with conflicting labels is treated as toxic. Without
    labels, the fixed voters are the only supervision. Duplicates and near-duplicates of a text share the weight of one
    document. Other columns are ignored.
    """
    with Scratch() as scratch:
        labels_by_doc = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy(
            "doc_id"
        )
        doc_labels = scratch.keep(
            labels_by_doc.agg(F.max(F.col("toxic").cast("int")).alias("label")),
            "labels",
        )
        texts = docs.select(
            "doc_id", row_key().alias("key"), sanitized_text().alias("text")
        )
        mined_terms, toxic_prior = _mine_lexicons(texts, doc_labels, scratch)
        get_voters = once_per_worker(
            docs.sparkSession, Voters, mined_terms, toxic_prior
        )

        def extract_features(texts: pa.Array) -> pa.Array:
            terms, patterns, word_counts = get_voters().observe(texts)
            return pa.StructArray.from_arrays(
                [terms.to_arrow(), patterns, word_counts], TextFeatures._fields
            )

        def add_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                votes = get_voters().vote(
                    _unpack_text_features(batch), batch["label"].to_numpy()
                )
                yield batch.append_column(
                    "votes", pa.array(votes @ (1 << np.arange(len(VOTERS))))
                )

        features = sliced_udf(
            docs.sparkSession, extract_features, _TEXT_FEATURES_SCHEMA
        )(F.col("text"))
        features_df = scratch.keep(
            texts.select(
                "doc_id", F.xxhash64("key").alias("draw"), features.alias("seen")
            ),
            "evidence",
        )
        joined_df = lookup_join(
            features_df, doc_labels, ["doc_id"], "left", spread_by="draw"
        )
        joined_df = joined_df.select("draw", "seen.*", "label").fillna(
            UNKNOWN_LABEL, ["label"]
        )
        votes_df = scratch.keep(
            joined_df.mapInArrow(
                add_votes, f"{joined_df.schema.toDDL()}, votes bigint"
            ),
            "votes",
            features_df,
        )
        # Safe to collect: at most one row per combination of votes and label, regardless of corpus size.
        patterns = (
            votes_df.groupBy("votes", "label")
            .count()
            .toArrow()
            .sort_by("label")
            .sort_by("votes")
        )
        sample = _sample_rows(
            votes_df, sum(patterns["count"].to_pylist()), training_rows
        )

    label_model = fit_label_model(
        _unpack_votes(patterns),
        patterns["count"].to_numpy(),
        patterns["label"].to_numpy(),
    )
    gold_labels = sample["label"].to_numpy()
    text_features = _unpack_text_features(sample)
    votes = _unpack_votes(sample)
    targets = np.where(
        gold_labels == UNKNOWN_LABEL, label_model.posterior(votes), gold_labels
    )
    vocab_size = len(Voters(mined_terms, toxic_prior).vocabulary)
    weights = _fit_classifier(
        _dense_features(text_features, votes), text_features.terms, vocab_size, targets
    )
    return ToxicityModel(mined_terms, toxic_prior, weights, label_model)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Train a model on the documents and return the rows that score below ``threshold``, with all their columns."""
    return docs.where(train_toxicity(docs, labels).score(docs.sparkSession) < threshold)


def held_out() -> Column:
    """Return a boolean column indicating whether ``doc_id`` is in the held-out test fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in ``data_dir``, excluding the held-out fold."""
    return read_corpus(spark, data_dir, "labels").where(~held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the ``held_out`` fold."""
    docs = read_corpus(spark, data_dir)
    score = train_toxicity(docs, read_training_labels(spark, data_dir)).score(spark)
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _mine_lexicons(
    texts: DataFrame, doc_labels: DataFrame, scratch: Scratch
) -> tuple[pa.Table, float]:
    """Mine lexicon terms from labeled documents and estimate the toxic class prior.

    Documents are weighted by the inverse size of their near-duplicate cluster, so that one heavily duplicated text
    cannot mark all of its words as toxic.
    """
    minhash = sliced_udf(texts.sparkSession, _min_shingle_hash, "bigint")(F.col("text"))
    labeled_df = scratch.keep(
        sparse_join(texts, doc_labels, "doc_id").withColumn("family", minhash),
        "labelled",
    )
    sizes_df = with_group_totals(
        labeled_df.drop("text"), ["family", "label"], "key", members=row_count()
    )
    weights = sizes_df.groupBy("key", "label").agg(
        (1 / F.max("members")).alias("weight"), F.count("*").alias("rows")
    )
    weights = scratch.keep(weights, "weights")
    toxic_weight, total_weight = weights.agg(
        F.sum(F.expr("rows * weight * label")), F.sum(F.expr("rows * weight"))
    ).first()
    toxic_prior = round(((toxic_weight or 0) + 1) / ((total_weight or 0) + 10), 9)
    mined_terms = mine_terms(
        labeled_df.join(broadcast_if_small(weights), ["key", "label"]), toxic_prior
    )
    scratch.release(labeled_df)
    return mined_terms, toxic_prior


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    return pa.array(
        shingle_hashes(split_words(texts, PUNCTUATION_TRANSLATION).hashes(), 3)
        .reduce(np.minimum)
        .view(np.int64)
    )


def _sample_rows(df: DataFrame, total_rows: int, sample_size: int) -> pa.Table:
    """Collect the ``sample_size`` rows with the lowest ``draw``. A prefilter keeps each task from sending that many."""
    is_candidate = F.col("draw") / 2.0**64 + 0.5 <= 2 * sample_size / max(total_rows, 1)
    return df.where(is_candidate).orderBy("draw").limit(sample_size).toArrow()


def _unpack_text_features(table: pa.Table | pa.RecordBatch) -> TextFeatures:
    terms = (
        table["terms"].combine_chunks()
        if isinstance(table, pa.Table)
        else table["terms"]
    )
    return TextFeatures(
        Ragged.from_arrow(terms),
        table["patterns"].to_numpy(),
        table["words"].to_numpy(),
    )


def _unpack_votes(table: pa.Table) -> np.ndarray:
    return table["votes"].to_numpy()[:, None] >> np.arange(len(VOTERS)) & 1


def _dense_features(text_features: TextFeatures, votes: np.ndarray) -> np.ndarray:
    """Build the dense feature matrix: an intercept, the votes, and a log length for texts with at least one vote.

    The length feature accounts for long texts matching a lexicon word by chance.
    """
    log_length = np.log(np.maximum(text_features.words / _TYPICAL_WORD_COUNT, 1))
    return np.column_stack([np.ones(len(votes)), votes, log_length * votes.any(1)])


def _log_odds(weights: np.ndarray, features: np.ndarray, terms: Ragged) -> np.ndarray:
    dense_weights, term_weights = np.split(weights, [features.shape[1]])
    return features @ dense_weights + Ragged(
        term_weights[terms.values], terms.counts
    ).reduce(np.add)


def _fit_classifier(
    features: np.ndarray, terms: Ragged, vocab_size: int, targets: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft targets using Adam.

    The initial weights predict non-toxic unless the voters flag the text.
    """
    initial_weights = np.concatenate(
        [[-3.0], np.ones(len(VOTERS)), np.zeros(1 + vocab_size)]
    )
    penalty = np.repeat([_VOTE_PENALTY, _TERM_PENALTY], [features.shape[1], vocab_size])
    weights = initial_weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    row_indices = terms.owners()
    for step in range(1, _STEPS + 1):
        errors = logistic(_log_odds(weights, features, terms)) - targets
        gradient = np.concatenate(
            [
                errors @ features,
                np.bincount(terms.values, errors[row_indices], vocab_size),
            ]
        )
        gradient += penalty * (weights - initial_weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.95**step)
            / (1 - 0.9**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
    return weights
