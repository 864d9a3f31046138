"""Evaluate a classifier on a holdout set."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.storage import save

_log = logging.getLogger(__name__)


def compute_holdout_metrics(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the count, accuracy and macro-averaged recall of the labeled ``held_out`` rows."""
    per_class_df = (
        predictions_df.where(F.col("held_out") & F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col(label_col) == F.col(prediction_col)).alias("right"),
        )
    )
    return per_class_df.agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"),
        (F.sum("right") / F.sum("cases")).alias("accuracy"),
        F.avg(F.col("right") / F.col("cases")).alias("mean_recall"),
    )


def report_holdout_metrics(
    predictions_df: DataFrame, label_col: str, prediction_col: str, location: str
) -> None:
    """Save and log the result of ``compute_holdout_metrics``."""
    metrics = save(
        compute_holdout_metrics(predictions_df, label_col, prediction_col), location
    ).first()
    _log.info("Held-out quality for %s: %s", label_col, metrics.asDict())
