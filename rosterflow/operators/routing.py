"""Splitting judged rows, whose ``reason`` is null or says what is wrong, into two sides that add up to the whole."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)


def accepted(judged: DataFrame) -> DataFrame:
    """The rows that nothing speaks against."""
    return judged.where(F.col("reason").isNull())


def rejected(judged: DataFrame) -> DataFrame:
    """The rows that have a reason to be set aside."""
    return judged.where(F.col("reason").isNotNull())


def log_outcomes(judged: DataFrame, noun: str) -> None:
    """Log how many rows were accepted and how many had each reason. Reads ``judged`` only if that line is wanted."""
    if _log.isEnabledFor(logging.INFO):
        counts = sorted(
            judged.groupBy(F.coalesce("reason", F.lit("accepted"))).count().collect()
        )
        _log.info(
            "%s: %s",
            noun,
            ", ".join(f"{count} {outcome}" for outcome, count in counts) or "none",
        )
