"""Append-only side tables, such as rejected responses and dead letters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterflow import storage
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.operators.messages import DEAD_LETTER_COLUMNS
from rosterflow.operators.profiles import REJECTED_RESPONSE_COLUMNS
from rosterflow.schema import POSITION_KEY
from rosterflow.sources.files import read_parquet


@dataclass(frozen=True)
class Journal:
    """A Parquet directory of immutable records. Reads deduplicate by key, so a batch can safely be written twice."""

    spark: SparkSession
    location: str
    columns: Mapping[str, str]
    key: Sequence[str]

    def append(self, df: DataFrame) -> None:
        storage.append(df.select(*self.columns), self.location)

    def read(self) -> DataFrame:
        storage.SharedPath(self.spark, self.location).make_folder()
        return deduplicate_by_key(
            read_parquet(self.spark, self.location, self.columns), self.key
        )


def open_rejected_response_journal(spark: SparkSession, location: str) -> Journal:
    """Open the journal of responses rejected by the producer, with the reason and original body and error."""
    return Journal(spark, location, REJECTED_RESPONSE_COLUMNS, ["request_id"])


def open_dead_letter_journal(spark: SparkSession, location: str) -> Journal:
    """Open the dead-letter journal for one topic, with each message's rejection reason and original key and payload."""
    return Journal(spark, location, DEAD_LETTER_COLUMNS, POSITION_KEY)
