"""Turn raw documents into training tokens: filter toxicity, deduplicate, decontaminate, redact secrets and tokenize.

Each stage processes the full output of the previous one. Stage outputs are materialized to shared storage, so losing
an executor recomputes at most part of one stage. Null and empty texts pass every filter and produce no token ids;
duplicate rows are reduced to one; other columns pass through until the last stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rosterflow.llm import decontamination, jaccard, pieces, secret_scan, toxicity
from rosterflow.llm.corpus import read_corpus, read_tokenizer_file
from rosterflow.session import build_session
from rosterflow.storage import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labeled documents and drop the documents it flags as toxic."""
    return toxicity.drop_toxic(docs, toxicity.read_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), width=5, percent=80
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction placeholder. No documents are dropped."""
    return secret_scan.redact_secrets(
        docs, read_tokenizer_file(secret_scan.VOCABULARY_FILE)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, verified by a round-trip decode."""
    return pieces.encode_pieces(docs, read_tokenizer_file(pieces.MODEL_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    *cleaning_stages, (final_name, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    materialized_df = None
    with Scratch() as scratch:
        for name, stage in cleaning_stages:
            docs = materialized_df = scratch.keep(
                stage(spark, docs, sf_dir), name, replacing=materialized_df
            )
        return materialize(final_stage(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.output)
