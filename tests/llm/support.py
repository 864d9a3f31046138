"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.llm.corpus import TABLE_SCHEMAS
from rosterflow.schema import to_ddl

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "line\n\nline\r\n  indented\n\n\nend\n",
    "Émile İstanbul ǅ ß Straße K",
    "no break em  　wide   x",
    "日本語のテキスト 🙂👩‍👩‍👧 𒀀 é",
    "nul\x00byte \x1f \x7f",
    "it's they'll 'quoted' a,b.c!? 12,345.6",
    "a  <|endoftext|> <s> </s> <unk> <0x41>",
    "x" * 5_000,
    " " * 300 + "a " * 300,
]
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key node size score label ids spans words lines host rule verdict shard slot point _salt _rank a.b"


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate deterministic text from randomly chosen pseudo-words."""
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no ru".split()[int(digit)] for digit in str(word_id)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of the text with `num_edits` words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, arrow_schema), schema
    ).repartition(2)


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a DataFrame with the schema of a corpus table. Omitted trailing columns are null."""
    return table(spark, to_ddl(TABLE_SCHEMAS[table_name]), rows)


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append edge-case strings, a very long text, a duplicate row, a duplicate ID, and two rows with null IDs."""
    edge_case_rows = list(
        enumerate([*EDGE_CASE_STRINGS, generate_text(99, 60_000)], 9_000)
    )
    return [
        *rows,
        *edge_case_rows,
        *[(9_100, generate_text(98, 40))] * 2,
        (9_100, generate_text(97, 40)),
        (None, generate_text(96, 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and filters must preserve."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS.split())
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
