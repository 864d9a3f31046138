"""A distributed Bloom filter stored as a table, so it never has to fit on a single machine.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one row and sets one bit in each of its
eight words. Building is an aggregation and probing is a join. At 32 keys per row it uses 2.25 bytes per key and has a
false positive rate of about 0.1%.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.files import read_parquet
from rosterflow.storage import materialize, save

KEYS_PER_BLOCK = 32
_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
_FILTER_COLUMNS = dict.fromkeys(("block", *_WORD_COLUMNS, "block_count"), "bigint")
_BLOCK_BYTES = 8 * len(_FILTER_COLUMNS)


@dataclass(frozen=True)
class BloomTable:
    """A persisted Bloom filter of ``block_count`` blocks. ``blocks`` holds only the non-empty ones."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, location: str) -> "BloomTable":
        """Build a filter on the ``key`` column, sized by row count, and save it to ``location``."""
        block_count = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
        blocks = _build_blocks(df, key, block_count)
        return cls(
            save(
                blocks.withColumn("block_count", F.lit(block_count).cast("bigint")),
                location,
            ),
            block_count,
        )

    @classmethod
    def broadcast(cls, df: DataFrame, key: str, limit_bytes: int) -> "BloomTable":
        """Broadcast a filter of at most ``limit_bytes`` to avoid a shuffle. Excess keys only add false positives."""
        block_count = max(
            1, min(math.ceil(df.count() / KEYS_PER_BLOCK), limit_bytes // _BLOCK_BYTES)
        )
        return cls(
            F.broadcast(materialize(_build_blocks(df, key, block_count), "bloom")),
            block_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "BloomTable":
        """Load a filter saved by an earlier job."""
        blocks = read_parquet(spark, location, _FILTER_COLUMNS)
        first_row = blocks.select("block_count").first()
        return cls(blocks, first_row.block_count if first_row else 1)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``: false if the key is definitely not in the filter, true if it might be."""
        all_bits_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in _bit_masks(key).items()
            ),
        )
        joined = df.withColumn("block", _block(key, self.block_count)).join(
            self.blocks, "block", "left"
        )
        return joined.select(
            *df.columns, all_bits_set.eqNullSafe(True).alias(output_col)
        )


def _build_blocks(df: DataFrame, key: str, block_count: int) -> DataFrame:
    words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
    return df.groupBy(_block(key, block_count).alias("block")).agg(*words)


def _block(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_masks(key: str) -> dict[str, Column]:
    digest = F.xxhash64(key, F.lit("bits"))
    positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    )
    one = F.lit(1).cast("bigint")
    return {
        word: F.call_function("shiftleft", one, position)
        for word, position in zip(_WORD_COLUMNS, positions, strict=True)
    }
