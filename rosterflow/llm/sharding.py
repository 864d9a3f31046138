"""Partition similar documents into size-balanced shards, using the leaves of a k-d tree over their metadata.

All nodes at a level are split together. Each node is split along the dimension with the highest byte-weighted variance,
at the exact weighted median, or at the proportional quantile for an odd shard count. Medians are found by iterative
histogram refinement, so nodes are never sorted and only one row per node is collected to the driver.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rosterflow.llm.corpus import read_corpus, row_key
from rosterflow.operators.groups import with_group_totals
from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.storage import Scratch, materialize, generate_unique_token

DIMENSIONS = ("lang", "source", "n_chars")
ROW_OVERHEAD_BYTES = 8
# Duplicate texts stay in the same shard unless their total size exceeds this fraction of a shard.
MAX_UNSPLIT_GROUP_FRACTION = 0.02

# A position along a dimension is a coordinate followed by tie-breaker bits.
_COORDINATE_BITS = 18
_GROUP_BITS = 24
_MEMBER_BITS = 20
_BUCKETS = 4096
_SLOT_BUCKETS = 256


def assign_shards(
    docs: DataFrame,
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Assign each row to a shard and to a slot within it. Slots are consecutive and in pseudorandom order.

    Returns ``doc_id``, ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The shard count is derived from ``target_bytes`` unless ``shards`` is given. A row's size is the UTF-8 byte length
    of its text plus eight, with null text treated as empty. Numeric dimensions are min-max scaled; the others are
    categorical and positioned by hash. Null is a separate category, or the minimum of a numeric dimension.

    Duplicate texts use the metadata of the first duplicate and are assigned as one unit unless the group is too large.
    A shard's size deviates from the mean by at most roughly its largest unit; with too few rows, some shards are empty.
    Duplicate rows and null IDs get slots like any other row. Other columns are ignored.
    """
    if target_bytes < 1 or (shards is not None and shards < 1) or not dimensions:
        raise ValueError(
            "Sharding needs a positive size or count, and at least one dimension."
        )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = docs.select(
        row_key().alias("key"),
        (F.octet_length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.array(*(_raw_coordinate(docs, col_name) for col_name in dimensions)).alias(
            "point"
        ),
        F.monotonically_increasing_id().alias("row"),
    )
    with Scratch() as scratch:
        rows_df = scratch.keep(metadata_df, "shard-rows")
        axes = [F.col("point")[axis] for axis in range(len(dimensions))]
        total_bytes, *bounds = rows_df.agg(
            F.sum("size"), *(F.array(F.min(axis), F.max(axis)) for axis in axes)
        ).first()
        shards = shards or math.ceil((total_bytes or 1) / target_bytes)
        points = _to_points(
            rows_df, bounds, MAX_UNSPLIT_GROUP_FRACTION * (total_bytes or 0) / shards
        )
        # A node is identified by its first shard index (shard) and its shard count (span).
        points = scratch.keep(
            points.withColumns({"shard": F.lit(0), "span": F.lit(shards)}),
            "points",
            rows_df,
        )
        for _ in range((shards - 1).bit_length() if total_bytes else 0):
            points = scratch.keep(
                _split_level(points, len(dimensions)), "points", replacing=points
            )
        return materialize(_assign_slots(points), "shards")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new directory as assigned by ``assign_shards``: one file per shard, sorted by ``slot``."""
    join_key = f"key_{generate_unique_token()}"
    deduped_df = deduplicate_by_key(
        docs.drop("shard", "slot").withColumn(join_key, row_key()), [join_key]
    )
    sharded_df = deduped_df.join(
        assignments.select(F.col("key").alias(join_key), "shard", "slot"), join_key
    ).drop(join_key)
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign all documents to shards of nearly equal byte size, clustered by language, source and length."""
    assignments = assign_shards(read_corpus(spark, data_dir), shards=shards)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def _raw_coordinate(docs: DataFrame, col_name: str) -> Column:
    if isinstance(docs.schema[col_name].dataType, NumericType):
        value = F.col(col_name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.xxhash64(col_name).cast("double")


def _to_points(
    df: DataFrame, bounds: list[list[float | None]], max_group_bytes: float
) -> DataFrame:
    """Compute each row's position in every dimension. ``member`` varies only in groups over ``max_group_bytes``."""
    aggregations = {
        "group_size": (F.sum, F.col("size")),
        "first": (F.min, F.struct("key", "point")),
    }
    grouped_df = with_group_totals(df, ["key.text_hash"], "row", **aggregations)
    salt = F.when(
        F.col("group_size") > F.greatest("size", F.lit(max_group_bytes)),
        F.xxhash64("row"),
    ).otherwise(0)
    group_hash = F.pmod("key.text_hash", F.lit(1 << _GROUP_BITS))
    tie_breaker = F.shiftleft(group_hash, _MEMBER_BITS) + F.pmod(
        salt, F.lit(1 << _MEMBER_BITS)
    )

    def encode_position(axis: int, low: float | None, high: float | None) -> Column:
        scaled = (
            F.lit(0)
            if low == high
            else (F.col("first.point")[axis] - low) / (high - low)
        )
        coordinate = F.coalesce(scaled * ((1 << _COORDINATE_BITS) - 1), F.lit(0)).cast(
            "bigint"
        )
        return F.shiftleft(coordinate, _GROUP_BITS + _MEMBER_BITS) + tie_breaker

    point = F.array(
        *(
            encode_position(axis, *axis_bounds)
            for axis, axis_bounds in enumerate(bounds)
        )
    )
    return grouped_df.select(
        "key", "size", "text_crc32", salt.alias("member"), point.alias("point")
    )


def _build_node_table(spark: SparkSession, nodes: pa.Table) -> DataFrame:
    """Build a broadcast DataFrame with at most one row per shard.

    Chunks are combined first because Spark would stop reading at consecutive empty Arrow chunks.
    """
    return F.broadcast(spark.createDataFrame(nodes.combine_chunks()))


def _split_level(points: DataFrame, dimensions: int) -> DataFrame:
    splits_df = _build_node_table(
        points.sparkSession,
        _weighted_medians(points, _find_widest_axes(points, dimensions)),
    )
    left_span = F.shiftright("span", 1)
    is_right = F.col("point")[F.col("axis")] >= F.col("cut")
    child_columns = {
        "shard": F.when(is_right, F.col("shard") + left_span).otherwise(F.col("shard")),
        "span": F.when(is_right, F.col("span") - left_span)
        .when(~is_right, left_span)
        .otherwise(F.col("span")),
    }
    return (
        points.join(splits_df, "shard", "left")
        .withColumns(child_columns)
        .select(points.columns)
    )


def _find_widest_axes(points: DataFrame, dimensions: int) -> pa.Table:
    """Return the highest-variance ``axis`` and its bounds for each node that spans multiple shards.

    The ``wanted`` column is the target size of the left child, in bytes.
    """

    def compute_axis_stats(axis: int) -> Column:
        position = F.col("point")[axis]
        mean, mean_square = (
            F.sum(F.pow(position, power) * F.col("size")) / F.sum("size")
            for power in (1, 2)
        )
        bounds = F.min(position).alias("low"), F.max(position).alias("high")
        return F.struct(
            (mean_square - mean * mean).alias("variance"),
            F.lit(axis).alias("axis"),
            *bounds,
        )

    left_bytes = F.sum("size") / F.col("span") * F.shiftright("span", 1)
    widest = F.array_max(F.array(*map(compute_axis_stats, range(dimensions))))
    nodes_df = (
        points.where("span > 1")
        .groupBy("shard", "span")
        .agg(widest.alias("widest"), left_bytes.alias("wanted"))
    )
    return nodes_df.select(
        "shard", "widest.axis", "widest.low", "widest.high", "wanted"
    ).toArrow()


def _weighted_medians(points: DataFrame, search_ranges: pa.Table) -> pa.Table:
    """Find each node's ``cut``, the lowest position in its right child. Each pass divides the range by ``_BUCKETS``."""
    splits = [
        pa.schema(
            {"shard": pa.int32(), "axis": pa.int32(), "cut": pa.int64()}
        ).empty_table()
    ]
    position = F.col("point")[F.col("axis")]
    bytes_before = F.col("before")
    while search_ranges.num_rows:
        pending_df = _build_node_table(points.sparkSession, search_ranges)
        in_range_df = (
            points.join(pending_df, "shard")
            .withColumn("at", position)
            .where("at BETWEEN low AND high")
        )
        bucket = F.expr(f"(at - low) div ((high - low) div {_BUCKETS} + 1)").alias(
            "bucket"
        )
        histogram = in_range_df.groupBy("shard", "axis", "wanted", bucket).agg(
            F.sum("size").alias("size"),
            F.min("at").alias("low"),
            F.max("at").alias("high"),
        )
        prefix_sum = F.sum("size").over(
            Window.partitionBy("shard").orderBy("bucket")
        ) - F.col("size")
        remaining = F.col("wanted") - bytes_before
        medians = histogram.withColumn("before", prefix_sum).where(
            (remaining >= 0) & (remaining < F.col("size"))
        )
        cut = F.col("low") + (2 * remaining >= F.col("size")).cast("int")
        refined = medians.select(
            "shard", "axis", "low", "high", remaining.alias("wanted"), cut.alias("cut")
        ).toArrow()
        converged = pc.field("low") == pc.field("high")
        splits.append(
            refined.filter(converged)
            .select(splits[0].column_names)
            .cast(splits[0].schema)
        )
        search_ranges = refined.filter(~converged).drop_columns("cut")
    return pa.concat_tables(splits)


def _assign_slots(points: DataFrame) -> DataFrame:
    """Assign slots by numbering rows within each shard's hash buckets and adding the bucket's starting offset."""
    sort_key = F.xxhash64("key", "member")
    bucketed_df = points.withColumn("bucket", F.pmod(sort_key, F.lit(_SLOT_BUCKETS)))
    prefix_sum = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", prefix_sum.alias("start"))
    )
    slot = (
        F.col("start")
        + F.row_number().over(
            Window.partitionBy("shard", "bucket").orderBy(sort_key, "key")
        )
        - 1
    )
    joined_df = bucketed_df.join(offsets_df, ["shard", "bucket"])
    return joined_df.select(
        "key.doc_id", "key", "size", "text_crc32", "shard", slot.alias("slot")
    )
