"""Jobs that compute approximate topic-wide statistics from sketches, within stated error bounds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import utc_date
from rosterflow.operators.bloom import BloomTable
from rosterflow.operators.messages import deduplicate_messages, get_valid_messages
from rosterflow.schema import POSITION_KEY, USER_FIELDS
from rosterflow.sources.recorded import read_table, open_user_topic
from rosterflow.workspace import Workspace

# 2 ** 14 registers: at most 16 KB per day, with a standard error of 0.8%.
_HLL_PRECISION = 14
_MERGE_GROUPS = 256


def build_daily_id_sketches(messages_df: DataFrame) -> DataFrame:
    """Return the exact count of valid messages and a HyperLogLog ``sketch`` of their ids for each UTC day."""
    msg_date = utc_date(F.col("msg_timestamp")).alias("msg_date")
    valid_df = get_valid_messages(messages_df, fields=()).select(
        *POSITION_KEY, "id", msg_date
    )
    sketch = F.hll_sketch_agg("id", _HLL_PRECISION)
    return (
        valid_df.distinct()
        .groupBy("msg_date")
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
    )


def estimate_active_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ids per day, per trailing week and to date. The windows process only one small row per day."""
    date_window = Window.orderBy(F.unix_date("msg_date"))
    windows = {
        "users_week": date_window.rangeBetween(-6, 0),
        "users_to_date": date_window,
    }
    return sketches_df.select(
        "msg_date",
        "messages",
        F.hll_sketch_estimate("sketch").alias("users_day"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(spec)).alias(name)
            for name, spec in windows.items()
        ),
    )


def estimate_users_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of distinct ``users`` in an inclusive date range."""
    in_range_df = sketches_df.where(F.col("msg_date").between(start_date, end_date))
    return in_range_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.003, error: float = 0.001
) -> DataFrame:
    """Find values with a frequency of about ``support`` or more in each string column, in one pass and bounded memory.

    The count error is less than ``error`` times the row count, so the result includes every value with a frequency
    above ``support + error`` and none below ``support - error``.
    """
    # A frequent-items sketch that tracks n items has an error of at most 3.5 / n times the row count.
    max_items_tracked = round(3.5 / error)
    top_k = round(1 / (support - error)) + 1
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("field_value"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .unpivot("merge_group", list(columns), "field_name", "field_value")
        # Merge in two stages so that no single task receives a sketch from every other task.
        .groupBy("field_name", "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("field_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select("field_name", "total_rows", F.inline(top_items))
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= support * F.col("total_rows"))
        )
        .select(
            "field_name",
            F.col("item").alias("field_value"),
            F.col("count").alias("estimated_count"),
            "total_rows",
        )
    )


def approx_distinct_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save a sketch of each day's active ids, and estimate distinct users per day, per week and to date."""
    sketches_df = build_daily_id_sketches(open_user_topic(spark, data_dir).read())
    return estimate_active_users(
        Workspace(spark, "approx_distinct_users", work_dir).save(
            sketches_df, "daily_sketches"
        )
    )


def approx_hot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent ids and field values in the topic to detect hot keys and placeholder values."""
    users_df = get_valid_messages(open_user_topic(spark, data_dir).read()).select(
        *POSITION_KEY, *USER_FIELDS
    )
    frequent_df = find_frequent_values(deduplicate_messages(users_df), USER_FIELDS)
    return frequent_df.withColumnRenamed("total_rows", "total_messages")


def approx_known_id_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored ids, and flag each id in the topic as definitely new or possibly stored."""
    location = Workspace(spark, "approx_known_id_filter", work_dir).path("stored_ids")
    bloom_filter = BloomTable.build(
        read_table(spark, data_dir, "stored_users"), "id", location
    )
    valid_df = (
        get_valid_messages(open_user_topic(spark, data_dir).read(), fields=())
        .select(*POSITION_KEY, "id")
        .distinct()
    )
    return bloom_filter.probe(
        valid_df.groupBy("id").agg(F.count("*").alias("messages")), "id", "maybe_stored"
    )
