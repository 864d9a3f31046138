"""Audits of the broker's records: missing, duplicate and late messages, and partition skew."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    micros_between,
)
from rosterflow.operators.messages import validate_messages, payload_bytes
from rosterflow.operators.ordered import lag, running_max, scan_slices, slice_by_offset
from rosterflow.schema import MESSAGE_DEDUP_KEY
from rosterflow.sources.recorded import read_table

_PARTITION = ("topic", "msg_partition")
# Inclusive upper bound of each lateness band, in seconds. Anything later is "longer".
LATENESS_BANDS = {
    "in_order": 0,
    "second": 1,
    "minute": 60,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
}


def find_offset_anomalies(messages_df: DataFrame) -> DataFrame:
    """Find missing (``gap``) and duplicate (``repeat``) offsets per partition, with the number of records affected."""
    offset = F.col("msg_offset")
    prev_offset = F.col("before")
    record_count = F.col("count")

    def build_finding(kind: str, start: Column, end: Column, records: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("finding"),
            start.alias("from_offset"),
            end.alias("to_offset"),
            records.alias("records"),
        )

    gap = build_finding("gap", prev_offset + 1, offset - 1, offset - prev_offset - 1)
    duplicate = build_finding("repeat", offset, offset, record_count - 1)
    offsets_df = slice_by_offset(messages_df.groupBy(*_PARTITION, offset).count())
    return (
        scan_slices(offsets_df, _PARTITION, before=lag(offset))
        .select(*_PARTITION, F.inline(F.array(gap, duplicate)))
        .where(F.col("records") > 0)
    )


def count_by_lateness_band(messages_df: DataFrame) -> DataFrame:
    """Count messages by partition and lateness band, relative to the partition's running maximum timestamp."""
    deduplicated_df = slice_by_offset(
        messages_df.select(*_PARTITION, "msg_offset", "msg_timestamp").distinct()
    )
    lateness = micros_between(F.col("msg_timestamp"), F.col("newest"))
    band_cases = (
        F.when(lateness <= seconds * MICROS_PER_SECOND, band)
        for band, seconds in LATENESS_BANDS.items()
    )
    return (
        scan_slices(
            deduplicated_df, _PARTITION, newest=running_max(F.col("msg_timestamp"))
        )
        .groupBy(*_PARTITION, F.coalesce(*band_cases, F.lit("longer")).alias("band"))
        .agg(F.count("*").alias("messages"), F.max(lateness).alias("max_lateness_us"))
    )


def compute_partition_loads(messages_df: DataFrame) -> DataFrame:
    """Compute each partition's message count, ``load`` relative to the topic mean, user count and most active user.

    ``scattered_users`` counts users whose messages span several partitions of the topic and so have no ordering
    guarantee. Both windows process one row per topic partition.
    """
    user_id = F.when(F.isnull("reason"), F.col("id")).alias("id")
    message_count = F.col("messages")
    top_user = F.min(
        F.when(F.isnotnull("id"), F.struct(-message_count, "id", "messages"))
    )
    return (
        validate_messages(messages_df, fields=())
        .select(*MESSAGE_DEDUP_KEY, user_id, payload_bytes().alias("size"))
        .distinct()
        .groupBy("id", *_PARTITION)
        .agg(F.count("*").alias("messages"), F.sum("size").alias("size"))
        .withColumn("partitions", F.count("id").over(Window.partitionBy("id", "topic")))
        .groupBy(*_PARTITION)
        .agg(
            F.sum(message_count).alias("messages"),
            F.sum("size").alias("payload_bytes"),
            F.count("id").alias("users"),
            F.count_if(F.col("partitions") > 1).alias("scattered_users"),
            top_user["id"].alias("busiest_id"),
            top_user["messages"].alias("busiest_messages"),
        )
        .withColumn(
            "load",
            message_count / F.avg(message_count).over(Window.partitionBy("topic")),
        )
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing records and duplicate deliveries from the offsets of each topic partition."""
    return find_offset_anomalies(read_table(spark, data_dir, "topic_messages"))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages to help choose watermark delays for streaming jobs."""
    return count_by_lateness_band(read_table(spark, data_dir, "topic_messages"))


def partition_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew and the number of users whose messages span multiple partitions."""
    return compute_partition_loads(read_table(spark, data_dir, "topic_messages"))


PARTITION_LOADS_SQL = f"""
WITH sent AS (
    SELECT *, decode(msg_value, 'replace') AS payload, if({sql.is_json_object("payload")}, payload, NULL) ->> 'id' AS raw_id,
        if(regexp_full_match(raw_id, {sql.UUID_PATTERN_SQL}), lower(raw_id), NULL) AS id
    FROM (SELECT DISTINCT * FROM topic_messages)),
counted AS (
    SELECT *, nullif(count(id) OVER (PARTITION BY topic, msg_partition, id), 0) AS own,
        count(DISTINCT msg_partition) OVER (PARTITION BY topic, id) > 1 AS scattered
    FROM sent)
SELECT topic, msg_partition, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT id) AS users, count(DISTINCT id) FILTER (scattered) AS scattered_users,
    first(id ORDER BY own DESC, id) AS busiest_id, max(own) AS busiest_messages,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS "load"
FROM counted GROUP BY topic, msg_partition
"""

OFFSET_ANOMALIES_SQL = """
WITH offsets AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS copies,
        lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS earlier
    FROM topic_messages GROUP BY 1, 2, 3)
SELECT topic, msg_partition, 'gap' AS finding, earlier + 1 AS from_offset, msg_offset - 1 AS to_offset,
    msg_offset - earlier - 1 AS records
FROM offsets WHERE msg_offset > earlier + 1
UNION ALL
SELECT topic, msg_partition, 'repeat', msg_offset, msg_offset, copies - 1 FROM offsets WHERE copies > 1
"""

LATENESS_BANDS_SQL = """
WITH timed AS (
    SELECT topic, msg_partition,
        max(epoch_us(msg_timestamp)) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
            - epoch_us(msg_timestamp) AS micros
    FROM (SELECT DISTINCT * FROM topic_messages))
SELECT topic, msg_partition,
    CASE WHEN micros = 0 THEN 'in_order' WHEN micros <= 1e6 THEN 'second' WHEN micros <= 60e6 THEN 'minute'
         WHEN micros <= 3600e6 THEN 'hour' WHEN micros <= 86400e6 THEN 'day' ELSE 'longer' END AS band,
    count(*) AS messages, max(micros) AS max_lateness_us
FROM timed GROUP BY ALL
"""
