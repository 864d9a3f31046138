"""Detect anomalous hours on the user topic by scoring hourly metrics against a seasonal baseline.

Each metric has a baseline per hour of day, so the daily producer burst is normal at its usual time and its absence is
anomalous. Baselines are medians, which are robust to incidents in the training data. Deviations are scaled by both the
day-to-day spread and the sampling noise for the hour's message count, so low-volume hours do not cause false positives.

Every hour from the first message to the last is scored. The baseline weights each day by its number of active hours,
so neither a long outage nor the empty years added by one bad timestamp can make zero traffic look normal.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import SECONDS_PER_HOUR, period_index
from rosterflow.operators.messages import validate_messages, payload_bytes
from rosterflow.schema import DATA_FIELDS, POSITION_KEY
from rosterflow.sources.recorded import open_user_topic
from rosterflow.storage import materialize
from rosterflow.workspace import Workspace

ALARM_THRESHOLD = 4.0
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def hourly_totals(messages_df: DataFrame) -> DataFrame:
    """Aggregate counts and sizes for every hour from the first message to the last, with a ``day_weight`` per UTC day."""
    is_valid = F.isnull("reason")
    null_flags = {f"null_{field}": is_valid & F.isnull(field) for field in DATA_FIELDS}
    message_stats_df = validate_messages(messages_df).select(
        *POSITION_KEY,
        period_index(F.col("msg_timestamp"), SECONDS_PER_HOUR).alias("hour"),
        payload_bytes().alias("size"),
        (~is_valid).alias("rejected"),
        *(is_null.alias(name) for name, is_null in null_flags.items()),
    )
    count_aggs = {"messages": F.count("*")} | {
        name: F.count_if(name) for name in ("rejected", *null_flags)
    }
    size_aggs = {"mean_size": F.avg("size"), "size_deviation": F.stddev_pop("size")}
    active_hours_df = (
        message_stats_df.distinct()
        .groupBy("hour")
        .agg(*(expr.alias(name) for name, expr in (count_aggs | size_aggs).items()))
    )
    active_hours_df = materialize(active_hours_df, "hourly-totals")
    start_hour, end_hour, size_stddev = active_hours_df.agg(
        F.min("hour"), F.max("hour") + 1, _pooled_stddev()
    ).first()
    all_hours_df = messages_df.sparkSession.range(start_hour or 0, end_hour or 0).toDF(
        "hour"
    )
    totals_df = all_hours_df.join(active_hours_df, "hour", "left").fillna(
        0, list(count_aggs)
    )
    day_weight = F.count_if(F.col("messages") > 0).over(
        Window.partitionBy(F.floor(F.col("hour") / 24))
    )
    return totals_df.withColumns(
        {
            "usual_size_deviation": F.lit(size_stddev).cast("double"),
            "day_weight": day_weight,
        }
    )


def _pooled_stddev() -> Column:
    weight = F.col("messages")
    mean = F.col("mean_size")
    mean_square = F.sum(weight * (F.col("size_deviation") ** 2 + mean**2)) / F.sum(
        weight
    )
    return F.sqrt(
        F.greatest(
            mean_square - (F.sum(weight * mean) / F.sum(weight)) ** 2, F.lit(1.0)
        )
    )


def compute_hourly_metrics(totals_df: DataFrame) -> DataFrame:
    """Return one row per hour and metric: ``observed`` value, transformed ``level`` and standard error (``noise``)."""

    def build_metric(
        name: str, observed: Column, level: Column, noise: Column
    ) -> Column:
        fields = {
            "metric": F.lit(name),
            "observed": observed.cast("double"),
            "level": level,
            "noise": noise,
        }
        return F.struct(
            *(expr.alias(field_name) for field_name, expr in fields.items())
        )

    # Anscombe transforms stabilize the variance of counts and proportions, making it independent of their mean.
    def build_rate_metric(name: str, count: Column, total: Column) -> Column:
        level = F.asin(F.sqrt((count + 3 / 8) / (total + 3 / 4)))
        return build_metric(
            name, F.try_divide(count, total), level, 1 / F.sqrt(4 * total + 2)
        )

    message_count = F.col("messages")
    rejected_count = F.col("rejected")
    mean_size = F.col("mean_size")
    metrics = F.array(
        build_metric(
            "messages", message_count, F.sqrt(message_count + 3 / 8), F.lit(0.5)
        ),
        build_metric(
            "mean_payload_bytes",
            mean_size,
            mean_size,
            F.try_divide("usual_size_deviation", F.sqrt(message_count)),
        ),
        build_rate_metric("reject_share", rejected_count, message_count),
        *(
            build_rate_metric(
                f"null_share.{field}",
                F.col(f"null_{field}"),
                message_count - rejected_count,
            )
            for field in DATA_FIELDS
        ),
    )
    hour_start = F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    hour_of_day = F.pmod("hour", F.lit(24)).alias("hour_of_day")
    return totals_df.select(
        hour_start, hour_of_day, "day_weight", F.inline(metrics)
    ).where(F.isnotnull("observed"))


def fit_baseline(metrics_df: DataFrame) -> DataFrame:
    """Compute the ``expected`` value, median level and day-to-day spread for each metric and hour of day."""

    def weighted_median(value: Column | str) -> Column:
        return F.percentile(value, 0.5, F.col("day_weight"))

    group_keys = ("metric", "hour_of_day")
    abs_deviation = F.abs(F.col("level") - F.col("usual_level"))
    return (
        metrics_df.where(F.col("day_weight") > 0)
        .withColumn(
            "usual_level",
            weighted_median("level").over(Window.partitionBy(*group_keys)),
        )
        .groupBy(*group_keys, "usual_level")
        .agg(
            weighted_median("observed").alias("expected"),
            (weighted_median(abs_deviation) * _MAD_TO_SIGMA).alias("spread"),
        )
    )


def score_metrics(metrics_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return each measurement with its ``score``, a signed z-score relative to the baseline."""
    z_score = (F.col("level") - F.col("usual_level")) / F.hypot("spread", "noise")
    joined_df = metrics_df.join(baseline_df, ["metric", "hour_of_day"], "left")
    return joined_df.select(
        "hour_start", "metric", "observed", "expected", z_score.alias("score")
    )


def flag_anomalous_hours(
    scored_df: DataFrame, alarm_score: float = ALARM_THRESHOLD
) -> DataFrame:
    """Return one row per hour with its key metrics, maximum absolute z-score and any metrics flagged as anomalous."""

    def max_for_metric(column: str, metric_prefix: str) -> Column:
        return F.max(F.when(F.col("metric").startswith(metric_prefix), F.col(column)))

    is_anomalous = F.abs("score") >= alarm_score
    return scored_df.groupBy("hour_start").agg(
        max_for_metric("observed", "messages").cast("bigint").alias("messages"),
        max_for_metric("expected", "messages").alias("expected_messages"),
        max_for_metric("observed", "mean_payload_bytes").alias("mean_payload_bytes"),
        max_for_metric("observed", "reject_share").alias("reject_share"),
        max_for_metric("observed", "null_share").alias("greatest_null_share"),
        F.max(F.abs("score")).alias("score"),
        (F.count_if(is_anomalous) > 0).alias("anomalous"),
        F.array_join(
            F.sort_array(F.collect_list(F.when(is_anomalous, F.col("metric")))), ","
        ).alias("unusual_metrics"),
    )


def learn_ingest_anomalies(
    spark: SparkSession,
    data_dir: str,
    alarm_score: float = ALARM_THRESHOLD,
    work_dir: str | None = None,
) -> DataFrame:
    """Fit and save baselines for topic volume, payload size, reject rate and null rates, and flag anomalous hours."""
    metrics_df = compute_hourly_metrics(
        hourly_totals(open_user_topic(spark, data_dir).read())
    )
    baseline_df = Workspace(spark, "learn_ingest_anomalies", work_dir).save(
        fit_baseline(metrics_df), "baseline"
    )
    return flag_anomalous_hours(score_metrics(metrics_df, baseline_df), alarm_score)
