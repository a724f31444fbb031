"""Streaming jobs that monitor endpoint health, error alarms and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.times import day_column
from hearthrisk.operators.drift import compute_mean_drift
from hearthrisk.operators.endpoint_calls import is_error, latency
from hearthrisk.operators.scoring import with_features
from hearthrisk.plans.monitoring import compute_baseline_means
from hearthrisk.policy import MAX_HOURLY_ERROR_RATE
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.schemas import BIGINT, DOUBLE, INT, TIMESTAMP, struct_of
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import APPLICATIONS, INVOCATIONS, LOANS
from hearthrisk.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate,
    for_each_micro_batch,
    upsert_stream,
    with_window_start,
)

LATE_ARRIVAL_THRESHOLD = "10 minutes"

_EPISODE_SCHEMA = struct_of(
    alarm_start=TIMESTAMP,
    alarm_end=TIMESTAMP,
    n_hours=INT,
    calls=BIGINT,
    errors=BIGINT,
    peak_error_rate=DOUBLE,
)


def run_endpoint_health(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert call counts, error counts and latency per variant and five-minute window."""
    invocations = INVOCATIONS.stream(spark, input_path, options.files_per_batch).drop(
        "record_count"
    )
    unique_calls = deduplicate(invocations, "invocation_id", options)
    window_metrics = (
        with_window_start(unique_calls.fillna({"variant": "unknown"}), "invoked_ts")
        .groupBy("window_start", "variant")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_error()).alias("errors"),
            F.avg(latency()).alias("avg_latency_ms"),
            F.max(latency()).alias("max_latency_ms"),
            F.count_if(
                F.expr(f"logged_ts > invoked_ts + interval {LATE_ARRIVAL_THRESHOLD}")
            ).alias("n_late"),
        )
    )
    return upsert_stream(
        window_metrics, ["window_start", "variant"], output_path, options
    )


def alarm_episodes(
    hourly_counts: DataFrame, max_error_rate: float = MAX_HOURLY_ERROR_RATE
) -> DataFrame:
    """Group consecutive hours above ``max_error_rate`` into alarm episodes, given one row per clock hour."""
    error_rate = F.col("errors") / F.col("calls")
    return (
        hourly_counts.filter(error_rate > max_error_rate)
        # A session gap between one and two hours merges only consecutive hours.
        .groupBy(F.session_window("window_start", "90 minutes"))
        .agg(
            F.min("window_start").alias("alarm_start"),
            F.expr("max(window_start) + interval 1 hour").alias("alarm_end"),
            F.count("*").cast("int").alias("n_hours"),
            F.sum("calls").alias("calls"),
            F.sum("errors").alias("errors"),
            F.max(error_rate).alias("peak_error_rate"),
        )
        .drop("session_window")
    )


def run_error_alarms(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    max_error_rate: float = MAX_HOURLY_ERROR_RATE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a table of alarm episodes.

    Late-arriving calls can merge, split or clear episodes, so each micro-batch recomputes them from
    the hourly counts. This is cheap, as there are fewer than 9,000 rows per year.
    """
    invocations = INVOCATIONS.stream(spark, input_path, options.files_per_batch)
    responses = invocations.filter(F.isnotnull("status_code")).select(
        "invocation_id", "invoked_ts", "status_code"
    )
    hourly_counts = (
        with_window_start(
            deduplicate(responses, "invocation_id", options), "invoked_ts", "1 hour"
        )
        .groupBy("window_start")
        .agg(F.count("*").alias("calls"), F.count_if(is_error()).alias("errors"))
    )
    episodes_table = KeyedTable(spark, output_path, ["alarm_start"], _EPISODE_SCHEMA)

    def refresh_episodes(batch_df: DataFrame, batch_id: int) -> None:
        episodes_table.replace(alarm_episodes(batch_df, max_error_rate), batch_id)

    for_each_micro_batch(
        hourly_counts, "complete", refresh_episodes, output_path, options
    )
    return episodes_table.read()


def run_drift_monitoring(
    spark: SparkSession,
    input_path: str,
    loans_path: str,
    output_path: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each numeric feature's daily drift from the loan book baseline."""
    applications = with_features(
        APPLICATIONS.stream(spark, input_path, options.files_per_batch)
    )
    applications_with_day = applications.withColumn("day", day_column("received_ts"))
    daily_drift = compute_mean_drift(
        applications_with_day, compute_baseline_means(spark, loans_path), ["day"]
    )
    return upsert_stream(daily_drift, ["day", "feature"], output_path, options)


def endpoint_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency and the call, error and late-arrival counts per variant and five-minute window."""
    return run_endpoint_health(
        spark, INVOCATIONS.path(data_dir), new_scratch_path(spark, "endpoint-health")
    )


def error_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode of consecutive hours with an error rate above 5%."""
    return run_error_alarms(
        spark, INVOCATIONS.path(data_dir), new_scratch_path(spark, "alarms")
    )


def drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily drift of each numeric application feature from the loan book baseline."""
    return run_drift_monitoring(
        spark,
        APPLICATIONS.path(data_dir),
        LOANS.path(data_dir),
        new_scratch_path(spark, "drift"),
    )
