"""Streaming jobs that process events and metrics from model release workflows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.json_text import parse_json
from hearthrisk.functions.numbers import finite_or_null
from hearthrisk.functions.times import to_iso_string
from hearthrisk.policy import RELEASE_WORKFLOW
from hearthrisk.sources.schemas import TEXT, struct_of
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import RELEASE_EVENTS, RELEASE_METRICS
from hearthrisk.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate,
    upsert_stream,
    run_writer,
    with_window_start,
)

# Identifiers used in the workflow service's events and metrics.
EVENT_SOURCE = "ci.workflow"
EXECUTION_EVENT = "Execution State Change"
STAGE_EVENT = "Stage State Change"
FINISHED_STATES = ("FAILED", "SUCCEEDED", "CANCELED")
OUTCOME_METRICS = ("ExecutionSuccess", "ExecutionFailure")
DURATION_METRIC = "Duration"
TIMED_BUILDS = ("training", "testing", "data-validation")

_DETAIL = struct_of(
    **dict.fromkeys(("workflow", "execution-id", "stage", "state"), TEXT)
)
_PAYLOAD = struct_of(source=TEXT, detail=_DETAIL, **{"detail-type": TEXT})


def state_changes(events: DataFrame, event_type: str) -> DataFrame:
    """Parse and flatten workflow service events of the given type, dropping malformed payloads."""
    # Wrapping the payload in explode makes Spark parse it once rather than once per filter.
    parsed = events.withColumn(
        "event", F.explode(F.array(parse_json(F.col("payload"), _PAYLOAD)))
    )
    return parsed.filter(
        (F.col("event.source") == EVENT_SOURCE)
        & (F.col("event.`detail-type`") == event_type)
    ).select(
        "event_id",
        "event_ts",
        "event.detail.workflow",
        "event.detail.state",
        F.col("event.detail.`execution-id`").alias("execution_id"),
        "event.detail.stage",
    )


def run_notifications(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    workflow: str = RELEASE_WORKFLOW,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Write one JSON message to ``notifications`` for each terminal execution event of the workflow."""
    changes = state_changes(
        RELEASE_EVENTS.stream(spark, input_path, options.files_per_batch),
        EXECUTION_EVENT,
    )
    terminal_events = changes.filter(
        (F.col("workflow") == workflow) & F.col("state").isin(*FINISHED_STATES)
    ).drop("stage")
    execution_id = F.col("execution_id").alias("execution-id")
    timestamp = to_iso_string("event_ts").alias("timestamp")
    message = F.to_json(
        F.struct("workflow", "state", execution_id, timestamp),
        {"ignoreNullFields": "false"},
    )
    messages = deduplicate(terminal_events, "event_id", options).withColumn(
        "message", message
    )
    path = f"{output_path}/notifications"
    run_writer(
        spark,
        messages.writeStream.format("parquet").option("path", path),
        output_path,
        options,
    )
    return spark.read.schema(messages.schema).parquet(path)


def run_execution_tracking(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each execution's current state. The latest execution per workflow is flagged at read time."""
    keys = ["workflow", "execution_id"]
    executions = _track_states(
        spark, input_path, output_path, EXECUTION_EVENT, keys, options
    )
    latest_id = F.max(F.struct("started_ts", "execution_id"))["execution_id"]
    latest_executions = executions.groupBy("workflow").agg(
        latest_id.alias("execution_id"), F.lit(True).alias("is_latest")
    )
    return executions.join(latest_executions, keys, "left").fillna({"is_latest": False})


def run_stage_tracking(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the current state of each stage of every execution."""
    return _track_states(
        spark,
        input_path,
        output_path,
        STAGE_EVENT,
        ["workflow", "execution_id", "stage"],
        options,
    )


def run_outcome_windows(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    workflow: str = RELEASE_WORKFLOW,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the workflow's successful and failed execution counts per five-minute window."""
    metric_filter = (F.col("resource") == workflow) & F.col("metric_name").isin(
        *OUTCOME_METRICS
    )
    metrics = RELEASE_METRICS.stream(spark, input_path, options.files_per_batch).filter(
        metric_filter
    )
    return _track_windows(
        metrics,
        "metric_name",
        F.sum("metric_value").alias("total"),
        output_path,
        options,
    )


def run_duration_windows(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    workflow: str = RELEASE_WORKFLOW,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the mean duration of each of the workflow's builds per five-minute window."""
    builds = [f"{workflow}-{build}" for build in TIMED_BUILDS]
    metric_filter = F.col("resource").isin(builds) & (
        F.col("metric_name") == DURATION_METRIC
    )
    metrics = RELEASE_METRICS.stream(spark, input_path, options.files_per_batch).filter(
        metric_filter
    )
    return _track_windows(
        metrics,
        "resource",
        F.avg("metric_value").alias("avg_seconds"),
        output_path,
        options,
    )


def filter_finished_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notification for each finished execution of the release workflow."""
    return run_notifications(
        spark, RELEASE_EVENTS.path(data_dir), new_scratch_path(spark, "notifications")
    )


def execution_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every execution, flagging the latest per workflow."""
    return run_execution_tracking(
        spark, RELEASE_EVENTS.path(data_dir), new_scratch_path(spark, "executions")
    )


def stage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each stage of every execution, showing where a release is stuck or has failed."""
    return run_stage_tracking(
        spark, RELEASE_EVENTS.path(data_dir), new_scratch_path(spark, "stages")
    )


def metric_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release workflow's successful and failed execution counts per five-minute window."""
    return run_outcome_windows(
        spark,
        RELEASE_METRICS.path(data_dir),
        new_scratch_path(spark, "outcome-windows"),
    )


def metric_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration of the training, testing and data validation builds per five-minute window."""
    return run_duration_windows(
        spark,
        RELEASE_METRICS.path(data_dir),
        new_scratch_path(spark, "duration-windows"),
    )


def _track_states(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    event_type: str,
    keys: Sequence[str],
    options: StreamOptions,
) -> DataFrame:
    changes = state_changes(
        RELEASE_EVENTS.stream(spark, input_path, options.files_per_batch), event_type
    )
    current_states = (
        deduplicate(changes.dropna(subset=[*keys, "state"]), "event_id", options)
        .groupBy(*keys)
        .agg(
            F.max(F.struct("event_ts", "event_id", "state"))["state"].alias("state"),
            F.min("event_ts").alias("started_ts"),
            F.max("event_ts").alias("updated_ts"),
            F.count("*").alias("n_events"),
        )
    )
    return upsert_stream(current_states, keys, output_path, options)


def _track_windows(
    metrics: DataFrame,
    key: str,
    agg_expr: Column,
    output_path: str,
    options: StreamOptions,
) -> DataFrame:
    valid_metrics = deduplicate(
        metrics.filter(finite_or_null("metric_value").isNotNull()), "point_id", options
    )
    keys = ["window_start", key]
    window_metrics = (
        with_window_start(valid_metrics, "metric_ts")
        .groupBy(*keys)
        .agg(F.count("*").alias("n_points"), agg_expr)
    )
    return upsert_stream(window_metrics, keys, output_path, options)
