"""End-to-end pipeline that generates predictions, validates and reports on them, and evaluates them against outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.risk import SCORE
from hearthrisk.functions.times import day_column
from hearthrisk.operators.live_scores import compute_daily_performance
from hearthrisk.operators.run_results import CheckThresholds
from hearthrisk.plans import run_reports, scoring
from hearthrisk.plans.stages import StageLog
from hearthrisk.policy import HIGH_RISK_THRESHOLD
from hearthrisk.sources import sinks
from hearthrisk.sources.bundles import GRADIENT_BOOSTING
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import (
    APPLICATIONS,
    MODEL_BUNDLES,
    OUTCOMES,
    PREDICTIONS,
    REQUESTS,
)
from hearthrisk.streaming import request_scoring


def run_scoring_and_monitoring(
    spark: SparkSession,
    applications_path: str,
    requests_path: str,
    outcomes_path: str,
    model_path: str,
    output_path: str,
    model_name: str = GRADIENT_BOOSTING,
    limits: CheckThresholds = CheckThresholds(),
) -> DataFrame:
    """Score batches and requests into a shared prediction log, then run checks, reports and monitoring on it.

    The log is written to ``predictions.parquet`` under ``output_path``; reruns append only new rows. Returns
    one row per day in the log with prediction volume, run counts by check status, and performance metrics.
    """
    log_path = PREDICTIONS.path(output_path)
    stage_log = StageLog(spark, output_path)
    scoring_kwargs = {
        "model_path": model_path,
        "model_name": model_name,
        "log_path": log_path,
    }
    with stage_log.stage("score_batches"):
        scoring.run_batch_scoring(
            spark, applications_path, f"{output_path}/batches", **scoring_kwargs
        )
    with stage_log.stage("score_requests"):
        request_scoring.run_request_scoring(
            spark, requests_path, f"{output_path}/endpoint", **scoring_kwargs
        )
    with stage_log.stage("check"):
        checks = run_reports.run_checks(spark, log_path, output_path, limits)
    with stage_log.stage("report"):
        run_reports.run_report(spark, log_path, output_path)
    with stage_log.stage("monitor"):
        predictions = PREDICTIONS.read(spark, log_path)
        performance = compute_daily_performance(
            predictions, OUTCOMES.read(spark, outcomes_path)
        )
        performance = sinks.write_table(
            performance, output_path, "daily_performance"
        ).withColumnRenamed("n", "n_labelled")
        overview = (
            _summarize_daily_activity(predictions, checks)
            .join(performance, "day", "left")
            .fillna({"n_labelled": 0})
        )
        return sinks.write_table(overview, output_path, "daily_overview")


def score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score applications and requests with the saved boosted model; return daily volume, run statuses and performance."""
    paths = (
        table.path(data_dir)
        for table in (APPLICATIONS, REQUESTS, OUTCOMES, MODEL_BUNDLES)
    )
    return run_scoring_and_monitoring(
        spark, *paths, new_scratch_path(spark, "own-scores")
    )


def _summarize_daily_activity(predictions: DataFrame, checks: DataFrame) -> DataFrame:
    """Aggregate predictions by day. A run is counted on each day it has rows, using its run-level check statuses."""
    daily_run_stats = predictions.groupBy(
        day_column("prediction_timestamp"), "run_id"
    ).agg(
        F.count(SCORE).alias("n"),
        F.sum(SCORE).alias("total"),
        F.count_if(F.col(SCORE) >= HIGH_RISK_THRESHOLD).alias("high"),
    )
    run_statuses = checks.groupBy("run_id").agg(
        F.collect_set("status").alias("statuses")
    )
    return (
        daily_run_stats.join(run_statuses, "run_id")
        .groupBy("day")
        .agg(
            F.sum("n").alias("n_predictions"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_probability"),
            F.sum("high").alias("high_risk_loans"),
            F.count("*").alias("n_runs"),
            F.count_if(F.array_contains("statuses", "WARNING")).alias("n_runs_warned"),
            F.count_if(F.array_contains("statuses", "FAILED")).alias("n_runs_failed"),
        )
    )
