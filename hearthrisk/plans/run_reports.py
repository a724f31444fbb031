"""Quality checks and reports for each run of logged predictions. Duplicate rows are included in the counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.risk import (
    SCORE,
    is_probability,
    review_actions,
    risk_category,
)
from hearthrisk.operators import run_results
from hearthrisk.operators.run_results import CheckThresholds
from hearthrisk.policy import HIGH_RISK_THRESHOLD
from hearthrisk.sources import sinks
from hearthrisk.sources.storage import checkpoint, new_scratch_path
from hearthrisk.sources.tables import PREDICTIONS


def run_checks(
    spark: SparkSession,
    predictions_path: str,
    output_path: str,
    limits: CheckThresholds = CheckThresholds(),
    run_id: str | None = None,
) -> DataFrame:
    """Run the five quality checks on one or all runs, and write each run's passed checks, failures and warnings."""
    check_results = checkpoint(
        run_results.check(_read_runs(spark, predictions_path, run_id), "run_id", limits)
    )
    documents = run_results.build_check_documents(check_results, "run_id")
    sinks.write_reports(documents, f"{output_path}/checks", key="run_id", folder="run")
    return check_results.select(
        "run_id", "total_predictions", "overall_status", F.inline("checks")
    ).select(
        "run_id", "check_name", "total_predictions", "n_bad", "status", "overall_status"
    )


def run_report(
    spark: SparkSession,
    predictions_path: str,
    output_path: str,
    business_impact: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Write a nested JSON business report for each run, or only for ``run_id`` if given."""
    metrics = checkpoint(
        run_results.report(_read_runs(spark, predictions_path, run_id), "run_id")
    )
    documents = run_results.build_report_documents(metrics, "run_id", business_impact)
    sinks.write_reports(documents, f"{output_path}/report", key="run_id", folder="run")
    return metrics.drop("categories")


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, high-risk loan count, mean probability and risk category counts per run."""
    return run_results.summarize(PREDICTIONS.load(spark, data_dir), "run_id")


def batch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality check results and overall status for each run."""
    return run_checks(
        spark, PREDICTIONS.path(data_dir), new_scratch_path(spark, "checks")
    )


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary, score statistics, confidence and expected defaults for each run."""
    return run_report(
        spark, PREDICTIONS.path(data_dir), new_scratch_path(spark, "report")
    )


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and mean probability per run and risk category."""
    return run_results.summarize_risk_categories(
        PREDICTIONS.load(spark, data_dir), "run_id"
    )


def probability_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles per run and across all runs in a single scan."""
    return run_results.estimate_percentiles(PREDICTIONS.load(spark, data_dir), "run_id")


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated high-risk predictions with the actions required by the credit policy."""
    high_risk = PREDICTIONS.load(spark, data_dir).filter(
        is_probability() & (F.col(SCORE) >= HIGH_RISK_THRESHOLD)
    )
    queue = high_risk.select("prediction_id", "run_id", "loan_id", SCORE).distinct()
    return queue.withColumns(
        {"risk_category": risk_category(), "actions": review_actions()}
    )


def _read_runs(
    spark: SparkSession, predictions_path: str, run_id: str | None
) -> DataFrame:
    predictions = PREDICTIONS.read_with(spark, predictions_path, "run_id", SCORE)
    return (
        predictions if run_id is None else predictions.filter(F.col("run_id") == run_id)
    )
