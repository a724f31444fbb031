"""Jobs that validate the deployed variants by comparing their logged scores with the loan book labels.

Predictions are not deduplicated, so each loan is weighted by the number of times it was scored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.features import age_from_year
from hearthrisk.functions.risk import LABEL, is_probability, validation_verdict
from hearthrisk.operators import classification, ranking, segments
from hearthrisk.operators.calibration import compute_calibration_bins, fit_calibration
from hearthrisk.operators.live_scores import join_loans
from hearthrisk.plans.preparation import load_labelled_loans
from hearthrisk.sources import sinks
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import LOANS, PREDICTIONS

BY_VARIANT = ["variant"]


def load_labelled_scores(
    spark: SparkSession, data_dir: str, *loan_columns: Column | str
) -> DataFrame:
    """Join the variants' valid scores to labelled loans, adding the label and ``loan_columns``."""
    scores = PREDICTIONS.load(spark, data_dir).filter(
        F.isnotnull("variant") & is_probability()
    )
    loans = load_labelled_loans(spark, LOANS.path(data_dir)).select(
        "loan_id", LABEL, *loan_columns
    )
    return join_loans(scores, loans)


def run_bias_report(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write each variant's approval and error rates by age group as JSON."""
    scored = load_labelled_scores(
        spark, data_dir, age_from_year("birth_year").alias("borrower_age")
    )
    return sinks.publish_report(
        segments.compute_age_group_parity(scored, BY_VARIANT),
        output_path,
        "bias_report",
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's exact AUC and average precision."""
    summary = ranking.summarize_curve(
        ranking.compute_curve_points(load_labelled_scores(spark, data_dir), BY_VARIANT),
        BY_VARIANT,
    )
    return summary.select("variant", "n", "default_rate", "auc", "average_precision")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's ROC curve, with one point per distinct score."""
    points = ranking.compute_curve_points(
        load_labelled_scores(spark, data_dir), BY_VARIANT
    )
    return points.select(
        "variant", "threshold", "tp", "fp", F.col("recall").alias("tpr"), "fpr"
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's precision-recall curve, with one point per distinct score."""
    points = ranking.compute_curve_points(
        load_labelled_scores(spark, data_dir), BY_VARIANT
    )
    return points.select("variant", "threshold", "n_flagged", "precision", "recall")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's confusion matrix."""
    return classification.compute_confusion_matrix(
        load_labelled_scores(spark, data_dir), BY_VARIANT
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's precision, recall, F1 and support, per class and averaged."""
    return classification.build_classification_report(
        confusion_matrix(spark, data_dir), BY_VARIANT
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's decision metrics at every business threshold."""
    return classification.sweep_thresholds(
        load_labelled_scores(spark, data_dir), BY_VARIANT
    )


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's AUC-based validation status and its decision metrics at the recommended threshold."""
    summary = ranking.compute_auc_by_group(
        load_labelled_scores(spark, data_dir),
        BY_VARIANT,
        classification.threshold_confusion_aggregates(),
    )
    metrics = summary.withColumns(
        {"status": validation_verdict("auc"), **classification.decision_metrics()}
    )
    return metrics.select(
        "variant", "n", "auc", "status", "precision", "recall", "approval_rate"
    )


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's AUC by loan amount quintile, state and loan purpose."""
    quintile = segments.quantile_bin(
        load_labelled_loans(spark, LOANS.path(data_dir)), "loan_amount"
    )
    scored = load_labelled_scores(
        spark, data_dir, quintile.alias("loan_amount_quintile"), "state", "loan_purpose"
    )
    return segments.compute_segment_performance(scored, BY_VARIANT)


def age_group_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's predicted risk with the actual default rate, by borrower age group."""
    scored = load_labelled_scores(
        spark, data_dir, age_from_year("birth_year").alias("borrower_age")
    )
    return segments.compute_age_group_risk(scored, BY_VARIANT)


def approval_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's approval rate by age group, relative to the group with the highest rate."""
    return run_bias_report(spark, data_dir, new_scratch_path(spark, "bias"))


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's predicted probability with the actual default rate across ten bins."""
    return compute_calibration_bins(load_labelled_scores(spark, data_dir), BY_VARIANT)


def calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each variant's calibration intercept and slope. Intercept 0 and slope 1 indicate well-calibrated scores."""
    return fit_calibration(load_labelled_scores(spark, data_dir), "variant")
