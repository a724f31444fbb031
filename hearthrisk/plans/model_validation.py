"""Jobs that validate a saved model on labelled loans before it is used for decisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthrisk.functions.risk import LABEL, SCORE, validation_verdict
from hearthrisk.functions.times import utc_now
from hearthrisk.operators import classification, ranking, segments
from hearthrisk.operators.calibration import compute_calibration_bins, total_log_loss
from hearthrisk.operators.encoding import known_or_unknown
from hearthrisk.operators.model_selection import compare_models, scores_by_model
from hearthrisk.operators.scoring import (
    probability,
    staged_margins,
    with_imputed_features,
)
from hearthrisk.plans.preparation import load_labelled_loans
from hearthrisk.policy import DECLINE_THRESHOLD
from hearthrisk.session import ensure_min_partitions, run_concurrently
from hearthrisk.sources import sinks
from hearthrisk.sources.bundles import GRADIENT_BOOSTING, load_bundle, load_bundles
from hearthrisk.sources.schemas import create_local_df
from hearthrisk.sources.storage import (
    checkpoint,
    new_scratch_path,
    write_document,
    write_text,
)
from hearthrisk.sources.tables import LOANS, MODEL_BUNDLES


def run_validation(
    spark: SparkSession,
    model_path: str,
    test_data_path: str,
    output_path: str,
    model_name: str = GRADIENT_BOOSTING,
) -> DataFrame:
    """Evaluate ranking, errors, segments, age groups, calibration and thresholds; write a JSON report and a summary."""
    bundle = load_bundle(spark, model_path, model_name)
    loans = with_imputed_features(load_labelled_loans(spark, test_data_path))
    categorical_columns = (
        known_or_unknown(name, bundle.encoders[name]).alias(name)
        for name in ("state", "loan_purpose")
    )
    score = probability(loans, bundle).alias(SCORE)
    scored = checkpoint(
        loans.select(LABEL, score, "loan_amount", "borrower_age", *categorical_columns)
    )

    # The encoders' categories bound the number of segments, so the metrics are safe to collect to the driver.
    section_results = run_concurrently(
        spark,
        [
            lambda builder=builder: builder(scored).collect()
            for builder in _SECTION_BUILDERS
        ],
    )
    metric_rows = [tuple(row) for rows in section_results for row in rows]
    sections: dict = {}
    for section, item, metric, value in metric_rows:
        sections.setdefault(section, {}).setdefault(item, {})[metric] = value
    metadata = {"validation_date": utc_now().isoformat(), "model_type": bundle.name}
    write_document(
        spark,
        f"{output_path}/validation_report.json",
        {"metadata": metadata, **sections},
    )
    write_text(
        spark,
        f"{output_path}/validation_summary.txt",
        _format_summary(metadata, sections),
    )
    return create_local_df(
        spark, metric_rows, "section string, item string, metric string, value double"
    )


def compute_quality_metrics(
    scores: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the quality metrics for a registered model: AUC with its standard error, precision and recall."""
    summary = ranking.summarize_curve(
        ranking.compute_curve_points(scores, group_columns),
        group_columns,
        classification.prediction_confusion_aggregates("threshold"),
    )
    return summary.withColumns(classification.class_metrics()).select(
        *group_columns, "n", "auc", "auc_std", "precision", "recall"
    )


def run_quality_report(
    spark: SparkSession, bundles_path: str, test_data_path: str, output_path: str
) -> DataFrame:
    """Write a JSON report of quality metrics for each of the two models in a bundle table."""
    loans = with_imputed_features(load_labelled_loans(spark, test_data_path))
    scores = {
        bundle.name: probability(loans, bundle)
        for bundle in load_bundles(spark, bundles_path)
    }
    quality_metrics = checkpoint(
        compute_quality_metrics(scores_by_model(loans, scores), ["model_name"])
    )
    sinks.write_reports(
        quality_metrics,
        f"{output_path}/model_quality",
        key="model_name",
        folder="model",
    )
    return quality_metrics


def full_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation results for the saved gradient boosting model, by section, item and metric."""
    scratch_path = new_scratch_path(spark, "validation")
    return run_validation(
        spark, MODEL_BUNDLES.path(data_dir), LOANS.path(data_dir), scratch_path
    )


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC with its standard error, precision and recall for each saved model."""
    scratch_path = new_scratch_path(spark, "quality")
    return run_quality_report(
        spark, MODEL_BUNDLES.path(data_dir), LOANS.path(data_dir), scratch_path
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both saved models on the labelled loans and flag the best by AUC."""
    loans = with_imputed_features(load_labelled_loans(spark, LOANS.path(data_dir)))
    bundles = load_bundles(spark, MODEL_BUNDLES.path(data_dir))
    return compare_models(
        loans, {bundle.name: probability(loans, bundle) for bundle in bundles}
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's log loss and AUC after each boosting round, to help choose the number of trees."""
    loans = ensure_min_partitions(
        with_imputed_features(load_labelled_loans(spark, LOANS.path(data_dir)))
    )
    margins = staged_margins(loans, load_bundle(spark, MODEL_BUNDLES.path(data_dir)))
    margins_by_round = loans.select(
        LABEL, F.posexplode_outer(margins).alias("round_no", "margin")
    )
    counts = ranking.count_classes_by_score(margins_by_round, ["round_no"], "margin")
    curve = ranking.summarize_auc(
        counts, ["round_no"], "margin", {"loss": total_log_loss(F.col("margin"))}
    )
    log_loss = F.col("loss") / F.col("n")
    # An unpartitioned window is safe here: there is only one row per tree.
    is_best = F.row_number().over(Window.orderBy(log_loss, "round_no")) == 1
    return curve.select(
        "round_no", log_loss.alias("log_loss"), "auc", is_best.alias("is_best")
    )


def _unpivot_metrics(
    df: DataFrame, section: Column | str, item: Column, metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into (section, item, metric, value) rows."""
    id_columns = F.lit(section).alias("section"), item.cast("string").alias("item")
    wide_df = df.select(*id_columns, *(F.col(name).cast("double") for name in metrics))
    return wide_df.unpivot(["section", "item"], list(metrics), "metric", "value")


def _compute_overall_metrics(scored: DataFrame) -> DataFrame:
    summary = ranking.summarize_curve(
        ranking.compute_curve_points(scored, []), []
    ).fillna({"n": 0})
    verdict = summary.withColumn("passed", validation_verdict("auc") == "PASSED")
    return _unpivot_metrics(
        verdict,
        "overall",
        F.lit("all"),
        ("n", "default_rate", "auc", "average_precision", "passed"),
    )


def _compute_classification_metrics(scored: DataFrame) -> DataFrame:
    confusion_matrix = classification.compute_confusion_matrix(scored, [])
    report = classification.build_classification_report(confusion_matrix, [])
    return _unpivot_metrics(
        confusion_matrix, "confusion", F.lit("all"), classification.CONFUSION_CELLS
    ).union(
        _unpivot_metrics(
            report,
            "classes",
            F.col("row_label"),
            (*classification.CLASS_METRICS, "support"),
        )
    )


def _compute_stability_metrics(scored: DataFrame) -> DataFrame:
    binned = scored.withColumn(
        "loan_amount_quintile", segments.quantile_bin(scored, "loan_amount")
    )
    performance = segments.compute_segment_performance(binned, [])
    return _unpivot_metrics(
        performance,
        F.col("segment"),
        F.col("segment_value"),
        ("auc", "default_rate", "n"),
    )


def _compute_bias_and_calibration_metrics(scored: DataFrame) -> DataFrame:
    metrics = ("avg_predicted", "actual_rate", "n")
    return _unpivot_metrics(
        segments.compute_age_group_risk(scored, []), "bias", F.col("age_group"), metrics
    ).union(
        _unpivot_metrics(
            compute_calibration_bins(scored, []), "calibration", F.col("bin"), metrics
        )
    )


def _compute_business_metrics(scored: DataFrame) -> DataFrame:
    sweep = classification.sweep_thresholds(scored, [])
    return _unpivot_metrics(
        sweep, "business", F.col("threshold"), classification.DECISION_METRICS
    )


_SECTION_BUILDERS = (
    _compute_overall_metrics,
    _compute_classification_metrics,
    _compute_stability_metrics,
    _compute_bias_and_calibration_metrics,
    _compute_business_metrics,
)


def _format_summary(metadata: dict, sections: dict) -> str:
    overall = sections["overall"]["all"]
    decision_metrics = sections["business"][str(DECLINE_THRESHOLD)]

    def format_metric(label: str, value: float | None) -> str:
        return f"  {label:<20}{'n/a' if value is None else f'{value:.4f}'}"

    lines = [
        f"Validation of {metadata['model_type']} on {overall['n']:,.0f} loans, {metadata['validation_date']}",
        format_metric("default rate", overall["default_rate"]),
        format_metric("AUC", overall["auc"]),
        format_metric("average precision", overall["average_precision"]),
        f"When loans are declined from a probability of {DECLINE_THRESHOLD}",
        *(
            format_metric(name.replace("_", " "), decision_metrics[name])
            for name in classification.DECISION_METRICS
        ),
        f"Verdict: {'PASSED' if overall['passed'] else 'NEEDS REVIEW'}",
    ]
    return "\n".join(lines) + "\n"
