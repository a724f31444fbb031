"""Confusion matrices and classification metrics at a decision threshold.

The aggregates read the ``defaults`` and ``sound`` counts from ``hearthrisk.operators.ranking``, so
they can be computed in the same pass as the ranking metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import divide_or_zero, sum_where
from hearthrisk.functions.risk import SCORE, predicts_default
from hearthrisk.operators.ranking import with_class_counts
from hearthrisk.policy import BUSINESS_THRESHOLDS, DECLINE_THRESHOLD

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
CLASS_METRICS = ("precision", "recall", "f1")
DECISION_METRICS = ("precision", "recall", "false_positive_rate", "approval_rate")


def confusion_aggregates(predicted_positive: Column) -> dict[str, Column]:
    """Return aggregates for the four cells of the confusion matrix."""
    return {
        "tn": sum_where(~predicted_positive, "sound"),
        "fp": sum_where(predicted_positive, "sound"),
        "fn": sum_where(~predicted_positive, "defaults"),
        "tp": sum_where(predicted_positive, "defaults"),
    }


def prediction_confusion_aggregates(score_col: str = SCORE) -> dict[str, Column]:
    """Return ``confusion_aggregates`` for the predicted class."""
    return confusion_aggregates(predicts_default(score_col))


def threshold_confusion_aggregates(
    threshold: float = DECLINE_THRESHOLD,
) -> dict[str, Column]:
    """Return ``confusion_aggregates`` for declining loans that score at or above ``threshold``."""
    return confusion_aggregates(F.col(SCORE) >= threshold)


def accuracy() -> Column:
    return F.expr("try_divide(tn + tp, tn + fp + fn + tp)")


def class_metrics(label: int = 1) -> dict[str, Column]:
    """Return precision, recall and F1 for a class from the confusion matrix, treating 0/0 as 0."""
    tp, fp, fn = map(F.col, ("tp", "fp", "fn") if label == 1 else ("tn", "fn", "fp"))
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def decision_metrics() -> dict[str, Column]:
    """Return business metrics for declining the flagged loans. A metric is null if its denominator is zero."""
    return {
        "precision": F.expr("try_divide(tp, tp + fp)"),
        "recall": F.expr("try_divide(tp, tp + fn)"),
        "false_positive_rate": F.expr("try_divide(fp, fp + tn)"),
        "approval_rate": F.expr("try_divide(tn + fn, tn + fp + fn + tp)"),
    }


def compute_confusion_matrix(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: dict[str, Column] | None = None,
) -> DataFrame:
    """Compute the confusion matrix for each group of labelled, scored rows."""
    aggregates = aggregates or prediction_confusion_aggregates()
    return (
        with_class_counts(df)
        .groupBy(*group_cols)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )


def build_classification_report(
    confusion_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return five rows per confusion matrix: both classes, the macro and weighted averages, and accuracy."""
    n_negative = F.expr("tn + fp")
    n_positive = F.expr("fn + tp")
    n = n_negative + n_positive
    negative_metrics = class_metrics(0)
    positive_metrics = class_metrics(1)
    macro_avg = {
        name: (negative_metrics[name] + positive_metrics[name]) / 2
        for name in CLASS_METRICS
    }
    weighted_avg = {
        name: divide_or_zero(
            negative_metrics[name] * n_negative + positive_metrics[name] * n_positive, n
        )
        for name in CLASS_METRICS
    }

    def build_report_row(
        label: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        metric_cols = (metrics[name].alias(name) for name in CLASS_METRICS)
        return F.struct(
            F.lit(label).alias("row_label"), *metric_cols, support.alias("support")
        )

    report_rows = [
        build_report_row("0", negative_metrics, n_negative),
        build_report_row("1", positive_metrics, n_positive),
        build_report_row("macro avg", macro_avg, n),
        build_report_row("weighted avg", weighted_avg, n),
        build_report_row("accuracy", dict.fromkeys(CLASS_METRICS, accuracy()), n),
    ]
    return confusion_counts.select(*group_cols, F.inline(F.array(*report_rows)))


def sweep_thresholds(
    df: DataFrame,
    group_cols: Sequence[str],
    thresholds: Sequence[float] = BUSINESS_THRESHOLDS,
) -> DataFrame:
    """Compute ``decision_metrics`` for each group and ``threshold`` in a single pass."""
    threshold_structs = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            *(
                aggregate.alias(name)
                for name, aggregate in threshold_confusion_aggregates(threshold).items()
            ),
        )
        for threshold in thresholds
    ]
    confusion_counts = (
        with_class_counts(df)
        .groupBy(*group_cols)
        .agg(F.array(*threshold_structs).alias("cells"))
        .select(*group_cols, F.inline("cells"))
    )
    return confusion_counts.withColumns(decision_metrics()).drop(*CONFUSION_CELLS)
