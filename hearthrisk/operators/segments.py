"""Model performance and fairness metrics by portfolio segment: loan size, state, purpose and age group."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import bucketize, finite_or_null
from hearthrisk.functions.risk import LABEL, SCORE, age_group
from hearthrisk.operators.classification import (
    compute_confusion_matrix,
    decision_metrics,
    threshold_confusion_aggregates,
)
from hearthrisk.operators.quantiles import QuantileLevels, collect_quantiles
from hearthrisk.operators.ranking import compute_auc_by_group
from hearthrisk.policy import DECLINE_THRESHOLD, MIN_GROUP_SIZE, MIN_IMPACT_RATIO

SEGMENTS = ("loan_amount_quintile", "state", "loan_purpose")


def quantile_bin(df: DataFrame, column: str, n_bins: int = 5) -> Column:
    """Return each value's quantile bin in ``df`` (``Q1``, ``Q2``, ...). Bins are right-closed, so ties share a bin."""
    levels = QuantileLevels(
        [Fraction(k, n_bins) for k in range(1, n_bins)], interpolate=False
    )
    edges = collect_quantiles(
        df.select(finite_or_null(column).alias(column)), [column], levels
    )[column]
    if None in edges:
        return F.lit(None).cast("string")
    return bucketize(
        finite_or_null(column),
        edges,
        [f"Q{k}" for k in range(1, n_bins + 1)],
        right_closed=True,
    )


def compute_segment_performance(
    scored_df: DataFrame,
    group_columns: Sequence[str],
    segments: Sequence[str] = SEGMENTS,
    min_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the row count, default rate and AUC for each ``segment_value`` of each ``segment`` column."""
    unpivoted_df = scored_df.unpivot(
        [*group_columns, LABEL, SCORE], list(segments), "segment", "segment_value"
    )
    summary_df = compute_auc_by_group(
        unpivoted_df.filter(F.isnotnull("segment_value")),
        [*group_columns, "segment", "segment_value"],
    )
    return summary_df.filter(F.col("n") >= min_size)


def compare_predicted_to_actual(
    scored_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the row count, mean score and actual default rate for each group."""
    return scored_df.groupBy(*group_columns).agg(
        F.count("*").alias("n"),
        F.avg(SCORE).alias("avg_predicted"),
        F.avg(LABEL).alias("actual_rate"),
    )


def compute_age_group_risk(
    scored_df: DataFrame, group_columns: Sequence[str], min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compare the mean score with the actual default rate for each ``borrower_age`` group."""
    return compare_predicted_to_actual(
        _with_age_group(scored_df), [*group_columns, "age_group"]
    ).filter(F.col("n") >= min_size)


def compute_age_group_parity(
    scored_df: DataFrame,
    group_columns: Sequence[str],
    threshold: float = DECLINE_THRESHOLD,
    min_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute approval and error rates by age group. ``impact_ratio`` is relative to the highest approval rate."""
    rates_df = (
        compute_confusion_matrix(
            _with_age_group(scored_df),
            [*group_columns, "age_group"],
            threshold_confusion_aggregates(threshold),
        )
        .withColumns({"n": F.expr("tn + fp + fn + tp"), **decision_metrics()})
        .filter(F.col("n") >= min_size)
    )
    return rates_df.select(
        *group_columns,
        "age_group",
        "n",
        "approval_rate",
        "recall",
        "false_positive_rate",
        _impact_ratio(group_columns),
    )


def compute_age_group_approvals(
    scored_df: DataFrame,
    group_columns: Sequence[str],
    threshold: float = DECLINE_THRESHOLD,
    min_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the ``compute_age_group_parity`` metrics that need no labels, plus an ``adverse_impact`` flag."""
    is_approved = (F.col(SCORE) < threshold).cast("int")
    grouped = _with_age_group(scored_df).groupBy(*group_columns, "age_group")
    rates_df = grouped.agg(
        F.count("*").alias("n"), F.avg(is_approved).alias("approval_rate")
    ).filter(F.col("n") >= min_size)
    return rates_df.select("*", _impact_ratio(group_columns)).withColumn(
        "adverse_impact", F.col("impact_ratio") < MIN_IMPACT_RATIO
    )


def _impact_ratio(group_columns: Sequence[str]) -> Column:
    """Return the approval rate divided by the highest rate among the four age groups."""
    return F.try_divide(
        "approval_rate", F.max("approval_rate").over(Window.partitionBy(*group_columns))
    ).alias("impact_ratio")


def _with_age_group(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("age_group", age_group("borrower_age")).filter(
        F.isnotnull("age_group")
    )
