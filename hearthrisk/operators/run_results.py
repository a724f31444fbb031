"""Summaries, quality checks and business reports for each run or batch of predictions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import finite_or_null, percentage, divide_or_zero
from hearthrisk.functions.risk import SCORE, confidence, risk_category
from hearthrisk.functions.times import now_literal
from hearthrisk.operators.quantiles import QuantileLevels, compute_quantiles_by_key
from hearthrisk.policy import (
    ENHANCED_MONITORING_THRESHOLD,
    HIGH_RISK_THRESHOLD,
    RISK_CATEGORIES,
)
from hearthrisk.session import coalesce_for_sketches
from hearthrisk.sources.storage import checkpoint

REPORT_VERSION = "1.0"
PERCENTILES = {
    "p25": Fraction("0.25"),
    "median": Fraction("0.5"),
    "p75": Fraction("0.75"),
    "p90": Fraction("0.9"),
    "p95": Fraction("0.95"),
}
LOW_CONFIDENCE_THRESHOLD = 0.7
HIGH_CONFIDENCE_THRESHOLD = 0.9
RECOMMENDATIONS = (
    "Hold VERY_HIGH loans for an underwriter's review before approval.",
    "Ask for additional documentation on HIGH loans.",
    f"Put loans scored above {ENHANCED_MONITORING_THRESHOLD} under enhanced monitoring.",
)
# Approximate percentiles have a relative rank error of at most 0.02%.
SKETCH_ACCURACY = 5_000

_SCORE_STATISTICS = (
    "mean_probability",
    "std_probability",
    "min_probability",
    "max_probability",
)


@dataclass(frozen=True)
class CheckThresholds:
    """Thresholds and expected risk distribution for the prediction quality checks."""

    max_probability: float = 0.95
    min_confidence: float = 0.6
    expected_shares: Mapping[str, float] = field(
        default_factory=lambda: {
            "LOW": 0.4,
            "MEDIUM": 0.3,
            "HIGH": 0.2,
            "VERY_HIGH": 0.1,
        }
    )
    share_tolerance: float = 0.2


def summarize(predictions_df: DataFrame, key: str) -> DataFrame:
    """Return the loan count, high-risk count, mean probability and risk category counts per group."""
    grouped = _with_risk_category(predictions_df).groupBy(key)
    return grouped.agg(
        F.count("*").alias("total_loans"),
        _high_risk_count(),
        F.avg(SCORE).alias("average_default_probability"),
        *(_category_count(name).alias(f"n_{name.lower()}") for name in RISK_CATEGORIES),
    )


def summarize_risk_categories(predictions_df: DataFrame, key: str) -> DataFrame:
    """Return the count, percentage and mean probability of each risk category present in a group."""
    metrics_df = (
        _with_risk_category(predictions_df).groupBy(key).agg(_category_metrics())
    )
    return metrics_df.select(key, F.inline("categories")).filter(F.col("n") > 0)


def check(
    predictions_df: DataFrame, key: str, limits: CheckThresholds = CheckThresholds()
) -> DataFrame:
    """Run five quality checks and return one row per group, with the results in ``checks``.

    Only missing or out-of-range scores fail a group.
    """
    score = F.col(SCORE)
    expected = limits.expected_shares
    shares = {
        name: divide_or_zero(_category_count(name), F.count(SCORE)) for name in expected
    }
    share_violations = [
        F.abs(shares[name] - expected[name]) >= limits.share_tolerance
        for name in expected
    ]
    check_specs = {
        "probability_range": ("FAILED", F.count_if((score < 0) | (score > 1))),
        "missing_predictions": ("FAILED", F.count_if(score.isNull())),
        "extreme_probabilities": (
            "WARNING",
            F.count_if(score > limits.max_probability),
        ),
        "confidence_scores": (
            "WARNING",
            F.count_if(confidence() < limits.min_confidence),
        ),
        "risk_distribution": (
            "WARNING",
            reduce(add, (violation.cast("bigint") for violation in share_violations)),
        ),
    }
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            violation_count.alias("n_bad"),
            F.when(violation_count == 0, "PASSED").otherwise(severity).alias("status"),
        )
        for name, (severity, violation_count) in check_specs.items()
    ]
    scores_df = predictions_df.withColumn(
        SCORE, F.when(~F.isnan(score), score)
    ).withColumn("risk_category", risk_category())
    results_df = scores_df.groupBy(key).agg(
        F.count("*").alias("total_predictions"),
        F.array(*checks).alias("checks"),
        F.struct(*(share.alias(name) for name, share in shares.items())).alias(
            "actual_shares"
        ),
        F.struct(*(F.lit(share).alias(name) for name, share in expected.items())).alias(
            "expected_shares"
        ),
    )
    has_failure = F.array_contains("checks.status", "FAILED")
    return results_df.withColumn(
        "overall_status", F.when(has_failure, "FAILED").otherwise("PASSED")
    )


def checks_with_status(status: str) -> Column:
    """Filter the ``checks`` array to entries with the given status."""
    return F.filter("checks", lambda entry: entry["status"] == status)


def build_check_documents(results_df: DataFrame, key: str) -> DataFrame:
    """Convert the output of ``check`` to its JSON report schema."""

    def build_finding(entry: Column) -> Column:
        is_distribution_check = entry["check_name"] == "risk_distribution"
        return F.struct(
            entry["check_name"].alias("check"),
            entry["n_bad"].alias("n_bad"),
            F.when(is_distribution_check, F.col("actual_shares")).alias("actual"),
            F.when(is_distribution_check, F.col("expected_shares")).alias("expected"),
        )

    return results_df.select(
        key,
        now_literal().alias("checked_at"),
        "total_predictions",
        "overall_status",
        checks_with_status("PASSED")["check_name"].alias("checks_passed"),
        F.transform(checks_with_status("FAILED"), build_finding).alias("checks_failed"),
        F.transform(checks_with_status("WARNING"), build_finding).alias("warnings"),
    )


def report(predictions_df: DataFrame, key: str) -> DataFrame:
    """Compute business metrics per group. All except ``total_loans`` are derived from finite scores."""
    scores_df = _with_risk_category(checkpoint(predictions_df.select(key, SCORE)))
    loan_count = F.count("*")
    mean_score = F.avg(SCORE)
    metrics_df = scores_df.groupBy(key).agg(
        loan_count.alias("total_loans"),
        _high_risk_count(),
        mean_score.alias("mean_probability"),
        F.stddev_samp(SCORE).alias("std_probability"),
        F.min(SCORE).alias("min_probability"),
        F.max(SCORE).alias("max_probability"),
        F.avg(confidence()).alias("mean_confidence"),
        F.count_if(confidence() < LOW_CONFIDENCE_THRESHOLD).alias(
            "low_confidence_count"
        ),
        F.count_if(confidence() > HIGH_CONFIDENCE_THRESHOLD).alias(
            "high_confidence_count"
        ),
        (loan_count * mean_score).try_cast("bigint").alias("estimated_defaults"),
        _category_metrics(),
    )
    percentiles_df = compute_quantiles_by_key(
        scores_df, key, [SCORE], QuantileLevels(list(PERCENTILES.values()))
    ).rows
    return metrics_df.join(percentiles_df, key).select(
        key,
        "total_loans",
        "high_risk_loans",
        F.bround(percentage("high_risk_loans", "total_loans"), 2).alias(
            "high_risk_percentage"
        ),
        *_SCORE_STATISTICS,
        *_named_percentiles(F.get("quantiles", 0)),
        *(
            "mean_confidence",
            "low_confidence_count",
            "high_confidence_count",
            "estimated_defaults",
            "categories",
        ),
    )


def build_report_documents(
    metrics_df: DataFrame, key: str, include_business_impact: bool = True
) -> DataFrame:
    """Convert the output of ``report`` to its nested JSON report schema."""
    sections = {
        "metadata": F.struct(
            now_literal().alias("generated_at"),
            F.lit(REPORT_VERSION).alias("report_version"),
        ),
        "executive_summary": F.struct(
            "total_loans", "high_risk_loans", "high_risk_percentage", "mean_probability"
        ),
        "probability": F.struct(*_SCORE_STATISTICS, *PERCENTILES),
        "confidence": F.struct(
            "mean_confidence", "low_confidence_count", "high_confidence_count"
        ),
        "risk_categories": F.col("categories"),
    }
    if include_business_impact:
        sections["business_impact"] = F.struct(
            F.col("mean_probability").alias("portfolio_risk_score"),
            "estimated_defaults",
            F.col("high_risk_loans").alias("loans_to_review"),
            F.lit(list(RECOMMENDATIONS)).alias("recommendations"),
        )
    return metrics_df.select(
        key, *(section.alias(name) for name, section in sections.items())
    )


def estimate_percentiles(predictions_df: DataFrame, key: str) -> DataFrame:
    """Compute approximate score percentiles per group, plus a grand total row with ``scope`` 'all'."""
    levels = [float(level) for level in PERCENTILES.values()]
    rollup_df = (
        coalesce_for_sketches(predictions_df.filter(finite_or_null(SCORE).isNotNull()))
        .rollup(key)
        .agg(
            (F.grouping(key) == 1).alias("is_total"),
            F.count("*").alias("n"),
            F.avg(SCORE).alias("mean_probability"),
            F.min(SCORE).alias("min_probability"),
            F.max(SCORE).alias("max_probability"),
            F.percentile_approx(SCORE, levels, SKETCH_ACCURACY).alias("percentiles"),
        )
    )
    return rollup_df.select(
        F.when(F.col("is_total"), "all").otherwise("run").alias("scope"),
        F.when(F.col("is_total"), "all").otherwise(F.col(key)).alias(key),
        *("n", "mean_probability", "min_probability", "max_probability"),
        *_named_percentiles(F.col("percentiles")),
    )


def _with_risk_category(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.withColumn(SCORE, finite_or_null(SCORE)).withColumn(
        "risk_category", risk_category()
    )


def _category_count(name: str) -> Column:
    return F.count_if(F.col("risk_category") == name)


def _high_risk_count() -> Column:
    return F.count_if(F.col(SCORE) >= HIGH_RISK_THRESHOLD).alias("high_risk_loans")


def _category_metrics() -> Column:
    category_structs = [
        F.struct(
            F.lit(name).alias("risk_category"),
            _category_count(name).alias("n"),
            F.bround(percentage(_category_count(name), F.count("*")), 2).alias(
                "percentage"
            ),
            F.avg(F.when(F.col("risk_category") == name, F.col(SCORE))).alias(
                "avg_probability"
            ),
        )
        for name in RISK_CATEGORIES
    ]
    return F.array(*category_structs).alias("categories")


def _named_percentiles(percentiles: Column) -> list[Column]:
    return [
        F.get(percentiles, index).alias(name) for index, name in enumerate(PERCENTILES)
    ]
