"""Feature drift between baseline and current data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import bucketize
from hearthrisk.operators.running import with_running_totals
from hearthrisk.policy import DRIFT_CRITICAL, DRIFT_WARNING, UNKNOWN
from hearthrisk.sources.schemas import create_local_df

SIGNIFICANCE_LEVEL = 0.05
# Critical value of the Kolmogorov distribution at SIGNIFICANCE_LEVEL.
_KS_COEFFICIENT = 1.358
_MIN_P_VALUE = 1e-9


def compute_feature_means(
    df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    return dict(zip(features, df.agg(*map(F.avg, features)).first()))


def compute_mean_drift(
    current_df: DataFrame,
    baseline_means: Mapping[str, float | None],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the relative change in each feature's mean per group, and its ``status``. Supports streaming input."""
    mean_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n"),
            F.lit(mean).cast("double").alias("baseline_mean"),
            F.avg(name).alias("current_mean"),
        )
        for name, mean in baseline_means.items()
    ]
    means_df = (
        current_df.groupBy(*group_by)
        .agg(F.array(*mean_structs).alias("means"))
        .select(*group_by, F.inline("means"))
    )
    status = bucketize(
        "drift",
        (DRIFT_WARNING, DRIFT_CRITICAL),
        ("normal", "warning", "critical"),
        right_closed=True,
    )
    drift = F.expr("try_divide(abs(current_mean - baseline_mean), abs(baseline_mean))")
    return means_df.withColumn("drift", drift).withColumn(
        "status", F.coalesce(status, F.lit("unknown"))
    )


def ks_test(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each numeric feature, ignoring nulls. The statistic is exact."""
    cumulative_df = with_running_totals(
        _count_values_by_dataset(baseline_df, current_df, features),
        ["feature"],
        ["value"],
        ["baseline", "current"],
    )
    cdf_diff = F.try_divide("running_baseline", "total_baseline") - F.try_divide(
        "running_current", "total_current"
    )
    stats_df = cumulative_df.groupBy("feature").agg(
        F.sum("baseline").alias("n_baseline"),
        F.sum("current").alias("n_current"),
        F.max(F.abs(cdf_diff)).alias("ks"),
    )
    critical_value = _KS_COEFFICIENT * F.expr(
        "sqrt(try_divide(n_baseline + n_current, double(n_baseline) * n_current))"
    )
    return stats_df.withColumns(
        {"critical_value": critical_value, "significant": F.col("ks") > critical_value}
    )


def chi_square_test(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Run Pearson's chi-square test on each categorical feature, treating null as ``Unknown``."""
    n_baseline = float(baseline_df.count())
    n_current = float(current_df.count())
    counts_df = _count_values_by_dataset(
        baseline_df.fillna(UNKNOWN, list(features)),
        current_df.fillna(UNKNOWN, list(features)),
        features,
    )
    scaled_diff = F.col("baseline") * n_current - F.col("current") * n_baseline
    term = F.try_divide(
        scaled_diff * scaled_diff,
        n_baseline * n_current * (F.col("baseline") + F.col("current")),
    )
    summary_df = counts_df.groupBy("feature").agg(
        F.count("*"), F.count_if(F.col("baseline") == 0), F.sum(term)
    )
    stats_by_feature = {feature: stats for feature, *stats in summary_df.collect()}

    def build_result_row(feature: str) -> tuple:
        n_categories, n_new, statistic = stats_by_feature.get(feature, (0, 0, None))
        if statistic is None:
            return feature, n_categories, n_new, None, None, None
        p_value = chi_square_tail(statistic, n_categories - 1)
        reported_p_value = p_value if p_value >= _MIN_P_VALUE else 0.0
        return (
            feature,
            n_categories,
            n_new,
            statistic,
            reported_p_value,
            p_value < SIGNIFICANCE_LEVEL,
        )

    schema = "feature string, n_categories bigint, n_new bigint, chi_square double, p_value double, significant boolean"
    return create_local_df(
        baseline_df.sparkSession,
        [build_result_row(feature) for feature in features],
        schema,
    )


def chi_square_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the upper-tail probability of the chi-square distribution (Abramowitz and Stegun, 26.4.4 and 26.4.5)."""
    if degrees_of_freedom == 0 or statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    is_odd = degrees_of_freedom % 2
    powers = (index + is_odd / 2 for index in range(degrees_of_freedom // 2))
    series = math.fsum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(series + is_odd * math.erfc(math.sqrt(half_statistic)), 1.0)


def population_stability_index(
    current_counts: Sequence[Column], baseline_counts: Sequence[Column]
) -> Column:
    """Compute the population stability index of two histograms, with additive smoothing of 0.5 per bin."""

    def to_proportions(bin_counts: Sequence[Column]) -> list[Column]:
        total = sum(bin_counts, F.lit(len(bin_counts) / 2))
        return [(count + 0.5) / total for count in bin_counts]

    terms = (
        (actual - expected) * F.log(actual / expected)
        for actual, expected in zip(
            to_proportions(current_counts), to_proportions(baseline_counts), strict=True
        )
    )
    return sum(terms, F.lit(0.0))


def _count_values_by_dataset(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count each ``value`` of each ``feature`` in the baseline and current data. Nulls get a count of 0."""
    combined_df = baseline_df.select(F.lit(True).alias("_old"), *features).union(
        current_df.select(F.lit(False), *features)
    )
    is_present = F.isnotnull("value")
    is_baseline = F.col("_old")
    return (
        combined_df.unpivot(["_old"], list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count_if(is_present & is_baseline).alias("baseline"),
            F.count_if(is_present & ~is_baseline).alias("current"),
        )
    )
