"""Alert rules for the daily monitoring tables, and the health status derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import zero_if_null
from hearthrisk.functions.risk import is_probability
from hearthrisk.functions.times import day_column
from hearthrisk.policy import (
    MAX_DAILY_ERROR_RATE,
    MIN_AUC,
    MIN_GROUP_SIZE,
    MIN_IMPACT_RATIO,
)

ALERT_KEYS = ("day", "kind", "subject")
ALERT_TYPES = {"high": "error", "medium": "warning", "low": "success"}
AREAS = {
    "performance": "model_performance",
    "drift": "data_quality",
    "run": "data_quality",
    "system": "system_health",
}


@dataclass(frozen=True)
class DegradationThresholds:
    """Alert thresholds for AUC drop against the trailing average, score shift and adverse impact by age group.

    AUCs and shifts based on fewer than ``min_predictions`` predictions are ignored as too noisy.
    """

    max_auc_drop: float = 0.05
    reference_days: int = 7
    max_score_shift: float = 0.25
    min_impact_ratio: float = MIN_IMPACT_RATIO
    min_predictions: int = MIN_GROUP_SIZE


def summarize_run_parts(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest ``day`` and the ``unusable`` score count per run, optionally split by ``group_cols``."""
    unusable_count = F.count("*") - F.count_if(is_probability())
    return predictions.groupBy(*group_cols, "run_id").agg(
        day_column(F.max("prediction_timestamp")), unusable_count.alias("unusable")
    )


def alert_id() -> Column:
    """Return the alert deduplication key. Run alerts omit the day, which advances while the run is in progress."""
    return F.concat_ws(
        "/", "kind", F.when(F.col("kind") != "run", F.col("day")), "subject"
    )


def build_alerts(
    drift: DataFrame,
    performance: DataFrame,
    volume: DataFrame,
    run_summaries: DataFrame,
) -> DataFrame:
    """Build dated alerts from daily drift, performance and volume, plus one per run from ``summarize_run_parts``."""
    runs = run_summaries.groupBy("run_id").agg(
        F.max("day").alias("day"), F.sum("unusable").alias("unusable")
    )
    drift_alerts = _build_alert_rows(
        drift.filter(F.col("status").isin("warning", "critical")),
        kind="drift",
        subject=F.col("feature"),
        severity=F.when(F.col("status") == "critical", "high").otherwise("medium"),
        value="drift",
        message="The mean of %s is off its baseline by a share of %.3f.",
    )
    low_auc_alerts = _build_alert_rows(
        performance.filter(F.col("auc") <= MIN_AUC),
        kind="performance",
        subject=F.lit("auc"),
        severity=F.lit("high"),
        value="auc",
        message=f"The day's %s of %.3f is not above {MIN_AUC}.",
    )
    error_rate_alerts = _build_alert_rows(
        volume.filter(F.col("error_rate") > MAX_DAILY_ERROR_RATE),
        kind="system",
        subject=F.lit("error_rate"),
        severity=F.lit("high"),
        value="error_rate",
        message=f"The endpoint's %s of %.4f is above {MAX_DAILY_ERROR_RATE}.",
    )
    run_alerts = _build_alert_rows(
        runs,
        kind="run",
        subject=F.col("run_id"),
        severity=F.when(F.col("unusable") > 0, "high").otherwise("low"),
        value="unusable",
        message="Scoring run %s finished with %.0f unusable scores.",
    )
    return drift_alerts.union(low_auc_alerts).union(error_rate_alerts).union(run_alerts)


def build_degradation_alerts(
    performance: DataFrame,
    shifts: DataFrame,
    constraints: DataFrame,
    approvals: DataFrame,
    thresholds: DegradationThresholds,
) -> DataFrame:
    """Build dated alerts from daily performance, score shifts, baseline checks and approval rates by age group."""
    # An unpartitioned window is safe because there is only one row per day.
    trailing_window = Window.orderBy(F.unix_date("day")).rangeBetween(
        -thresholds.reference_days, -1
    )
    eligible_days = performance.filter(
        F.isnotnull("auc") & (F.col("n") >= thresholds.min_predictions)
    )
    auc_drops = eligible_days.withColumn(
        "fall", F.avg("auc").over(trailing_window) - F.col("auc")
    )
    auc_drop_alerts = _build_alert_rows(
        auc_drops.filter(F.col("fall") > thresholds.max_auc_drop),
        kind="auc_drop",
        subject=F.lit("auc"),
        severity=F.lit("high"),
        value="fall",
        message="The day's %s is %.3f below the mean of the days before.",
    )
    score_shift_alerts = _build_alert_rows(
        shifts.filter(
            (F.col("psi") > thresholds.max_score_shift)
            & (F.least("n", "n_reference") >= thresholds.min_predictions)
        ),
        kind="score_shift",
        subject=F.col("variant"),
        severity=F.lit("medium"),
        value="psi",
        message="The scores of %s have shifted from the week before, with a stability index of %.3f.",
    )
    violation_alerts = _build_alert_rows(
        constraints.filter("violated").withColumn(
            "share", F.col("n_bad") / F.col("n_rows")
        ),
        kind="baseline_violation",
        subject=F.concat_ws(":", "column_name", "constraint_name"),
        severity=F.lit("medium"),
        value="share",
        message="The constraint %s is broken by a share of %.3f of the day's loans.",
    )
    adverse_impact_alerts = _build_alert_rows(
        approvals.filter(F.col("impact_ratio") < thresholds.min_impact_ratio),
        kind="adverse_impact",
        subject=F.col("age_group"),
        severity=F.lit("high"),
        value="impact_ratio",
        message="The age group %s is approved only %.3f times as often as the most approved one.",
    )
    return (
        auc_drop_alerts.union(score_shift_alerts)
        .union(violation_alerts)
        .union(adverse_impact_alerts)
        .drop("alert_type")
    )


def summarize_health_by_area(alerts: DataFrame, days: DataFrame) -> DataFrame:
    """Return the health status for each area and day, based on its most severe alert."""
    alert_counts = alerts.groupBy(
        "day", _map_column_values("kind", AREAS).alias("area")
    ).agg(
        *(
            F.count_if(F.col("severity") == severity).alias(f"n_{severity}")
            for severity in ("high", "medium")
        )
    )
    day_areas = days.select(
        "day", F.explode(F.lit(sorted(set(AREAS.values())))).alias("area")
    )
    n_high = zero_if_null("n_high")
    n_medium = zero_if_null("n_medium")
    status = (
        F.when(n_high > 0, "critical").when(n_medium > 0, "warning").otherwise("normal")
    )
    return day_areas.join(alert_counts, ["day", "area"], "left").select(
        "day",
        "area",
        n_high.alias("n_high"),
        n_medium.alias("n_medium"),
        status.alias("status"),
    )


def _build_alert_rows(
    df: DataFrame,
    *,
    kind: str,
    subject: Column,
    severity: Column,
    value: str,
    message: str,
) -> DataFrame:
    metric_value = F.col(value).cast("double")
    return df.withColumn("severity", severity).select(
        "day",
        F.lit(kind).alias("kind"),
        subject.alias("subject"),
        "severity",
        _map_column_values("severity", ALERT_TYPES).alias("alert_type"),
        metric_value.alias("value"),
        F.format_string(message, subject, metric_value).alias("message"),
    )


def _map_column_values(column: str, mapping: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col(column)
    ]
