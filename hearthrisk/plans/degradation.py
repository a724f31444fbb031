"""Model degradation alerts: AUC drops, score drift, baseline violations and adverse impact."""

from pyspark.sql import DataFrame, SparkSession

from hearthrisk.operators import alerting
from hearthrisk.operators.alerting import DegradationThresholds
from hearthrisk.plans import data_quality, monitoring
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import LOANS, REQUESTS


def run_degradation_alerting(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    limits: DegradationThresholds = DegradationThresholds(),
    baseline_path: str | None = None,
) -> DataFrame:
    """Refresh the table of current degradation alerts and add unsent alerts to its ``outbox``.

    Requests are checked against the baseline at ``baseline_path`` if given, otherwise against one fitted on the loans.
    """
    scratch_path = new_scratch_path(spark, "baseline")
    if baseline_path is None:
        data_quality.run_baseline_profile(spark, LOANS.path(data_dir), scratch_path)
    alerts_df = alerting.build_degradation_alerts(
        monitoring.daily_performance(spark, data_dir),
        monitoring.score_shift(spark, data_dir),
        data_quality.run_baseline_check(
            spark, REQUESTS.path(data_dir), baseline_path or scratch_path, scratch_path
        ),
        monitoring.daily_approval_parity(spark, data_dir),
        limits,
    )
    return monitoring.store_alerts(alerts_df, table_path)


def degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts by day for AUC drops, score drift, baseline violations and adverse impact."""
    return run_degradation_alerting(
        spark, data_dir, new_scratch_path(spark, "degradation")
    )
