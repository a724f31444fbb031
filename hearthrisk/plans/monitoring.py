"""Production model monitoring: performance, drift, bias, traffic and alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthrisk.functions.features import NUMERIC_FEATURES, age_from_year
from hearthrisk.functions.risk import LABEL, SCORE, is_probability
from hearthrisk.functions.times import day_column, now_literal
from hearthrisk.operators import (
    alerting,
    drift,
    endpoint_calls,
    live_scores,
    scoring,
    segments,
)
from hearthrisk.session import run_concurrently
from hearthrisk.sources.bundles import load_bundle
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.schemas import create_local_df
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import (
    APPLICATIONS,
    INVOCATIONS,
    LOANS,
    MODEL_BUNDLES,
    OUTCOMES,
    PREDICTIONS,
    TEXT_FIELDS,
)


def compute_baseline_means(
    spark: SparkSession, loans_path: str
) -> dict[str, float | None]:
    """Compute each numeric feature's mean over the whole loan book, as the baseline for drift detection."""
    return drift.compute_feature_means(
        scoring.with_features(LOANS.read(spark, loans_path)), NUMERIC_FEATURES
    )


def store_alerts(alerts_df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table of current alerts with ``alerts_df`` and add unsent alerts to its ``outbox`` table.

    The outbox retains sent alerts even after they change or clear, so no alert is sent twice.
    """
    alerts_table = KeyedTable(
        alerts_df.sparkSession, table_path, alerting.ALERT_KEYS, alerts_df.schema
    )
    alerts_table.replace(alerts_df)
    messages = alerts_table.read().select(
        alerting.alert_id().alias("alert_id"), "*", now_literal().alias("raised_at")
    )
    outbox = KeyedTable(
        alerts_df.sparkSession, f"{table_path}/outbox", ["alert_id"], messages.schema
    )
    outbox.upsert(messages.join(outbox.read(), "alert_id", "anti"))
    return alerts_table.read()


def run_alerting(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Refresh the table of current alerts and add unsent alerts to its ``outbox``."""
    return store_alerts(_build_current_alerts(spark, data_dir), table_path)


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and AUC for each day's predictions against the reported outcomes."""
    return live_scores.compute_daily_performance(
        PREDICTIONS.load(spark, data_dir), OUTCOMES.load(spark, data_dir)
    )


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily performance metric with its day-over-day change."""
    return live_scores.compute_daily_changes(
        daily_performance(spark, data_dir), live_scores.PERFORMANCE_METRICS
    )


def rolling_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate seven-day rolling AUC for each variant."""
    return live_scores.compute_rolling_auc(
        _load_labelled_variant_scores(
            spark, data_dir, day_column("prediction_timestamp")
        ),
        "variant",
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the endpoint's daily call count, prediction count, processing time, error rate and throughput."""
    return endpoint_calls.compute_daily_volume(INVOCATIONS.load(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency by variant and day."""
    return endpoint_calls.compute_daily_latency(INVOCATIONS.load(spark, data_dir))


def variant_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare A/B test variants on volume, ranking quality, default rate, latency and errors."""
    predictions = _load_variant_predictions(spark, data_dir)
    outcomes = OUTCOMES.load(spark, data_dir)
    score_metrics = live_scores.compute_volume_and_quality(
        predictions, outcomes, "variant"
    )
    service_metrics = endpoint_calls.compute_variant_service_metrics(
        INVOCATIONS.load(spark, data_dir)
    )
    return score_metrics.join(service_metrics, "variant", "full").fillna(
        0, ["n_predictions", "n_labelled", "calls"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift in each numeric feature's mean between the loan book and the applications."""
    applications = scoring.with_features(APPLICATIONS.load(spark, data_dir))
    return drift.compute_mean_drift(
        applications, compute_baseline_means(spark, LOANS.path(data_dir))
    ).drop("n")


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each numeric feature, comparing the applications with the loan book."""
    loans, applications = (
        scoring.with_features(table.load(spark, data_dir))
        for table in (LOANS, APPLICATIONS)
    )
    return drift.ks_test(loans, applications, NUMERIC_FEATURES)


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on each categorical field, comparing the applications with the loan book."""
    return drift.chi_square_test(
        LOANS.load(spark, data_dir), APPLICATIONS.load(spark, data_dir), TEXT_FIELDS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distribution over the last 1, 7 and 30 days and over all time."""
    return live_scores.compute_recent_score_distribution(
        PREDICTIONS.load(spark, data_dir)
    )


def score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each variant's daily scores against the preceding week."""
    return live_scores.compute_score_psi(
        _load_variant_predictions(spark, data_dir), "variant"
    )


def score_shift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the saved model's score shift between the loan book and the applications to individual features.

    Each feature's ``shift`` is the change in its mean contribution, and the shifts sum to the change
    in the mean log-odds. This distinguishes drift that affects the scores from drift that does not.
    """
    bundle = load_bundle(spark, MODEL_BUNDLES.path(data_dir))

    def compute_mean_contributions(
        loans: DataFrame, group_key: str | None
    ) -> dict[str, float | None]:
        explained = scoring.with_explanations(
            scoring.with_imputed_features(loans, group_key), bundle
        )
        return scoring.summarize_contributions(explained, bundle, F.avg)

    baseline, current = run_concurrently(
        spark,
        [
            lambda: compute_mean_contributions(LOANS.load(spark, data_dir), None),
            lambda: compute_mean_contributions(
                APPLICATIONS.load(spark, data_dir), "batch_id"
            ),
        ],
    )
    rows = [(feature, baseline[feature], current[feature]) for feature in baseline]
    means = create_local_df(
        spark,
        rows,
        "feature string, baseline_contribution double, current_contribution double",
    )
    return means.withColumn(
        "shift", F.col("current_contribution") - F.col("baseline_contribution")
    )


def daily_approval_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily approval rates by applicant age group, to monitor bias before outcomes are available."""
    applicants = live_scores.get_latest_applications(
        APPLICATIONS.load(spark, data_dir), "birth_year"
    )
    scores = live_scores.join_loans(
        PREDICTIONS.load(spark, data_dir).filter(is_probability()), applicants
    ).select(
        "prediction_id",
        SCORE,
        day_column("prediction_timestamp"),
        age_from_year("birth_year").alias("borrower_age"),
    )
    return segments.compute_age_group_approvals(scores.distinct(), ["day"])


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative outcomes by weekly application cohort, showing when labels are mature enough for retraining.

    A loan's cohort is the week of its latest application. Its latest outcome falls in a 30-day ``period`` counted from
    that application, or in period 0 if it predates it. Each period with an outcome has a row of cumulative counts.
    """
    outcomes = live_scores.filter_valid_outcomes(
        OUTCOMES.load(spark, data_dir)
    ).groupBy("loan_id")
    outcomes = outcomes.agg(F.max(live_scores.outcome_struct()).alias("report")).select(
        "loan_id", "report.*"
    )
    loans = live_scores.get_latest_applications(
        APPLICATIONS.load(spark, data_dir)
    ).join(outcomes, "loan_id", "left")
    lag_days = F.datediff(day_column("reported_ts"), day_column("received_ts"))
    period = (
        F.when(lag_days < 0, 0).otherwise(lag_days / 30).cast("int").alias("period")
    )
    grouped_loans = loans.groupBy(
        F.trunc(day_column("received_ts"), "week").alias("week"), period
    )
    # The window partitions are small: one row per period.
    cohort_window = Window.partitionBy("week")
    cumulative_window = cohort_window.orderBy(F.asc_nulls_last("period"))
    curves = grouped_loans.agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("defaults")
    ).select(
        *("week", "period"),
        F.sum("n").over(cohort_window).alias("n_loans"),
        F.sum("n").over(cumulative_window).alias("n_reported"),
        F.sum("defaults").over(cumulative_window).alias("n_defaults"),
    )
    return curves.filter(F.isnotnull("period")).withColumn(
        "default_rate", F.col("n_defaults") / F.col("n_reported")
    )


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts by day for feature drift, poor performance, endpoint errors and completed scoring runs."""
    return run_alerting(spark, data_dir, new_scratch_path(spark, "alerts"))


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize model performance, data quality and system health status for each day with activity."""
    active_days = (
        APPLICATIONS.load(spark, data_dir)
        .select(day_column("received_ts"))
        .union(
            PREDICTIONS.load(spark, data_dir).select(day_column("prediction_timestamp"))
        )
        .union(INVOCATIONS.load(spark, data_dir).select(day_column("invoked_ts")))
        .distinct()
    )
    return alerting.summarize_health_by_area(
        _build_current_alerts(spark, data_dir), active_days
    )


def _build_current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build alerts from the current contents of the source tables."""
    applications = scoring.with_features(APPLICATIONS.load(spark, data_dir)).withColumn(
        "day", day_column("received_ts")
    )
    return alerting.build_alerts(
        drift.compute_mean_drift(
            applications, compute_baseline_means(spark, LOANS.path(data_dir)), ["day"]
        ),
        daily_performance(spark, data_dir),
        daily_volume(spark, data_dir),
        alerting.summarize_run_parts(PREDICTIONS.load(spark, data_dir)),
    )


def _load_variant_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return PREDICTIONS.load(spark, data_dir).filter(F.isnotnull("variant"))


def _load_labelled_variant_scores(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    predictions = _load_variant_predictions(spark, data_dir)
    outcomes = OUTCOMES.load(spark, data_dir)
    return live_scores.get_labelled_scores(predictions, outcomes, "variant", *columns)
