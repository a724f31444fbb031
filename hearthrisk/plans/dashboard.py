"""Tables and KPIs for the monitoring dashboard."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.features import NUMERIC_FEATURES
from hearthrisk.functions.numbers import trend_columns
from hearthrisk.functions.times import day_column, in_date_range
from hearthrisk.operators import alerting, drift, endpoint_calls, live_scores, scoring
from hearthrisk.operators.classification import (
    accuracy,
    class_metrics,
    compute_confusion_matrix,
)
from hearthrisk.policy import DASHBOARD_RANGES
from hearthrisk.session import run_concurrently
from hearthrisk.sources import sinks
from hearthrisk.sources.file_summaries import summarize_files
from hearthrisk.sources.schemas import create_local_df
from hearthrisk.sources.storage import checkpoint, new_scratch_path
from hearthrisk.sources.tables import (
    APPLICATIONS,
    INVOCATIONS,
    LOANS,
    OUTCOMES,
    PREDICTIONS,
)


def run_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    days: int = 7,
    predictions_path: str | None = None,
) -> DataFrame:
    """Rebuild the five dashboard tables for the 1, 7 or 30 days ending with the latest invocation.

    Tables are fully overwritten to pick up late-arriving rows and labels. Returns one row per day. Summaries of
    historical predictions and the loan portfolio are cached under ``output_path``, so later refreshes read only
    the date range and new files. ``predictions_path`` points to a prediction log outside ``data_dir``.
    """
    dates = _get_recent_dates(INVOCATIONS.load(spark, data_dir), days)
    range_label = f"{days}d"

    def filter_to_date_range(df: DataFrame, time_column: str) -> DataFrame:
        return df.filter(
            in_date_range(time_column, dates[0], dates[-1]) if dates else F.lit(False)
        )

    def write_tables(**tables: DataFrame) -> list[DataFrame]:
        write_tasks = [
            partial(sinks.write_table, df, f"{output_path}/{range_label}", name)
            for name, df in tables.items()
        ]
        return run_concurrently(spark, write_tasks)

    log_path = predictions_path or PREDICTIONS.path(data_dir)
    predictions_df, run_parts_df, baseline_means = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                filter_to_date_range(
                    PREDICTIONS.read(spark, log_path), "prediction_timestamp"
                ).drop("run_id")
            ),
            lambda: _load_run_parts(spark, log_path, f"{output_path}/runs"),
            lambda: _compute_baseline_means(
                spark, LOANS.path(data_dir), f"{output_path}/baseline"
            ),
        ],
    )
    applications_df = filter_to_date_range(
        APPLICATIONS.load(spark, data_dir), "received_ts"
    )
    applications_df = scoring.with_features(applications_df).withColumn(
        "day", day_column("received_ts")
    )
    performance_df, volume_df, *_ = write_tables(
        performance=live_scores.compute_daily_performance(
            predictions_df, OUTCOMES.load(spark, data_dir)
        ),
        volume=endpoint_calls.compute_daily_volume(
            filter_to_date_range(INVOCATIONS.load(spark, data_dir), "invoked_ts")
        ),
        feature_drift=drift.compute_mean_drift(applications_df, baseline_means),
        score_distribution=live_scores.score_distribution(
            predictions_df, {range_label: F.lit(True)}
        ),
    )
    daily_drift_df = drift.compute_mean_drift(applications_df, baseline_means, ["day"])
    alerts_df = alerting.build_alerts(
        daily_drift_df, performance_df, volume_df, run_parts_df
    ).filter(F.col("day").isin(dates))
    write_tables(alerts=alerts_df.orderBy(F.desc("day"), "kind", "subject"))
    return (
        create_local_df(spark, [(day,) for day in dates], "day date")
        .join(performance_df.withColumnRenamed("n", "n_labelled"), "day", "left")
        .join(volume_df.drop("calls"), "day", "left")
        .fillna(0, ["n_labelled", "total_predictions", "throughput"])
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard tables and return daily performance and volume for the last seven days."""
    return run_dashboard_refresh(spark, data_dir, new_scratch_path(spark, "dashboard"))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily value and trend for each of the four dashboard KPIs."""
    outcomes_df = OUTCOMES.load(spark, data_dir)

    def compute_daily_confusion_matrix(predictions: DataFrame) -> DataFrame:
        return compute_confusion_matrix(
            live_scores.get_labelled_scores(
                predictions, outcomes_df, day_column("prediction_timestamp")
            ),
            ["day"],
        )

    model_metrics = {
        "accuracy": 100 * accuracy(),
        "precision": 100 * class_metrics()["precision"],
    }
    endpoint_metrics = {
        "daily_predictions": F.col("total_predictions"),
        "error_rate": 100 * F.col("error_rate"),
    }
    model_cards, endpoint_cards = run_concurrently(
        spark,
        [
            lambda: _build_kpi_cards(
                PREDICTIONS.load(spark, data_dir),
                "prediction_timestamp",
                compute_daily_confusion_matrix,
                model_metrics,
            ),
            lambda: _build_kpi_cards(
                INVOCATIONS.load(spark, data_dir),
                "invoked_ts",
                endpoint_calls.compute_daily_volume,
                endpoint_metrics,
            ),
        ],
    )
    cards_df = create_local_df(
        spark,
        model_cards + endpoint_cards,
        "card string, day date, value double, previous_value double",
    )
    return cards_df.select("*", *trend_columns("value", "previous_value"))


def _build_kpi_cards(
    log_df: DataFrame,
    time_column: str,
    aggregate_daily: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> list[tuple]:
    """Return (name, day, value, previous value) per metric for the last two days with data, using None if absent."""
    latest_rows = live_scores.collect_latest_metrics(
        log_df, time_column, lambda df: aggregate_daily(df).withColumns(metrics)
    )
    latest, previous, *_ = [*(row.asDict() for row in latest_rows), {}, {}]
    return [
        (name, latest.get("day"), latest.get(name), previous.get(name))
        for name in metrics
    ]


def _load_run_parts(spark: SparkSession, log_path: str, cache_path: str) -> DataFrame:
    """Load per-file run summaries for the entire prediction log.

    A run that ends in the date range may have started before it, so runs are evaluated on all their predictions.
    """
    file_summaries_df = summarize_files(
        spark, PREDICTIONS, log_path, _summarize_runs_by_file, ["run_id"], cache_path
    )
    return file_summaries_df.filter(F.isnotnull("unusable"))


def _summarize_runs_by_file(predictions: DataFrame) -> DataFrame:
    return alerting.summarize_run_parts(predictions, "file")


def _compute_baseline_means(
    spark: SparkSession, loans_path: str, cache_path: str
) -> dict[str, float | None]:
    def aggregate_features_by_file(loans_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"struct(sum({name}) as total, count({name}) as n) as {name}")
            for name in NUMERIC_FEATURES
        )
        return scoring.with_features(loans_df).groupBy("file").agg(*agg_exprs)

    mean_exprs = (
        f"try_divide(sum({name}.total), sum({name}.n)) as {name}"
        for name in NUMERIC_FEATURES
    )
    return (
        summarize_files(
            spark, LOANS, loans_path, aggregate_features_by_file, [], cache_path
        )
        .selectExpr(*mean_exprs)
        .first()
        .asDict()
    )


def _get_recent_dates(invocations_df: DataFrame, days: int) -> list[date]:
    """Return the ``days`` dates ending with the latest invocation, or an empty list if there are no invocations."""
    if days not in DASHBOARD_RANGES:
        raise ValueError(
            f"The range must be one of {DASHBOARD_RANGES} days, not {days}"
        )
    (end_date,) = invocations_df.agg(day_column(F.max("invoked_ts"))).first()
    return (
        [end_date - timedelta(days=offset) for offset in reversed(range(days))]
        if end_date
        else []
    )
