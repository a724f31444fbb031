"""Streaming jobs that track each loan's scores and outcomes, including late arrivals and corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import sum_where
from hearthrisk.functions.risk import (
    LABEL,
    SCORE,
    is_probability,
    predicts_default,
    risk_category,
)
from hearthrisk.functions.times import day_column
from hearthrisk.operators.classification import CONFUSION_CELLS, accuracy
from hearthrisk.operators.joins import broadcast_if_small
from hearthrisk.operators.live_scores import outcome_struct, filter_valid_outcomes
from hearthrisk.session import cached
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, struct_of
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import APPLICATIONS, OUTCOMES, PREDICTIONS
from hearthrisk.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate,
    for_each_micro_batch,
    upsert_stream,
)

LOAN_COUNT_BUCKETS = 16

_LOAN_COUNT_KEYS = ("loan_id", "day", "variant")
_COUNTS = ("n_unlabelled", *CONFUSION_CELLS)
_DAILY_SCHEMA = struct_of(
    day=DATE, variant=TEXT, **dict.fromkeys(_COUNTS, BIGINT), accuracy=DOUBLE
)


def run_latest_scores(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each loan's latest score. An older prediction that arrives late is counted but does not replace it."""
    predictions = PREDICTIONS.stream(spark, input_path, options.files_per_batch)
    latest_scores = (
        deduplicate(
            predictions.filter(F.isnotnull("loan_id") & is_probability()),
            "prediction_id",
            options,
        )
        .groupBy("loan_id")
        .agg(
            F.max(
                F.struct(
                    "prediction_timestamp", "prediction_id", "run_id", "variant", SCORE
                )
            ).alias("newest"),
            F.count("*").alias("n_predictions"),
            F.min("prediction_timestamp").alias("first_scored_ts"),
        )
        .select(
            "loan_id",
            *(
                f"newest.{name}"
                for name in (
                    "prediction_id",
                    "run_id",
                    "variant",
                    SCORE,
                    "prediction_timestamp",
                )
            ),
            risk_category(f"newest.{SCORE}").alias("risk_category"),
            "n_predictions",
            "first_scored_ts",
        )
    )
    return upsert_stream(latest_scores, ["loan_id"], output_path, options)


def run_outcome_merge(
    spark: SparkSession,
    applications_path: str,
    outcomes_path: str,
    output_path: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each loan's latest application and latest outcome from the two input streams.

    An outcome that arrives before its application is held in the state store, so micro-batches never
    need to read the output table.
    """
    applications = APPLICATIONS.stream(
        spark, applications_path, options.files_per_batch
    ).filter(F.isnotnull("loan_id"))
    outcomes = filter_valid_outcomes(
        OUTCOMES.stream(spark, outcomes_path, options.files_per_batch)
    )
    loans = (
        deduplicate(outcomes, "outcome_id", options)
        .select("loan_id", outcome_struct().alias("report"))
        .unionByName(
            applications.select(
                "loan_id",
                F.struct("received_ts", "application_id").alias("application"),
            ),
            allowMissingColumns=True,
        )
        .groupBy("loan_id")
        .agg(
            F.max("application").alias("application"),
            F.max("report").alias("report"),
            F.count("report").alias("n_reports"),
            (F.min(f"report.{LABEL}") < F.max(f"report.{LABEL}"))
            .eqNullSafe(True)
            .alias("corrected"),
        )
        .filter(F.isnotnull("application"))
        .select(
            *("loan_id", "application.application_id", "application.received_ts"),
            *(f"report.{LABEL}", "report.reported_ts", "n_reports", "corrected"),
        )
    )
    return upsert_stream(loans, ["loan_id"], output_path, options)


def run_performance_tracking(
    spark: SparkSession,
    predictions_path: str,
    outcomes_path: str,
    output_path: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a daily confusion matrix per variant from the prediction and outcome streams.

    A newer outcome relabels all of a loan's predictions, and a stream-stream join cannot retract rows
    it has emitted. Instead, the ``loans`` table stores prediction counts per loan, day and variant,
    plus each loan's latest outcome. Each micro-batch subtracts the affected loans' previous
    contributions from the ``daily`` table and adds their updated ones.
    """
    predictions = PREDICTIONS.stream(spark, predictions_path, options.files_per_batch)
    decisions = predictions.filter(F.isnotnull("variant") & is_probability()).select(
        *("prediction_id", "loan_id", day_column("prediction_timestamp"), "variant"),
        predicts_default().cast("bigint").alias("flagged"),
        (~predicts_default()).cast("bigint").alias("cleared"),
    )
    # Duplicates cannot change which outcome is the latest, so only the predictions need deduplicating.
    outcomes = filter_valid_outcomes(
        OUTCOMES.stream(spark, outcomes_path, options.files_per_batch)
    )
    events = (
        deduplicate(decisions, "prediction_id", options)
        .drop("prediction_id")
        .unionByName(
            outcomes.select("loan_id", outcome_struct().alias("report")),
            allowMissingColumns=True,
        )
    )
    loans_table = KeyedTable(
        spark,
        f"{output_path}/loans",
        _LOAN_COUNT_KEYS,
        events.schema,
        buckets=LOAN_COUNT_BUCKETS,
    )
    daily_table = KeyedTable(
        spark, f"{output_path}/daily", ["day", "variant"], _DAILY_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(_aggregate_loan_counts(batch_df)) as batch_counts,
            cached(
                loans_table.matching(broadcast_if_small(batch_counts), before=batch_id)
            ) as previous_counts,
        ):
            combined_counts = previous_counts.unionByName(batch_counts)
            loans_table.upsert(_aggregate_loan_counts(combined_counts), batch_id)
            deltas = _daily_counts(previous_counts, sign=-1).union(
                _daily_counts(combined_counts, sign=1)
            )
            daily_with_deltas = (
                daily_table.read(before=batch_id).drop("accuracy").unionByName(deltas)
            )
            totals = daily_with_deltas.groupBy("day", "variant").agg(
                *(F.sum(name).alias(name) for name in _COUNTS)
            )
            daily_table.replace(totals.withColumn("accuracy", accuracy()), batch_id)

    for_each_micro_batch(events, "append", process_batch, output_path, options)
    return daily_table.read()


def latest_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest score, prediction count and first prediction timestamp."""
    return run_latest_scores(
        spark, PREDICTIONS.path(data_dir), new_scratch_path(spark, "latest-scores")
    )


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest application with its latest outcome, the label for monitoring and retraining."""
    output_path = new_scratch_path(spark, "outcomes")
    return run_outcome_merge(
        spark, APPLICATIONS.path(data_dir), OUTCOMES.path(data_dir), output_path
    )


def performance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix, accuracy and unlabelled prediction count per day and variant."""
    output_path = new_scratch_path(spark, "performance")
    return run_performance_tracking(
        spark, PREDICTIONS.path(data_dir), OUTCOMES.path(data_dir), output_path
    )


def _aggregate_loan_counts(df: DataFrame) -> DataFrame:
    """Sum prediction counts per loan, day and variant, keeping each loan's latest outcome in a row with a null day."""
    sum_exprs = (F.sum(name).alias(name) for name in ("flagged", "cleared"))
    return df.groupBy(*_LOAN_COUNT_KEYS).agg(
        *sum_exprs, F.max("report").alias("report")
    )


def _daily_counts(loan_counts: DataFrame, sign: int) -> DataFrame:
    """Return the given loans' contribution to the daily counts, multiplied by ``sign``.

    The input is pre-aggregated by day, so a loan's row count stays bounded however often it is scored.
    """
    label = F.col(LABEL)
    count_exprs = {
        "n_unlabelled": sum_where(label.isNull(), F.col("flagged") + F.col("cleared")),
        "tn": sum_where(label == 0, "cleared"),
        "fp": sum_where(label == 0, "flagged"),
        "fn": sum_where(label == 1, "cleared"),
        "tp": sum_where(label == 1, "flagged"),
    }
    return (
        loan_counts.withColumn(
            LABEL, F.max("report").over(Window.partitionBy("loan_id"))[LABEL]
        )
        .filter(F.isnotnull("day"))
        .groupBy("day", "variant")
        .agg(*((sign * count_exprs[name]).alias(name) for name in _COUNTS))
    )
