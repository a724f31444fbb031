"""Monitoring of deployed models: logged scores over time, and performance against outcomes reported later.

Window functions here run over daily aggregates, so their size is bounded by the number of days.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import (
    zero_if_null,
    percentage,
    sum_where,
    trend_columns,
)
from hearthrisk.functions.risk import (
    LABEL,
    SCORE,
    is_labelled,
    is_probability,
    score_range_index,
)
from hearthrisk.functions.times import day_column, in_date_range, timestamp_literal
from hearthrisk.operators.classification import (
    CLASS_METRICS,
    accuracy,
    class_metrics,
    prediction_confusion_aggregates,
)
from hearthrisk.operators.drift import population_stability_index
from hearthrisk.operators.joins import find_hot_keys, salted_join
from hearthrisk.operators.ranking import (
    compute_auc_by_group,
    summarize_auc,
    with_class_counts,
)
from hearthrisk.policy import DASHBOARD_RANGES, MIN_GROUP_SIZE, SCORE_RANGES
from hearthrisk.session import shuffle_partitions

PERFORMANCE_METRICS = ("accuracy", *CLASS_METRICS, "auc")

# Number of quantiles kept per class and day. The CDF error is at most half a quantile step plus
# the sketch error, and the AUC error is at most twice that: 1/400 + 2/2000 = 0.0035.
_SKETCH_POINTS = 400
_SKETCH_ACCURACY = 2_000


def filter_valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Keep outcomes that have a loan ID and a valid label."""
    return outcomes.filter(F.isnotnull("loan_id") & is_labelled())


def outcome_struct() -> Column:
    """Return an outcome as a struct that sorts by report time, so a loan's maximum is its latest outcome."""
    return F.struct("reported_ts", "outcome_id", LABEL)


def get_latest_applications(applications: DataFrame, *columns: str) -> DataFrame:
    """Return the ID, timestamp and given columns of the latest application for each loan."""
    latest = F.max(F.struct("received_ts", "application_id", *columns)).alias("latest")
    return (
        applications.filter(F.isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(latest)
        .select("loan_id", "latest.*")
    )


def join_loans(
    predictions: DataFrame, loans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join predictions to a table with one row per loan, salting heavily scored loans to handle skew."""
    return salted_join(
        predictions,
        loans,
        "loan_id",
        find_hot_keys(predictions, "loan_id"),
        ["prediction_id"],
        how,
    )


def with_latest_labels(
    predictions: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each prediction to the label from its loan's latest valid outcome."""
    labels_df = (
        filter_valid_outcomes(outcomes)
        .groupBy("loan_id")
        .agg(F.max(outcome_struct())[LABEL].alias(LABEL))
    )
    return join_loans(predictions, labels_df, how)


def get_labelled_scores(
    predictions: DataFrame, outcomes: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated valid scores for loans with a reported outcome, with their labels and the given columns."""
    labelled_df = with_latest_labels(predictions.filter(is_probability()), outcomes)
    return labelled_df.select("prediction_id", SCORE, LABEL, *columns).distinct()


def compute_volume_and_quality(
    predictions: DataFrame, outcomes: DataFrame, key: str
) -> DataFrame:
    """Compute the count and mean of valid scores per group, and the default rate and AUC of the labelled ones."""
    is_valid = is_probability()
    scores_df = with_latest_labels(predictions, outcomes, "left").select(
        "prediction_id",
        key,
        *(F.when(is_valid, F.col(name)).alias(name) for name in (SCORE, LABEL)),
    )
    # Unlabelled scores need no ranking, so they are aggregated into one row per group.
    counts_df = (
        with_class_counts(scores_df.distinct())
        .groupBy(key, F.when(is_labelled(), F.col(SCORE)).alias("ranked_score"))
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in ("defaults", "sound")),
            F.count(SCORE).alias("n_predictions"),
            F.sum(SCORE).alias("score_sum"),
        )
    )
    summary_df = summarize_auc(
        counts_df,
        [key],
        "ranked_score",
        {name: F.sum(name) for name in ("n_predictions", "score_sum")},
    )
    mean_score = F.try_divide("score_sum", "n_predictions").alias("avg_probability")
    return summary_df.select(
        key,
        "n_predictions",
        mean_score,
        F.col("n").alias("n_labelled"),
        "default_rate",
        "auc",
    )


def compute_daily_performance(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the labelled prediction count and ``PERFORMANCE_METRICS`` for each day."""
    labelled_df = get_labelled_scores(
        predictions, outcomes, day_column("prediction_timestamp")
    )
    summary_df = compute_auc_by_group(
        labelled_df, ["day"], prediction_confusion_aggregates()
    )
    return summary_df.withColumns({"accuracy": accuracy(), **class_metrics()}).select(
        "day", "n", *PERFORMANCE_METRICS
    )


def compute_daily_changes(daily_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot daily metrics and add each metric's change from the previous available day."""
    long_df = daily_df.unpivot(["day"], list(metrics), "metric", "value")
    previous_value = F.lag("value").over(Window.partitionBy("metric").orderBy("day"))
    return long_df.withColumn("previous_value", previous_value).select(
        "*", *trend_columns("value", "previous_value")
    )


def collect_latest_metrics(
    log_df: DataFrame,
    time_column: str,
    aggregate_daily: Callable[[DataFrame], DataFrame],
    days: int = 2,
) -> list[Row]:
    """Collect the latest rows of ``aggregate_daily(log_df)``, newest first, without aggregating the full history.

    ``aggregate_daily`` must return at most one row per ``day``, using only that day's rows. It is applied to
    the most recent days first, then to growing batches of earlier days until enough rows are collected.
    """
    dates = sorted(
        (
            row.day
            for row in log_df.select(day_column(time_column)).distinct().collect()
        ),
        reverse=True,
    )
    metric_rows, days_scanned = [], 0
    while len(metric_rows) < days and days_scanned < len(dates):
        batch_dates = dates[days_scanned : max(8 * days_scanned, days)]
        metrics_df = aggregate_daily(
            log_df.filter(in_date_range(time_column, batch_dates[-1], batch_dates[0]))
        )
        metric_rows += metrics_df.orderBy(F.desc("day")).take(days - len(metric_rows))
        days_scanned += len(batch_dates)
    return metric_rows


def compute_rolling_auc(
    labelled_df: DataFrame,
    key: str,
    days: int = 7,
    min_class_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the trailing-window AUC per group and ``day``, accurate to 0.0035, with exact class counts.

    Only daily sketches are shuffled, and each window holds at most ``2 * days`` of them.
    """
    levels = F.expr(
        f"array({', '.join(f'{(k + 0.5) / _SKETCH_POINTS}d' for k in range(_SKETCH_POINTS))})"
    )
    sketches_df = labelled_df.groupBy(key, "day", LABEL).agg(
        F.count("*").alias("n"),
        F.percentile_approx(SCORE, levels, _SKETCH_ACCURACY).alias("points"),
    )
    exploded_df = sketches_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    # Each point represents n / _SKETCH_POINTS loans; weighting it by n keeps the sums as integers.
    weights_df = (
        exploded_df.withColumn("day", F.date_add("day", "age"))
        .repartition(shuffle_partitions(labelled_df.sparkSession), key, "day")
        .withColumn(SCORE, F.explode("points"))
        .groupBy(key, "day", SCORE)
        .agg(
            sum_where(F.col(LABEL) == 1, "n").alias("defaults"),
            sum_where(F.col(LABEL) == 0, "n").alias("sound"),
            F.min("age").alias("age"),
        )
    )
    negatives_below = (
        F.sum("sound").over(Window.partitionBy(key, "day").orderBy(SCORE))
        - F.col("sound") / 2
    )
    rolling_df = (
        weights_df.withColumn("pairs", F.col("defaults") * negatives_below)
        .groupBy(key, "day")
        .agg(
            F.expr(f"sum(defaults) div {_SKETCH_POINTS} as n_defaults"),
            F.expr(f"sum(sound) div {_SKETCH_POINTS} as n_sound"),
            F.expr(
                "least(try_divide(sum(pairs), double(sum(defaults)) * sum(sound)), 1d) as auc"
            ),
            F.min("age").alias("age"),
        )
    )
    has_enough_samples = F.least("n_defaults", "n_sound") >= min_class_size
    return (
        rolling_df.filter(F.col("age") == 0)
        .withColumn("auc", F.when(has_enough_samples, F.col("auc")))
        .drop("age")
    )


def score_distribution(
    predictions: DataFrame, time_ranges: dict[str, Column]
) -> DataFrame:
    """Compute the count and percentage of valid scores per ``score_range`` in each ``time_range``, including empty bins."""
    flags = {
        f"in_{index}": condition for index, condition in enumerate(time_ranges.values())
    }
    counts_df = _count_by_score_range(predictions.withColumns(flags), list(flags))
    bin_structs = [
        F.struct(
            F.lit(time_range).alias("time_range"),
            F.lit(score_range).alias("score_range"),
            F.expr(
                f"coalesce(sum(n) filter (where {flag} and range = {index}), 0) as n"
            ),
            F.expr(f"sum(n) filter (where {flag}) as total"),
        )
        for flag, time_range in zip(flags, time_ranges)
        for index, score_range in enumerate(SCORE_RANGES)
    ]
    histogram_df = counts_df.agg(F.array(*bin_structs).alias("cells")).select(
        F.inline("cells")
    )
    return histogram_df.withColumn("percentage", percentage("n", "total")).drop("total")


def compute_recent_score_distribution(
    predictions: DataFrame, lookback_days: Sequence[int] = DASHBOARD_RANGES
) -> DataFrame:
    """The ``score_distribution`` of the last days up to the latest prediction, and of all time."""
    latest_ts = (
        predictions.filter(is_probability())
        .agg(F.max("prediction_timestamp"))
        .first()[0]
    )

    def is_within_lookback(days: int) -> Column:
        if latest_ts is None:
            return F.lit(False)
        return F.col("prediction_timestamp") > timestamp_literal(
            latest_ts - timedelta(days=days)
        )

    time_ranges = {
        **{f"{days}d": is_within_lookback(days) for days in lookback_days},
        "all": F.lit(True),
    }
    return score_distribution(predictions, time_ranges)


def compute_score_psi(predictions: DataFrame, key: str, days: int = 7) -> DataFrame:
    """Compute the population stability index ``psi`` of valid scores per group and ``day`` against the preceding days."""
    bin_indices = range(len(SCORE_RANGES))
    daily_df = (
        _count_by_score_range(
            predictions.withColumn("day", day_column("prediction_timestamp")),
            [key, "day"],
        )
        .groupBy(key, "day")
        .agg(
            F.sum("n").alias("n"),
            *(
                sum_where(F.col("range") == k, "n").alias(f"now_{k}")
                for k in bin_indices
            ),
        )
    )
    reference_window = (
        Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    comparison_df = daily_df.withColumns(
        {
            "n_reference": zero_if_null(F.sum("n").over(reference_window)),
            **{
                f"then_{k}": F.sum(f"now_{k}").over(reference_window)
                for k in bin_indices
            },
        }
    )
    psi = population_stability_index(
        [F.col(f"now_{k}") for k in bin_indices],
        [F.col(f"then_{k}") for k in bin_indices],
    )
    return comparison_df.select(key, "day", "n", "n_reference", psi.alias("psi"))


def _count_by_score_range(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the exact distinct count ``n`` of predictions with a valid score per group and score ``range``.

    Each ID maps to one bit of a 64-bit bitmap. Duplicates set the same bit, and adjacent IDs share a bitmap,
    so far fewer rows are shuffled than there are IDs.
    """
    bitmaps_df = (
        predictions.filter(is_probability())
        .groupBy(
            *group_by,
            score_range_index().alias("range"),
            F.shiftright("prediction_id", 6),
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(prediction_id & 63))) as ids"))
    )
    return bitmaps_df.groupBy(*group_by, "range").agg(
        F.sum(F.bit_count("ids")).alias("n")
    )
