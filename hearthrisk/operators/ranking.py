"""Exact ranking metrics per group. Tied scores share a threshold, and tied pairs count as 0.5.

All metrics start from ``count_classes_by_score``, so rows with the same score are aggregated before any sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthrisk.functions.risk import LABEL, SCORE
from hearthrisk.operators.running import SLICE, with_slice_id, with_running_totals
from hearthrisk.session import shuffle_partitions


def with_class_counts(df: DataFrame) -> DataFrame:
    """Add the count columns of ``count_classes_by_score`` to labelled rows, counting each row once."""
    label = F.col(LABEL).cast("bigint")
    return df.withColumns({"defaults": label, "sound": 1 - label})


def count_classes_by_score(
    df: DataFrame, group_by: Sequence[str], score_column: str = SCORE
) -> DataFrame:
    """Count positives (``defaults``) and negatives (``sound``) per group and distinct score."""
    return (
        with_class_counts(df)
        .groupBy(*group_by, score_column)
        .agg(*_sum_columns(["defaults", "sound"]))
    )


def summarize_auc(
    counts_df: DataFrame,
    group_by: Sequence[str],
    score_column: str = SCORE,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n``, ``default_rate`` and ``auc`` per group, plus any additive aggregates in ``totals``.

    Concordant pairs are counted within each slice of the sorted scores, then across
    slices. The AUC is null if only one class is present.
    """
    totals = totals or {}
    sliced_df = with_slice_id(counts_df, group_by, [score_column]).repartitionById(
        shuffle_partitions(counts_df.sparkSession), SLICE
    )
    negatives_below = (
        _running_sum("sound", [SLICE, *group_by], score_column) - F.col("sound") / 2
    )
    slice_totals_df = (
        sliced_df.withColumn("pairs", F.col("defaults") * negatives_below)
        .groupBy(SLICE, *group_by)
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            *_sum_columns(["defaults", "sound", "pairs"]),
        )
    )
    negatives_in_prior_slices = (
        _running_sum("sound", group_by, SLICE) - F.col("sound")
    ).cast("double")
    group_totals_df = (
        slice_totals_df.withColumn(
            "pairs", F.col("pairs") + F.col("defaults") * negatives_in_prior_slices
        )
        .groupBy(*group_by)
        .agg(*_sum_columns(["defaults", "sound", "pairs", *totals]))
    )
    n = F.col("defaults") + F.col("sound")
    return group_totals_df.select(
        *group_by,
        n.alias("n"),
        F.try_divide("defaults", n).alias("default_rate"),
        F.try_divide("pairs", F.col("defaults").cast("double") * F.col("sound")).alias(
            "auc"
        ),
        *totals,
    )


def compute_auc_by_group(
    df: DataFrame, group_by: Sequence[str], totals: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the ``summarize_auc`` metrics from labelled, scored rows."""
    return summarize_auc(count_classes_by_score(df, group_by), group_by, totals=totals)


def compute_curve_points(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points per distinct score, flagging scores at or above that ``threshold``."""
    points_df = with_running_totals(
        count_classes_by_score(df, group_by),
        group_by,
        [F.desc(SCORE)],
        ["defaults", "sound"],
    ).withColumnsRenamed(
        {SCORE: "threshold", "running_defaults": "tp", "running_sound": "fp"}
    )
    n_flagged = F.col("tp") + F.col("fp")
    return points_df.withColumns(
        {
            "n_flagged": n_flagged,
            "precision": F.col("tp") / n_flagged,
            "recall": F.try_divide("tp", "total_defaults"),
            "fpr": F.try_divide("fp", "total_sound"),
        }
    )


def summarize_curve(
    points_df: DataFrame,
    group_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``compute_curve_points`` output into the ``summarize_auc`` metrics, ``average_precision`` and ``auc_std``.

    Average precision is the step-wise sum, without interpolation. ``auc_std`` is the standard error of
    DeLong et al. (1988), from the variance of each loan's placement value relative to the other class.
    """
    n_positives = F.sum("defaults")
    n_negatives = F.sum("sound")
    negatives_below = F.col("total_sound") - F.col("fp") + F.col("sound") / 2
    positives_above = F.col("tp") - F.col("defaults") / 2
    auc = F.try_divide(
        F.sum(F.col("defaults") * negatives_below),
        n_positives.cast("double") * n_negatives,
    )

    def compute_variance_term(count_column: str, placement: Column) -> Column:
        placement_variance = (
            F.try_divide(
                F.sum(F.col(count_column) * placement * placement), F.sum(count_column)
            )
            - auc * auc
        )
        return F.abs(placement_variance) / F.greatest(F.sum(count_column) - 1, F.lit(1))

    variance = compute_variance_term(
        "defaults", F.try_divide(negatives_below, "total_sound")
    ) + compute_variance_term("sound", F.try_divide(positives_above, "total_defaults"))
    return points_df.groupBy(*group_by).agg(
        (n_positives + n_negatives).alias("n"),
        F.try_divide(n_positives, n_positives + n_negatives).alias("default_rate"),
        auc.alias("auc"),
        F.sqrt(variance).alias("auc_std"),
        F.try_divide(F.sum(F.col("defaults") * F.col("precision")), n_positives).alias(
            "average_precision"
        ),
        *(total.alias(name) for name, total in (totals or {}).items()),
    )


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _running_sum(column: str, partition_by: Sequence[str], order: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(cumulative_window)
