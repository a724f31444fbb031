"""Running totals over arbitrarily large groups.

Spark processes each window partition in a single task. To avoid skew, rows are first range
partitioned into equally sized slices, regardless of the distribution of groups and values. Each
window then covers either a single slice or one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import zero_if_null
from hearthrisk.sources.storage import checkpoint

SLICE = "_slice"


def with_slice_id(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range partition the rows and add the partition id as the slice id. Rows with equal sort keys share a slice.

    The partition boundaries are sampled, so the result must be read only once or checkpointed.
    """
    # Pre-sorting by one key is cheap and leaves long sorted runs for the windows' more expensive multi-key sort.
    partitioned_df = df.repartitionByRange(*group_columns, *order).sortWithinPartitions(
        *order
    )
    return partitioned_df.withColumn(SLICE, F.spark_partition_id())


def with_running_totals(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum including the current row, and the group's ``total_<column>``.

    Rows must be unique on ``group_columns`` and ``order``, so aggregate ties first.
    """
    sliced_df = checkpoint(with_slice_id(df, group_columns, order))
    slice_window = Window.partitionBy(*group_columns).orderBy(SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Seed each slice with an offset row that holds the sum of the preceding slices.
    offsets_df = (
        sliced_df.groupBy(*group_columns, SLICE)
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .withColumns(
            {
                "_opening": F.lit(True),
                **{
                    name: zero_if_null(F.sum(name).over(preceding_window))
                    for name in value_columns
                },
                **{
                    f"total_{name}": F.sum(name).over(group_window)
                    for name in value_columns
                },
            }
        )
    )
    running_window = (
        Window.partitionBy(SLICE, *group_columns)
        .orderBy(F.desc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(max(sliced_df.rdd.getNumPartitions(), 1), SLICE)
        .withColumns(
            {
                **{
                    f"running_{name}": F.sum(name).over(running_window)
                    for name in value_columns
                },
                **{
                    f"total_{name}": F.first(f"total_{name}").over(running_window)
                    for name in value_columns
                },
            }
        )
        .filter(F.isnull("_opening"))
        .drop(SLICE, "_opening")
    )
