"""Missing value imputation: the median for numeric columns and the mode for string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.operators.columns import value_counts
from hearthrisk.operators.joins import LookupTable, join_lookup
from hearthrisk.operators.quantiles import (
    MEDIAN,
    collect_quantiles,
    compute_quantiles_by_key,
)
from hearthrisk.sources.storage import checkpoint


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each double column's exact median, or None if it has no non-null values."""
    return {
        name: median
        for name, (median,) in collect_quantiles(df, columns, MEDIAN).items()
    }


def most_frequent_value() -> Column:
    """Return an aggregate expression for the mode of ``value_counts`` output. Ties go to the first in code point order."""
    return F.min(F.struct(-F.col("n"), "value"))["value"]


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's ``most_frequent_value``, or None if it has no non-null values."""
    mode_rows = (
        value_counts(df, columns)
        .dropna()
        .groupBy("column_name")
        .agg(most_frequent_value())
        .collect()
    )
    return {**dict.fromkeys(columns), **dict(mode_rows)}


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Fill missing values in each column, skipping columns whose fill value is None."""
    return df.fillna(
        {name: value for name, value in fill_values.items() if value is not None}
    )


def fill_with_group_medians(
    df: DataFrame, columns: Sequence[str], group_key: str | None = None
) -> DataFrame:
    """Fill missing values with the exact group median, or the global median if ``group_key`` is None.

    Exact medians take several passes, so the columns are checkpointed to avoid rereading the source.
    """
    if group_key is None:
        return fill_missing(
            df, compute_medians(checkpoint(df.select(*columns)), columns)
        )
    checkpointed_df = checkpoint(df.select(group_key, *columns))
    group_quantiles = compute_quantiles_by_key(
        checkpointed_df, group_key, columns, MEDIAN
    )
    group_medians = LookupTable(
        group_quantiles.rows.select(
            group_key, F.flatten("quantiles").alias("_medians")
        ),
        group_key,
        group_quantiles.size,
    )
    fill_exprs = {
        name: F.expr(f"coalesce(`{name}`, get(_medians, {index}))")
        for index, name in enumerate(columns)
    }
    return (
        join_lookup(df, group_medians, checkpointed_df)
        .withColumns(fill_exprs)
        .drop("_medians")
    )
