"""Aggregations across many columns.

The columns are unpivoted first. A single aggregation with a hundred buffers compiles to a method
too long for the JVM to optimise, and runs many times slower than a narrow one over more rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from hearthrisk.functions.numbers import finite_or_null
from hearthrisk.sources.schemas import create_local_df


def split_columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric column names and the string column names."""
    return (
        [field.name for field in df.schema if isinstance(field.dataType, NumericType)],
        [field.name for field in df.schema if isinstance(field.dataType, StringType)],
    )


def with_finite_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: finite_or_null(name) for name in columns})


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` per ``column_name`` and ``value``, including nulls. The columns must share a type."""
    if columns:
        long_df = df.unpivot(list(group_by), list(columns), "column_name", "value")
    else:
        long_df = df.limit(0).select(
            *group_by, F.lit("").alias("column_name"), F.lit("").alias("value")
        )
    return long_df.groupBy(*group_by, "column_name", "value").agg(
        F.count("*").alias("n")
    )


def compute_column_moments(df: DataFrame, *, sample: bool = False) -> DataFrame:
    """Return one row of counts per numeric or string column, with mean, std, min and max for numeric ones.

    Null, NaN and infinite values count as missing. ``std`` is the population standard deviation unless ``sample`` is set.
    """
    numeric_columns, string_columns = split_columns_by_type(df)
    # Strings are only checked for nulls, so any numeric placeholder works.
    doubles_df = df.selectExpr(
        *(f"double(`{name}`) as `{name}`" for name in numeric_columns),
        *(f"if(`{name}` is null, null, 0d) as `{name}`" for name in string_columns),
    )
    agg_funcs = {
        "mean": F.avg,
        "std": F.stddev_samp if sample else F.stddev_pop,
        "min": F.min,
        "max": F.max,
    }
    is_numeric = F.col("position") < len(numeric_columns)
    # Grouping by column position is far cheaper than grouping by column name.
    moments_df = (
        doubles_df.select(F.posexplode(F.array("*")).alias("position", "value"))
        .withColumn("value", finite_or_null("value"))
        .groupBy("position")
        .agg(
            F.count("value").alias("n_present"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            *(
                F.when(is_numeric, agg_func("value")).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
        )
        .withColumn("column_name", F.get(F.lit(doubles_df.columns), "position"))
        .drop("position")
    )
    return ensure_row_per_column(
        moments_df, doubles_df.columns, counts=["n_present", "n_missing"]
    )


def ensure_row_per_column(
    stats_df: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Return a statistics row for every ``column_name``, even for an empty table, filling null ``counts`` with 0."""
    names_df = create_local_df(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, list(counts))
