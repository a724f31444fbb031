"""Column profiling. Null, NaN and infinite values count as missing; strings are not normalised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import zero_if_null
from hearthrisk.operators.columns import (
    compute_column_moments,
    split_columns_by_type,
    ensure_row_per_column,
    value_counts,
    with_finite_numbers,
)
from hearthrisk.operators.imputation import most_frequent_value
from hearthrisk.operators.quantiles import QUARTILES, collect_quantiles
from hearthrisk.session import coalesce_for_sketches
from hearthrisk.sources.schemas import create_local_df

# Sketch sizes: rank error within 0.1%, and distinct counts with a standard error below 1%.
_RANK_ACCURACY = 1_000
_DISTINCT_BITS = 14


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute missing and distinct counts, plus moments and quartiles of numeric columns and modes of string columns."""
    numeric_columns, string_columns = split_columns_by_type(df)
    clean_df = with_finite_numbers(df, numeric_columns)
    quartiles_df = create_local_df(
        df.sparkSession,
        [
            (name, *quartiles)
            for name, quartiles in collect_quantiles(
                clean_df, numeric_columns, QUARTILES
            ).items()
        ],
        "column_name string, q1 double, median double, q3 double",
    )
    distinct_count = F.count("*").alias("n_distinct")
    mode_aggs = most_frequent_value().alias("top_value"), F.max("n").alias("top_count")
    numeric_stats_df = (
        value_counts(clean_df, numeric_columns)
        .dropna()
        .groupBy("column_name")
        .agg(distinct_count)
    )
    string_stats_df = (
        value_counts(clean_df, string_columns)
        .dropna()
        .groupBy("column_name")
        .agg(distinct_count, *mode_aggs)
    )
    return (
        compute_column_moments(df, sample=True)
        .join(quartiles_df, "column_name", "left")
        .join(
            string_stats_df.unionByName(numeric_stats_df, allowMissingColumns=True),
            "column_name",
            "left",
        )
        .select(
            "column_name",
            F.when(F.col("column_name").isin(string_columns), "text")
            .otherwise("number")
            .alias("kind"),
            F.expr("n_present + n_missing as n_rows"),
            "n_missing",
            zero_if_null("n_distinct").alias("n_distinct"),
            *(
                "mean",
                "std",
                "min",
                "max",
                "q1",
                "median",
                "q3",
                "top_value",
                "top_count",
            ),
        )
    )


def compute_approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact missing counts with approximate distinct counts and quartiles in one scan, shuffling only sketches."""
    numeric_columns, string_columns = split_columns_by_type(df)
    # Adding 0 normalises -0.0 to 0.0.
    stack_args = [f"'{name}', `{name}` + 0d, string(null)" for name in numeric_columns]
    stack_args += [f"'{name}', double(null), `{name}`" for name in string_columns]
    long_df = with_finite_numbers(
        coalesce_for_sketches(df), numeric_columns
    ).selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) as (column_name, number, text)"
    )
    is_present = F.isnotnull("number") | F.isnotnull("text")
    # Hashing lets the HLL sketch count doubles and empty strings.
    hll_sketch = F.hll_sketch_agg(
        F.when(is_present, F.xxhash64("number", "text")), _DISTINCT_BITS
    )
    quartiles = F.percentile_approx(
        "number", [float(level) for level in QUARTILES.fractions], _RANK_ACCURACY
    )
    profile_df = long_df.groupBy("column_name").agg(
        F.count_if(is_present).alias("n_present"),
        F.count_if(~is_present).alias("n_missing"),
        F.hll_sketch_estimate(hll_sketch).alias("n_distinct"),
        *(
            F.get(quartiles, index).alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ),
    )
    return ensure_row_per_column(
        profile_df,
        numeric_columns + string_columns,
        counts=["n_present", "n_missing", "n_distinct"],
    )
