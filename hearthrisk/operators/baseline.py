"""Profile training data as a monitoring baseline and validate new data against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearthrisk.functions.numbers import (
    bucketize,
    finite_or_null,
    zero_if_null,
    sum_where,
)
from hearthrisk.operators.columns import (
    compute_column_moments,
    split_columns_by_type,
    value_counts,
)

CONSTRAINT_SCHEMA = "column_name string, constraint_name string, max_missing_share double, allowed_value string"


def compute_baseline_statistics(df: DataFrame) -> DataFrame:
    """Compute the data type, completeness, moments and non-negativity of each column."""
    _, string_cols = split_columns_by_type(df)
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    is_string = F.col("column_name").isin(string_cols)
    is_integer = F.col("column_name").isin(integer_cols)
    return compute_column_moments(df).select(
        "column_name",
        F.when(is_string, "string")
        .when(is_integer, "integral")
        .otherwise("fractional")
        .alias("data_type"),
        "n_present",
        "n_missing",
        F.expr("try_divide(n_present, n_present + n_missing) as completeness"),
        *("mean", "std", "min", "max"),
        F.when(~is_string, zero_if_null("min") >= 0).alias("non_negative"),
    )


def suggest_constraints(df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Infer baseline constraints, returning one row per column and constraint plus one per allowed string value.

    Storing allowed values as rows supports columns of any cardinality.
    """
    constraint_names = F.array(
        F.lit("completeness"),
        F.when(F.col("non_negative"), "non_negative"),
        F.when(F.col("data_type") == "string", "allowed_values"),
    )
    missing_share = F.expr(
        "if(constraint_name = 'completeness', try_divide(n_missing, n_present + n_missing), null)"
    )
    rules = statistics.withColumn(
        "constraint_name", F.explode(F.array_compact(constraint_names))
    ).select("column_name", "constraint_name", missing_share.alias("max_missing_share"))
    allowed_values = (
        value_counts(df, split_columns_by_type(df)[1])
        .dropna()
        .selectExpr(
            "column_name",
            "'allowed_values' as constraint_name",
            "value as allowed_value",
        )
    )
    return rules.unionByName(allowed_values, allowMissingColumns=True)


def with_allowed_values(statistics: DataFrame, constraints: DataFrame) -> DataFrame:
    """Add each string column's distinct values to the statistics as a sorted list for reporting."""
    allowed_values = (
        constraints.filter(F.col("constraint_name") == "allowed_values")
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("allowed_value")).alias("allowed_values"))
    )
    return statistics.join(allowed_values, "column_name", "left")


def check_constraints(
    df: DataFrame, constraints: DataFrame, period_col: str
) -> DataFrame:
    """Count the failing rows for each period and constraint, and flag whether the constraint is ``violated``.

    Constraints depend only on a number's sign, so replacing numbers with their signs lets a single
    value count cover every constraint.
    """
    numeric_cols, string_cols = split_columns_by_type(df.drop(period_col))
    sign_encoded = df.withColumns(
        {
            name: bucketize(finite_or_null(name), [0], ["-", "+"])
            for name in numeric_cols
        }
    )
    allowed_values = constraints.selectExpr(
        "column_name", "allowed_value as value", "true as allowed"
    )
    rules = constraints.filter(F.isnull("allowed_value"))
    constraint_name = F.col("constraint_name")
    is_violation = (
        F.when(constraint_name == "completeness", F.isnull("value"))
        .when(constraint_name == "non_negative", F.col("value") == "-")
        .otherwise(F.isnotnull("value") & F.isnull("allowed"))
    )
    return (
        value_counts(sign_encoded, numeric_cols + string_cols, [period_col])
        .join(allowed_values, ["column_name", "value"], "left")
        # Safe to broadcast: there are at most three rules per column.
        .join(F.broadcast(rules), "column_name")
        .groupBy(period_col, "column_name", "constraint_name", "max_missing_share")
        .agg(F.sum("n").alias("n_rows"), sum_where(is_violation, "n").alias("n_bad"))
        .withColumn(
            "violated",
            F.col("n_bad") / F.col("n_rows") > zero_if_null("max_missing_share"),
        )
        .drop("max_missing_share")
    )
