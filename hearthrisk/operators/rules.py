"""Row-level data quality rules for incoming loan records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearthrisk.functions.numbers import finite_or_null
from hearthrisk.policy import AGE_REFERENCE_YEAR


@dataclass(frozen=True)
class ValidationRule:
    """A validation rule for one column. ``required`` fails on missing values; all other rules skip them.

    ``unique`` fails every duplicate except the row with the smallest id. The remaining rules fail
    where the ``holds`` predicate is false.
    """

    kind: str
    column: str
    holds: Callable[[Column], Column] | None = None

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.column}"


CREDIT_SCORE_RANGE = (300, 850)
OCCUPANCY_TYPES = ("owner", "second_home", "investor")

LOAN_RULES = (
    *(
        ValidationRule("required", name)
        for name in ("loan_id", "loan_amount", "property_value", "monthly_income")
    ),
    ValidationRule("unique", "loan_id"),
    *(
        ValidationRule("positive", name, lambda amount: amount > 0)
        for name in (
            "loan_amount",
            "property_value",
            "monthly_income",
            "credit_limit",
            "loan_term",
        )
    ),
    *(
        ValidationRule("range", name, lambda score: score.between(*CREDIT_SCORE_RANGE))
        for name in ("credit_score", "primary_credit_score", "secondary_credit_score")
    ),
    *(
        ValidationRule("range", name, lambda year: year <= AGE_REFERENCE_YEAR)
        for name in ("birth_year", "year_built")
    ),
    ValidationRule(
        "in_set", "occupancy_type", lambda occupancy: occupancy.isin(*OCCUPANCY_TYPES)
    ),
)


def with_failed_rules(
    df: DataFrame, id_column: str, rules: Sequence[ValidationRule] = LOAN_RULES
) -> DataFrame:
    """Add ``failed_rules``, the labels of the rules that each row violates."""
    flagged_df, failure_labels = df, []
    for rule in rules:
        is_present = _is_present(df, rule.column)
        if rule.kind == "required":
            is_invalid = ~is_present
        elif rule.kind == "unique":
            # Join the first occurrences back on row id to avoid skew from heavily duplicated values.
            first_ids_df = (
                df.filter(is_present)
                .groupBy(rule.column)
                .agg(F.min(id_column).alias(id_column))
            )
            flagged_df = flagged_df.join(
                first_ids_df.select(
                    id_column, F.lit(True).alias(f"_first_{rule.column}")
                ),
                id_column,
                "left",
            )
            is_invalid = is_present & F.isnull(f"_first_{rule.column}")
        else:
            is_invalid = is_present & ~rule.holds(F.col(rule.column))
        failure_labels.append(F.when(is_invalid, rule.label))
    return flagged_df.select(
        *df.columns, F.array_compact(F.array(*failure_labels)).alias("failed_rules")
    )


def build_rule_report(
    validated_df: DataFrame, rules: Sequence[ValidationRule] = LOAN_RULES
) -> DataFrame:
    """Count the checked and failed rows for each rule."""
    rule_stats = [
        F.struct(
            F.lit(rule.kind).alias("rule"),
            F.lit(rule.column).alias("column_name"),
            F.count_if(
                F.lit(rule.kind == "required") | _is_present(validated_df, rule.column)
            ).alias("n_checked"),
            F.count_if(F.array_contains("failed_rules", rule.label)).alias("n_failed"),
        )
        for rule in rules
    ]
    report_df = validated_df.agg(F.array(*rule_stats).alias("rules")).select(
        F.inline("rules")
    )
    return report_df.withColumn("passed", F.col("n_failed") == 0)


def _is_present(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, StringType):
        return F.isnotnull(column) & (F.trim(column) != "")
    return finite_or_null(column).isNotNull()
