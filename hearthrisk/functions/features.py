"""Model features derived from raw loan fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import finite_or_null, safe_divide
from hearthrisk.policy import AGE_REFERENCE_YEAR

# Loan fields used directly as features.
DIRECT_FEATURES = (
    "loan_amount",
    "property_value",
    "monthly_income",
    "monthly_debt",
    "credit_score",
    "loan_term",
    "interest_rate",
    "down_payment",
)

# Source columns of the derived features: (numerator, denominator) per ratio, a year per age, and two credit scores.
RATIO_FEATURES = {
    "debt_to_income_ratio": ("monthly_debt", "monthly_income"),
    "loan_to_value_ratio": ("loan_amount", "property_value"),
    "credit_utilization": ("credit_used", "credit_limit"),
    "payment_to_income": ("monthly_payment", "monthly_income"),
}
AGE_FEATURES = {"borrower_age": "birth_year", "property_age": "year_built"}
CREDIT_SCORE_COLUMNS = ("primary_credit_score", "secondary_credit_score")

FEATURE_SOURCES = {
    **{name: (name,) for name in DIRECT_FEATURES},
    **RATIO_FEATURES,
    **{name: (year_col,) for name, year_col in AGE_FEATURES.items()},
    "combined_credit_score": CREDIT_SCORE_COLUMNS,
}
NUMERIC_FEATURES = tuple(FEATURE_SOURCES)


def age_from_year(year_col: str, reference_year: int = AGE_REFERENCE_YEAR) -> Column:
    return F.try_subtract(F.lit(reference_year), year_col)


def derived_features(reference_year: int = AGE_REFERENCE_YEAR) -> dict[str, Column]:
    """Return expressions for the four ratios, the two ages and the mean of the borrowers' credit scores."""
    primary, secondary = map(finite_or_null, CREDIT_SCORE_COLUMNS)
    return {
        **{name: safe_divide(*operands) for name, operands in RATIO_FEATURES.items()},
        **{
            name: age_from_year(year_col, reference_year)
            for name, year_col in AGE_FEATURES.items()
        },
        "combined_credit_score": F.coalesce(
            primary / 2 + secondary / 2, primary, secondary
        ),
    }


def numeric_features(reference_year: int = AGE_REFERENCE_YEAR) -> dict[str, Column]:
    """Return all 15 numeric features as doubles, with null for missing values."""
    return {
        **{name: finite_or_null(name) for name in DIRECT_FEATURES},
        **{
            name: value.cast("double")
            for name, value in derived_features(reference_year).items()
        },
    }


def is_missing_source_fields(feature: str, missing_fields_col: str) -> Column:
    """Check whether a feature or text field requires any of the missing fields. Either credit score is sufficient."""
    sources = FEATURE_SOURCES.get(feature, (feature,))
    missing_threshold = len(sources) if sources == CREDIT_SCORE_COLUMNS else 1
    return (
        F.array_size(F.array_intersect(missing_fields_col, F.lit(list(sources))))
        >= missing_threshold
    )


def has_zero_denominator() -> Column:
    """Check whether any ratio feature is null because its denominator is 0."""
    denominators = dict.fromkeys(
        denominator for _, denominator in RATIO_FEATURES.values()
    )
    return F.coalesce(F.lit(0.0).isin(*map(F.col, denominators)), F.lit(False))


def credit_extract_ratios() -> dict[str, Column]:
    """Return the ratio features for the credit extract, where income is annual."""
    return {
        "debt_to_income": safe_divide("total_debt", "income"),
        "loan_to_value": safe_divide("loan_amount", "property_value"),
        "credit_utilization": safe_divide("credit_card_balance", "credit_limit"),
        "payment_to_income": safe_divide("monthly_payment", F.col("income") / 12),
    }
