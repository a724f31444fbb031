"""Column expressions that map a loan's default probability to predictions, risk categories and review actions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthrisk import policy
from hearthrisk.functions.numbers import as_column, bucketize

LABEL = "default_flag"
SCORE = "default_probability"


def is_labelled(label_col: str = LABEL) -> Column:
    """Check whether the label is 1 (default) or 0 (non-default). Null and other codes count as unlabelled."""
    return F.col(label_col).isin(0, 1)


def is_probability(score: str = SCORE) -> Column:
    """Check whether a logged score is in [0, 1]. NaN fails because Spark orders it above every number."""
    return F.col(score).between(0.0, 1.0)


def predicts_default(score: Column | str = SCORE) -> Column:
    return as_column(score) > policy.PREDICTION_THRESHOLD


def risk_category(score: Column | str = SCORE) -> Column:
    return bucketize(score, policy.RISK_EDGES, policy.RISK_CATEGORIES)


def confidence(score: Column | str = SCORE) -> Column:
    """Return the probability of the predicted class."""
    return F.greatest(score, 1 - as_column(score))


def score_range_index(score: Column | str = SCORE) -> Column:
    """Return the index of the score's range in ``SCORE_RANGES``."""
    return bucketize(score, policy.SCORE_EDGES, range(len(policy.SCORE_RANGES)))


def decision_columns(score: Column | str = SCORE) -> dict[str, Column]:
    """Return the predicted class, risk category and confidence columns for a score."""
    return {
        "risk_prediction": predicts_default(score).cast("int"),
        "risk_category": risk_category(score),
        "confidence_score": confidence(score),
    }


def loan_id_or_placeholder(number: Column | str) -> Column:
    """Return ``loan_id``, falling back to ``loan_<number>`` if it is null."""
    return F.coalesce(
        "loan_id", F.concat(F.lit("loan_"), as_column(number).cast("string"))
    )


def review_actions(score: Column | str = SCORE) -> Column:
    """Return the comma-separated review actions that the credit policy requires for this score."""
    category = risk_category(score)
    return F.concat_ws(
        ",",
        F.when(category == "HIGH", "additional_documentation"),
        F.when(category == "VERY_HIGH", "review_before_approval"),
        F.when(
            as_column(score) > policy.ENHANCED_MONITORING_THRESHOLD,
            "enhanced_monitoring",
        ),
    )


def age_group(age: Column | str) -> Column:
    """Return the borrower's age group, or null for a missing or out-of-range age."""
    return bucketize(
        age, policy.AGE_EDGES, (None, *policy.AGE_GROUPS, None), right_closed=True
    )


def validation_verdict(auc: Column | str) -> Column:
    """Return ``PASSED`` if the AUC exceeds the minimum, otherwise ``NEEDS REVIEW`` (including for a null AUC)."""
    return F.when(as_column(auc) > policy.MIN_AUC, "PASSED").otherwise("NEEDS REVIEW")
