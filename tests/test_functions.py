"""Tests for column expressions, using hand-computed values and bucket boundaries."""

import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hearthrisk.functions import risk
from hearthrisk.functions.routing import assign_variant
from hearthrisk.functions.times import to_utc_ntz
from hearthrisk.plans.preparation import loan_features
from hearthrisk.plans.scoring import assign_variants
from hearthrisk.sources.schemas import create_local_df
from hearthrisk.sources.tables import APPLICATIONS, LOANS
from tests.comparing import collect_rows
from tests.made_up import SAMPLE_LOAN, applications, write_table


def evaluate_expression(spark, expression, values):
    df = create_local_df(spark, [(value,) for value in values], "value double")
    return [row[0] for row in df.select(expression("value")).collect()]


def compute_loan_features(spark, folder, **overrides):
    write_table(folder, LOANS, [SAMPLE_LOAN | overrides])
    return collect_rows(loan_features(spark, str(folder)))[0]


def test_features_for_typical_loan(spark, tmp_path):
    assert compute_loan_features(spark, tmp_path) == {
        "loan_id": "L1",
        "debt_to_income_ratio": 0.3,
        "loan_to_value_ratio": 0.75,
        "credit_utilization": 0.25,
        "payment_to_income": 0.24,
        "borrower_age": 46,
        "property_age": 25,
        "combined_credit_score": 672.5,
        "zero_denominator": False,
    }


def test_missing_operands_and_zero_denominators_yield_null_ratios(spark, tmp_path):
    actual = compute_loan_features(
        spark,
        tmp_path,
        monthly_income=0.0,
        credit_limit=math.inf,
        primary_credit_score=math.nan,
    )
    assert (
        actual["debt_to_income_ratio"]
        is actual["payment_to_income"]
        is actual["credit_utilization"]
        is None
    )
    assert actual["combined_credit_score"] == 655
    assert actual["zero_denominator"]


def test_risk_category_lower_bound_is_inclusive(spark):
    actual = evaluate_expression(
        spark, risk.risk_category, [0.0, 0.1999, 0.2, 0.4, 0.6, 1.0, None]
    )
    assert actual == ["LOW", "LOW", "MEDIUM", "HIGH", "VERY_HIGH", "VERY_HIGH", None]


def test_age_group_upper_bound_is_inclusive(spark):
    actual = evaluate_expression(
        spark, risk.age_group, [0, 30, 31, 45, 60, 100, 101, None]
    )
    assert actual == [
        None,
        "Under 30",
        "30-45",
        "30-45",
        "45-60",
        "Over 60",
        None,
        None,
    ]


def test_enhanced_monitoring_is_added_only_above_threshold(spark):
    assert evaluate_expression(spark, risk.review_actions, [0.4, 0.7, 0.71]) == [
        "additional_documentation",
        "review_before_approval",
        "review_before_approval,enhanced_monitoring",
    ]


def test_to_utc_ntz_ignores_session_time_zone(spark):
    timestamp = F.lit("2024-11-03 06:30:00Z").cast("timestamp")
    assert spark.range(1).select(to_utc_ntz(timestamp)).first()[0] == datetime(
        2024, 11, 3, 6, 30
    )


def test_routing_follows_weights_and_only_reassigns_to_upweighted_variant(
    spark, tmp_path
):
    n = 3_000
    rows = [
        row | ({"loan_id": None} if index % 3 == 0 else {})
        for index, row in enumerate(applications(n))
    ]
    write_table(tmp_path, APPLICATIONS, rows)
    assignments = collect_rows(assign_variants(spark, str(tmp_path)))

    for column, canary_weight in (("variant_before", 1), ("variant_after", 3)):
        counts = Counter(row[column] for row in assignments)
        for variant, weight in {"blue": 6, "green": 3, "canary": canary_weight}.items():
            share = weight / (9 + canary_weight)
            assert counts[variant] / n == pytest.approx(
                share, abs=4 * math.sqrt(share * (1 - share) / n)
            )
    assert all(
        row["variant_after"] in (row["variant_before"], "canary") for row in assignments
    )


def test_resubmitted_loan_is_routed_to_same_variant(spark, tmp_path):
    write_table(
        tmp_path, APPLICATIONS, [row | {"loan_id": "again"} for row in applications(50)]
    )
    assert (
        assign_variants(spark, str(tmp_path))
        .select("variant_before", "variant_after")
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize("weights", [{"blue": 0}, {"blue": 1, "green": -1}])
def test_invalid_weights_are_rejected(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_variant(F.col("id"), weights)
