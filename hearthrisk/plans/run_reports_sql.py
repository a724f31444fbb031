"""DuckDB reference queries for the quality checks and reports on prediction runs."""

from hearthrisk.plans.shared_sql import (
    IS_PROBABILITY,
    risk_category,
    expand_template,
    finite_or_null,
    conditional_rate,
)

_FINITE_SCORES = (
    f"(select run_id, {finite_or_null('default_probability')} as p from predictions)"
)


def _rounded_percentage(numerator: str, denominator: str) -> str:
    """Return a percentage rounded half to even at two decimal places, using integer arithmetic."""
    quotient = f"(10000 * {numerator} // {denominator})"
    twice_remainder = f"(2 * (10000 * {numerator} % {denominator}))"
    return f"(({quotient} + ({twice_remainder} > {denominator} or ({twice_remainder} = {denominator} and {quotient} % 2 = 1))::int) / 100)"


def summary_sql(source: str, key: str) -> str:
    counts = expand_template(
        ("low", "medium", "high", "very_high"),
        f"count(*) filter (lower({risk_category('p')}) = '@') as n_@",
    )
    return f"""
        select {key}, count(*) as total_loans, count(*) filter (p >= 0.4e0) as high_risk_loans,
            avg(p) as average_default_probability, {counts}
        from {source} group by {key}
    """


def check_violations_sql(source: str, key: str) -> str:
    """Return a subquery that counts the violations of each of the five quality checks per group."""
    expected_shares = {"LOW": 0.4, "MEDIUM": 0.3, "HIGH": 0.2, "VERY_HIGH": 0.1}
    actual_shares = {
        category: conditional_rate(
            f"{risk_category('p')} = '{category}'", "p is not null"
        )
        for category in expected_shares
    }
    distribution_violations = " + ".join(
        f"(abs(coalesce({actual_shares[category]}, 0) - {expected_shares[category]}e0) >= 0.2e0)::bigint"
        for category in expected_shares
    )
    return f"""(
        select {key}, count(*) as total_predictions,
            count(*) filter (p < 0 or p > 1) as probability_range,
            count(*) filter (p is null) as missing_predictions,
            count(*) filter (p > 0.95e0) as extreme_probabilities,
            count(*) filter (greatest(p, 1 - p) < 0.6e0) as confidence_scores,
            {distribution_violations} as risk_distribution,
            if(probability_range + missing_predictions > 0, 'FAILED', 'PASSED') as overall_status
        from {source} group by {key}
    )"""


RUN_SUMMARIES = summary_sql(_FINITE_SCORES, "run_id")

_SCORES_WITHOUT_NAN = "(select run_id, if(isnan(default_probability), null, default_probability) as p from predictions)"

RUN_CHECKS = f"""
select run_id, check_name, total_predictions, n_bad,
    case when n_bad = 0 then 'PASSED' when check_name in ('probability_range', 'missing_predictions') then 'FAILED'
        else 'WARNING' end as status, overall_status
from {check_violations_sql(_SCORES_WITHOUT_NAN, "run_id")}
unpivot (n_bad for check_name in (
    probability_range, missing_predictions, extreme_probabilities, confidence_scores, risk_distribution
))
"""

RUN_REPORTS = f"""
select run_id, count(*) as total_loans, count(*) filter (p >= 0.4e0) as high_risk_loans,
    {_rounded_percentage("high_risk_loans", "total_loans")} as high_risk_percentage,
    avg(p) as mean_probability, stddev_samp(p) as std_probability, min(p) as min_probability, max(p) as max_probability,
    quantile_cont(p, 0.25) as p25, median(p) as median, {expand_template(("75", "90", "95"), "quantile_cont(p, 0.@) as p@")},
    avg(greatest(p, 1 - p)) as mean_confidence, count(*) filter (greatest(p, 1 - p) < 0.7e0) as low_confidence_count,
    count(*) filter (greatest(p, 1 - p) > 0.9e0) as high_confidence_count,
    trunc(count(*) * avg(p))::bigint as estimated_defaults
from {_FINITE_SCORES} group by run_id
"""

RUN_CATEGORIES = f"""
select run_id, {risk_category("p")} as risk_category, count(*) as n,
    {_rounded_percentage("count(*)", "max(total)")} as percentage, avg(p) as avg_probability
from (select *, count(*) over (partition by run_id) as total from {_FINITE_SCORES})
where p is not null group by run_id, risk_category
"""

PREDICTIONS_TO_REVIEW = f"""
select distinct prediction_id, run_id, loan_id, default_probability, {risk_category("default_probability")} as risk_category,
    if(default_probability < 0.6e0, 'additional_documentation', 'review_before_approval')
        || if(default_probability > 0.7e0, ',enhanced_monitoring', '') as actions
from predictions where {IS_PROBABILITY} and default_probability >= 0.4e0
"""
