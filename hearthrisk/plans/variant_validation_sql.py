"""DuckDB reference queries for validating the deployed variants.

Source rows must contain a ``variant``, a score ``p``, a label ``y`` and the loan attributes.
"""

from hearthrisk.plans.shared_sql import (
    ACCURACY,
    AUC,
    IS_PROBABILITY,
    LABELLED_LOANS,
    age_group,
    class_metrics,
    expand_template,
    unpivot,
    quintile,
    with_ranks,
    conditional_rate,
)

_SCORED_LOANS = f"""(
    select variant, default_probability as p, default_flag as y, state, loan_purpose, 2024 - birth_year as borrower_age,
        {quintile("book.loan_amount", LABELLED_LOANS)} as loan_amount_quintile
    from predictions join {LABELLED_LOANS} book using (loan_id)
    where variant is not null and {IS_PROBABILITY}
)"""
_CLASS_METRICS = ("precision", "recall", "f1")


def _decision_metrics(threshold: str) -> str:
    is_declined = f"p >= {threshold}"
    return f"""{conditional_rate("y = 1", is_declined)} as "precision", {conditional_rate(is_declined, "y = 1")} as recall,
        {conditional_rate(is_declined, "y = 0")} as false_positive_rate, {conditional_rate(f"not {is_declined}")} as approval_rate"""


def ranking_metrics_sql(source: str) -> str:
    return f"""
        select variant, count(*) as n, avg(y) as default_rate, {AUC} as auc,
            avg(precision_here) filter (y = 1) as average_precision
        from {with_ranks(source, "variant")} group by variant
    """


def confusion_matrix_sql(source: str) -> str:
    return f"""
        select variant, count(*) filter (y = 0 and p <= 0.5) as tn, count(*) filter (y = 0 and p > 0.5) as fp,
            count(*) filter (y = 1 and p <= 0.5) as fn, count(*) filter (y = 1 and p > 0.5) as tp
        from {source} group by variant
    """


def classification_report_sql(source: str) -> str:
    return f"""
        with classes as (
            select variant, '0' as row_label, {class_metrics(0)}, count(*) filter (y = 0) as support
            from {source} group by variant
            union all
            select variant, '1', {class_metrics(1)}, count(*) filter (y = 1) from {source} group by variant
        )
        from classes
        union all
        select variant, 'macro avg', {expand_template(_CLASS_METRICS, 'avg("@")')}, sum(support)::bigint
        from classes group by variant
        union all
        select variant, 'weighted avg', {expand_template(_CLASS_METRICS, 'sum("@" * support) / sum(support)')},
            sum(support)::bigint
        from classes group by variant
        union all
        select variant, 'accuracy', {ACCURACY}, {ACCURACY}, {ACCURACY}, count(*) from {source} group by variant
    """


def segment_stability_sql(source: str) -> str:
    segment_rows = unpivot(
        source, ("loan_amount_quintile", "state", "loan_purpose"), "variant, p, y"
    )
    return f"""
        select variant, name as segment, value as segment_value, count(*) as n, avg(y) as default_rate, {AUC} as auc
        from {with_ranks(segment_rows, "variant, name, value")}
        where value is not null group by variant, name, value having count(*) >= 30
    """


def age_group_risk_sql(source: str) -> str:
    return f"""
        select variant, {age_group("borrower_age")} as age_group, count(*) as n, avg(p) as avg_predicted,
            avg(y) as actual_rate
        from {source} where age_group is not null group by variant, age_group having count(*) >= 30
    """


def calibration_sql(source: str) -> str:
    return f"""
        select variant, bin, (bin - 1) * 0.1e0 as bin_lower, bin * 0.1e0 as bin_upper, count(*) as n,
            avg(p) as avg_predicted, avg(y) as actual_rate
        from (select *, unnest(range(1, 11))::int as bin from {source})
        where p > (bin - 1) * 0.1e0 and p <= bin * 0.1e0 group by variant, bin
    """


def threshold_sweep_sql(source: str) -> str:
    return f"""
        select variant, threshold, {_decision_metrics("threshold")}
        from (select *, unnest([0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0]) as threshold from {source})
        group by variant, threshold
    """


VARIANT_RANKING = ranking_metrics_sql(_SCORED_LOANS)
VARIANT_CONFUSION = confusion_matrix_sql(_SCORED_LOANS)
VARIANT_CLASS_REPORT = classification_report_sql(_SCORED_LOANS)
VARIANT_SEGMENTS = segment_stability_sql(_SCORED_LOANS)
VARIANT_AGE_RISK = age_group_risk_sql(_SCORED_LOANS)
VARIANT_CALIBRATION = calibration_sql(_SCORED_LOANS)
VARIANT_THRESHOLDS = threshold_sweep_sql(_SCORED_LOANS)

_CURVE = f"""(
    select distinct variant, p as threshold, (sum(y) over down)::bigint as tp, (sum(1 - y) over down)::bigint as fp,
        tp / nullif(sum(y) over whole, 0) as tpr, fp / nullif(sum(1 - y) over whole, 0) as fpr
    from {_SCORED_LOANS} window whole as (partition by variant), down as (partition by variant order by p desc)
)"""

ROC_POINTS = f"select * from {_CURVE}"

PRECISION_RECALL_POINTS = f"""
select variant, threshold, tp + fp as n_flagged, tp / (tp + fp) as "precision", tpr as recall from {_CURVE}
"""

VARIANT_STATUSES = f"""
select * exclude (false_positive_rate) from (
    select variant, count(*) as n, {AUC} as auc, if(auc > 0.7e0, 'PASSED', 'NEEDS REVIEW') as status,
        {_decision_metrics("0.3e0")}
    from {with_ranks(_SCORED_LOANS, "variant")} group by variant
)
"""

APPROVAL_BY_AGE = f"""
select variant, age_group, n, approval_rate, recall, false_positive_rate,
    approval_rate / nullif(max(approval_rate) over (partition by variant), 0) as impact_ratio
from (
    select variant, {age_group("borrower_age")} as age_group, count(*) as n, {_decision_metrics("0.3e0")}
    from {_SCORED_LOANS} where age_group is not null group by variant, age_group having count(*) >= 30
)
"""
