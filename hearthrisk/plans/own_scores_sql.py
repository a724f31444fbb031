"""DuckDB SQL query for the daily overview of predictions generated by the scoring pipeline."""

from hearthrisk.plans.run_reports_sql import check_violations_sql
from hearthrisk.plans.shared_sql import (
    ACCURACY,
    AUC,
    LATEST_LABELS,
    REQUEST_LOANS,
    class_metrics,
    with_ranks,
    with_scores,
)

_LABELLED = (
    f"(select day, p, default_flag as y from log join {LATEST_LABELS} using (loan_id))"
)

DAILY_OVERVIEW = f"""
with log as materialized (
    select batch_id as run_id, coalesce(loan_id, 'loan_' || application_id) as loan_id, received_ts::date as day, p
    from {with_scores("applications", "application_id", "batch_id", "gradient_boosting")}
    union all
    select strftime(received_ts, 'endpoint-%Y%m%d'), coalesce(loan_id, 'loan_' || pos), received_ts::date, p
    from {with_scores(REQUEST_LOANS, "request_id || '/' || pos", "request_id", "gradient_boosting")}
),
activity as (
    select day, count(p) as n_predictions, avg(p) as mean_probability, count(*) filter (p >= 0.4e0) as high_risk_loans,
        count(distinct run_id) as n_runs,
        count(distinct run_id) filter (extreme_probabilities + confidence_scores + risk_distribution > 0)
            as n_runs_warned,
        count(distinct run_id) filter (overall_status = 'FAILED') as n_runs_failed
    from log join {check_violations_sql("log", "run_id")} using (run_id) group by day
),
performance as (
    select day, count(*) as n_labelled, {ACCURACY} as accuracy, {class_metrics()}, {AUC} as auc
    from {with_ranks(_LABELLED, "day")} group by day
)
select * replace (coalesce(n_labelled, 0) as n_labelled) from activity left join performance using (day)
"""
