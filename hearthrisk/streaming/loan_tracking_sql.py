"""DuckDB reference queries for the loan tracking tables after all input has been processed."""

from hearthrisk.plans.shared_sql import LATEST_LABELS, VALID_SCORES, risk_category

LATEST_SCORES = f"""
select loan_id, prediction_id, run_id, variant, default_probability, prediction_timestamp,
    {risk_category("p")} as risk_category,
    count(*) over loan as n_predictions, min(prediction_timestamp) over loan as first_scored_ts
from {VALID_SCORES} where loan_id is not null window loan as (partition by loan_id)
qualify row_number() over (partition by loan_id order by prediction_timestamp desc, prediction_id desc) = 1
"""

LABELLED_APPLICATIONS = """
select loan_id, application_id, received_ts, default_flag, reported_ts, coalesce(n_reports, 0) as n_reports,
    coalesce(n_flags = 2, false) as corrected
from (
    select * from applications where loan_id is not null
    qualify row_number() over (partition by loan_id order by received_ts desc, application_id desc) = 1
) left join (
    select loan_id, last(default_flag order by reported_ts, outcome_id) as default_flag,
        max(reported_ts) as reported_ts,
        count(distinct outcome_id) as n_reports, count(distinct default_flag) as n_flags
    from outcomes where default_flag in (0, 1) group by loan_id
) using (loan_id)
"""

DAILY_ERROR_COUNTS = f"""
select day, variant, count(*) filter (default_flag is null) as n_unlabelled,
    count(*) filter (default_flag = 0 and p <= 0.5) as tn, count(*) filter (default_flag = 0 and p > 0.5) as fp,
    count(*) filter (default_flag = 1 and p <= 0.5) as fn, count(*) filter (default_flag = 1 and p > 0.5) as tp,
    (tn + tp) / nullif(tn + fp + fn + tp, 0) as accuracy
from {VALID_SCORES} left join {LATEST_LABELS} using (loan_id) where variant is not null group by day, variant
"""
