"""DuckDB SQL queries for saved model validation and the current model's holdout scores during retraining."""

from hearthrisk.plans import variant_validation_sql as figures
from hearthrisk.plans.model_validation_sql import prepared_loans_cte
from hearthrisk.plans.shared_sql import (
    AUC,
    LABELLED_LOANS,
    LATEST_LABELS,
    age_group,
    with_ranks,
    with_scores,
)


def _test_metrics_sql(model_name: str) -> str:
    return f"""(
        {prepared_loans_cte(model_name)}
        select '{model_name}' as model_name, n, auc,
            (select min(rate) / nullif(max(rate), 0) from (
                select {age_group("borrower_age")} as age_group, avg((p < 0.3e0)::int) as rate from prepared
                where age_group is not null group by age_group having count(*) >= 30
            )) as impact_ratio,
            (select min(auc) from ({figures.segment_stability_sql("prepared")})) as min_segment_auc
        from ({figures.ranking_metrics_sql("prepared")})
    )"""


REGISTERED_MODELS = f"""
select *, if(failed_checks = '', 'PASSED', 'NEEDS REVIEW') as verdict,
    if(failed_checks = '', count(*) over (partition by failed_checks order by model_name), null)::int as model_version,
    if(failed_checks = '', 'PendingManualApproval', null) as approval_status
from (
    select *, concat_ws(',', if(auc > 0.7e0, null, 'performance'), if(impact_ratio >= 0.8e0, null, 'bias'),
        if(min_segment_auc >= 0.5e0, null, 'stability')) as failed_checks
    from ({_test_metrics_sql("random_forest")} union all {_test_metrics_sql("gradient_boosting")})
)
"""

CURRENT_MODEL_HOLDOUT_SCORES = f"""
with labelled as materialized (
    from (
        from applications
        qualify row_number() over (partition by loan_id order by received_ts desc, application_id desc) = 1
    ) join {LATEST_LABELS} using (loan_id)
),
newest as materialized (
    from labelled
    qualify row_number() over (order by received_ts desc, application_id desc) <= (count(*) over () + 2) // 5
),
scores as materialized (
    select loan_id, application_id, default_flag, default_flag as y, p
    from {with_scores("newest", "application_id", "1", "gradient_boosting")}
)
select loan_id, application_id, default_flag, p as p_current,
    (select count(*) from (select loan_id from {LABELLED_LOANS} union select loan_id from labelled)) - count(*) over ()
        as n_train,
    (select {AUC} from {with_ranks("scores", "1")}) as auc_current
from scores
"""
