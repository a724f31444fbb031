"""DuckDB reference queries for the scoring jobs. Prediction timestamps are excluded."""

from hearthrisk.plans.run_reports_sql import check_violations_sql
from hearthrisk.plans.shared_sql import (
    VALID_LINES,
    PARSED_LINES,
    UNPACKED_REQUESTS,
    risk_category,
    prediction_columns,
    expand_template,
    with_scores,
)

_RANDOM_FOREST_SCORES = with_scores(
    "applications", "application_id", "batch_id", "random_forest"
)
_GRADIENT_BOOSTING_SCORES = with_scores(
    "applications", "application_id", "batch_id", "gradient_boosting"
)
_WARNINGS = ("extreme_probabilities", "confidence_scores", "risk_distribution")

APPLICATION_SCORES = f"""
select application_id, batch_id, coalesce(loan_id, 'loan_' || application_id) as loan_id, {prediction_columns()}
from {_GRADIENT_BOOSTING_SCORES}
"""

BATCH_VALIDATION_RESULTS = f"""
with scores as materialized {_RANDOM_FOREST_SCORES}
select figures.*, concat_ws(',', {expand_template(_WARNINGS, "if(@ > 0, '@', null)")}) as warnings, overall_status
from (
    select batch_id, count(*) as total_loans, count(*) filter (p >= 0.4e0) as high_risk_loans,
        avg(p) as mean_probability, median(p) as median_probability,
        trunc(count(*) * avg(p))::bigint as estimated_defaults
    from scores group by batch_id
) figures join {check_violations_sql("scores", "batch_id")} using (batch_id)
"""

LINE_SCORES = f"""
select line_id, file_name, line_no, 'scored' as status, coalesce(loan_id, 'loan_' || (line_no - 2)) as loan_id,
    {prediction_columns()}
from {with_scores(VALID_LINES, "line_id", "file_name", "random_forest")}
union all by name
select line_id, file_name, line_no, 'rejected' as status from {PARSED_LINES} where reason is not null
"""

CATEGORY_TRANSITIONS = f"""
with categories as (select unnest(['LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH']) as name),
pairs as (
    select name as forest_category, unnest((select list(name) from categories)) as boosted_category from categories
),
scores as (select f.p as forest, b.p as boosted from {_RANDOM_FOREST_SCORES} f join {_GRADIENT_BOOSTING_SCORES} b using (application_id))
select forest_category, boosted_category, count(forest) as n,
    n / (select nullif(count(*), 0) from applications) as share,
    avg(forest) as avg_forest, avg(boosted) as avg_boosted,
    count(*) filter ((forest >= 0.3e0) <> (boosted >= 0.3e0)) as n_decision_changed
from pairs left join scores on forest_category = {risk_category("forest")} and boosted_category = {risk_category("boosted")}
group by forest_category, boosted_category
"""

PARSED_REQUESTS = (
    f"select * exclude (received_ts, accept_type) from {UNPACKED_REQUESTS}"
)

RESPONSE_HEADERS = f"""
select request_id, status, if(status = 'ok', accept_type, null) as response_type,
    count(*) filter (status = 'ok') as n_predictions
from (
    select *,
        coalesce(error, if(accept_type in ('application/json', 'text/csv'), 'ok', 'unsupported_accept_type')) as status
    from {UNPACKED_REQUESTS}
) group by request_id, status, accept_type
"""
