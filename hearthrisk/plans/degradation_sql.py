"""DuckDB SQL equivalent of the degradation alerts, excluding the message text."""

from hearthrisk.plans.data_quality_sql import DAILY_VIOLATIONS
from hearthrisk.plans.monitoring_sql import (
    APPROVALS_BY_DAY,
    PERFORMANCE_BY_DAY,
    WEEKLY_SCORE_SHIFT,
)

DEGRADATION_ALERTS = f"""
with measured as materialized (select day, auc from ({PERFORMANCE_BY_DAY}) where auc is not null and n >= 30)
select today.day, 'auc_drop' as kind, 'auc' as subject, 'high' as severity, avg(earlier.auc) - today.auc as value
from measured today join measured earlier on earlier.day between today.day - 7 and today.day - 1
group by today.day, today.auc having value > 0.05e0
union all
select day, 'score_shift', variant, 'medium', psi from ({WEEKLY_SCORE_SHIFT})
where psi > 0.25e0 and n >= 30 and n_reference >= 30
union all
select day, 'baseline_violation', column_name || ':' || constraint_name, 'medium', n_bad / n_rows
from ({DAILY_VIOLATIONS}) where violated
union all
select day, 'adverse_impact', age_group, 'high', impact_ratio from ({APPROVALS_BY_DAY}) where adverse_impact
"""
