"""DuckDB SQL queries for the monitoring tables. Alert message text is omitted."""

from hearthrisk.plans.shared_sql import (
    ACCURACY,
    AUC,
    DEDUPLICATED_INVOCATIONS,
    IS_PROBABILITY,
    LABELLED_SCORES,
    VALID_SCORES,
    age_group,
    class_metrics,
    expand_template,
    feature_values,
    unpivot,
    with_ranks,
)
from hearthrisk.sources.tables import TEXT_FIELDS

TREND = """100 * (value - previous_value) / nullif(previous_value, 0) as change_pct,
    case when change_pct >= 0 then 'up' when change_pct < 0 then 'down' end as trend"""
_SCORE_RANGE = expand_template("12345", "(p >= 0.@e0)::int", " + ")

PERFORMANCE_BY_DAY = f"""
select day, count(*) as n, {ACCURACY} as accuracy, {class_metrics()}, {AUC} as auc
from {with_ranks(LABELLED_SCORES, "day")} group by day
"""

PERFORMANCE_CHANGES = f"""
select day, name as metric, value, lag(value) over (partition by name order by day) as previous_value, {TREND}
from {unpivot(f"({PERFORMANCE_BY_DAY})", ("accuracy", "precision", "recall", "f1", "auc"), "day", '"@"')}
"""

_WEEKLY_WINDOWS = f"""(
    select ends.variant, ends.day, p, y from (select distinct variant, day from {LABELLED_SCORES}) ends
    join {LABELLED_SCORES} s on s.variant = ends.variant and s.day between ends.day - 6 and ends.day
)"""

EXACT_WEEKLY_AUC = f"""
select variant, day, count(*) filter (y = 1) as n_defaults, count(*) filter (y = 0) as n_sound,
    if(least(n_defaults, n_sound) >= 30, {AUC}, null) as auc
from {with_ranks(_WEEKLY_WINDOWS, "variant, day")} group by variant, day
"""

APPROVALS_BY_DAY = f"""
with applicants as (
    select loan_id, {age_group("2024 - birth_year")} as age_group from applications
    qualify row_number() over (partition by loan_id order by received_ts desc, application_id desc) = 1
)
select day, age_group, count(*) as n, avg((p < 0.3e0)::int) as approval_rate,
    approval_rate / nullif(max(approval_rate) over (partition by day), 0) as impact_ratio,
    impact_ratio < 0.8e0 as adverse_impact
from {VALID_SCORES} join applicants using (loan_id)
where age_group is not null group by day, age_group having n >= 30
"""

OUTCOMES_BY_VINTAGE = """
with applied as (
    select loan_id, received_ts::date as day, date_trunc('week', day)::date as week from applications
    where loan_id is not null
    qualify row_number() over (partition by loan_id order by received_ts desc, application_id desc) = 1
),
reported as (
    select week, (greatest(reported_ts::date - day, 0) // 30)::int as period, default_flag
    from applied join outcomes using (loan_id) where default_flag in (0, 1)
    qualify row_number() over (partition by loan_id order by reported_ts desc, outcome_id desc) = 1
)
select ends.week, ends.period, (select count(*) from applied where week = ends.week) as n_loans, count(*) as n_reported,
    count(*) filter (default_flag = 1) as n_defaults, avg(default_flag) as default_rate
from (select distinct week, period from reported) ends join reported r on r.week = ends.week and r.period <= ends.period
group by ends.week, ends.period
"""

VOLUME_BY_DAY = f"""
select day, count(*) as calls, coalesce(sum(record_count) filter (not failed), 0)::bigint as total_predictions,
    avg(latency) as avg_processing_ms, avg(failed::int) as error_rate, count(*) / 1440 as throughput
from {DEDUPLICATED_INVOCATIONS} group by day
"""

VARIANT_COMPARISON = f"""
select variant, coalesce(n_predictions, 0) as n_predictions, avg_probability, coalesce(n_labelled, 0) as n_labelled,
    default_rate, auc, coalesce(calls, 0) as calls, avg_latency_ms, error_rate
from (select variant from predictions union select variant from invocations)
left join (
    select variant, count(*) as n_predictions, avg(p) as avg_probability from {VALID_SCORES} group by variant
) using (variant)
left join (
    select variant, count(*) as n_labelled, avg(y) as default_rate, {AUC} as auc
    from {with_ranks(LABELLED_SCORES, "variant")} group by variant
) using (variant)
left join (
    select variant, count(*) as calls, avg(latency) as avg_latency_ms, avg(failed::int) as error_rate
    from {DEDUPLICATED_INVOCATIONS} group by variant
) using (variant)
where variant is not null
"""


def mean_drift_sql(period_expr: str) -> str:
    return f"""
        select day, name as feature, n, baseline_mean, current_mean,
            abs(current_mean - baseline_mean) / nullif(abs(baseline_mean), 0) as drift,
            case when drift > 0.05e0 then 'critical' when drift > 0.03e0 then 'warning'
                when drift is null then 'unknown' else 'normal' end as status
        from (
            select day, name, count(value) as n, avg(value) as current_mean
            from {feature_values("applications", f"{period_expr} as day")} group by day, name
        ) left join (select name, avg(value) as baseline_mean from {feature_values("loans")} group by name) using (name)
    """


MEAN_DRIFT = f"select * exclude (day, n) from ({mean_drift_sql('1')})"

KS_STATISTICS = f"""
with pooled as (from {feature_values("loans", "1 as old")} union all from {feature_values("applications", "0 as old")}),
gaps as (
    select name, old, abs(sum(old) over up / nullif(sum(old) over whole, 0)
        - sum(1 - old) over up / nullif(sum(1 - old) over whole, 0)) as gap
    from pooled where value is not null window whole as (partition by name), up as (partition by name order by value)
)
select name as feature, count(*) filter (old = 1) as n_baseline, count(*) filter (old = 0) as n_current, max(gap) as ks,
    1.358e0 * sqrt((n_baseline + n_current) / nullif(n_baseline * n_current, 0)) as critical_value,
    ks > critical_value as significant
from (select distinct name from pooled) left join gaps using (name) group by name
"""

CHI_SQUARE_STATISTICS = f"""
with pooled as (
    from {unpivot("loans", TEXT_FIELDS, "1 as old", "coalesce(@, 'Unknown')")}
    union all from {unpivot("applications", TEXT_FIELDS, "0 as old", "coalesce(@, 'Unknown')")}
),
cells as (
    select name, sum(old) as a, sum(1 - old) as b, count(*) * max(old_share) as expected_a,
        count(*) * max(1 - old_share) as expected_b
    from (select *, avg(old) over (partition by name) as old_share from pooled) group by name, value
)
select name as feature, count(*) as n_categories, count(*) filter (a = 0) as n_new,
    sum((a - expected_a) ^ 2 / nullif(expected_a, 0) + (b - expected_b) ^ 2 / nullif(expected_b, 0)) as chi_square
from cells group by name
"""

RECENT_SCORE_DISTRIBUTION = f"""
with scores as (
    select {_SCORE_RANGE} as bin, epoch_us(max(prediction_timestamp) over ()) - epoch_us(prediction_timestamp) as age
    from {VALID_SCORES}
),
cells as (
    select *, unnest(range(6)) as bin,
        unnest(['0.0-0.1', '0.1-0.2', '0.2-0.3', '0.3-0.4', '0.4-0.5', '0.5+']) as score_range
    from (values ('1d', 1), ('7d', 7), ('30d', 30), ('all', null)) ranges(time_range, span)
)
select time_range, score_range, count(age) as n,
    100 * n / nullif(sum(n) over (partition by time_range), 0) as percentage
from cells left join scores on cells.bin = scores.bin and (span is null or age < span * 86400000000)
group by time_range, score_range
"""

WEEKLY_SCORE_SHIFT = f"""
with scores as (select variant, day, {_SCORE_RANGE} as bin from {VALID_SCORES} where variant is not null),
cells as (
    select c.variant, c.day, count(*) filter (s.day = c.day) as today, count(*) filter (s.day < c.day) as earlier
    from (select *, unnest(range(6)) as bin from (select distinct variant, day from scores)) c
    left join scores s on s.variant = c.variant and s.bin = c.bin and s.day between c.day - 7 and c.day
    group by c.variant, c.day, c.bin
),
shares as (
    select *, (today + 0.5e0) / (sum(today) over whole + 3) as a, (earlier + 0.5e0) / (sum(earlier) over whole + 3) as b
    from cells window whole as (partition by variant, day)
)
select variant, day, sum(today)::bigint as n, sum(earlier)::bigint as n_reference,
    if(n_reference > 0, sum((a - b) * ln(a / b)), null) as psi
from shares group by variant, day
"""

RAISED_ALERTS = f"""
select day, kind, subject, severity,
    case severity when 'high' then 'error' when 'medium' then 'warning' else 'success' end as alert_type, value
from (
    select day, 'drift' as kind, feature as subject, if(drift > 0.05e0, 'high', 'medium') as severity, drift as value
    from ({mean_drift_sql("received_ts::date")}) where drift > 0.03e0
    union all
    select day, 'performance', 'auc', 'high', auc from ({PERFORMANCE_BY_DAY}) where auc <= 0.7e0
    union all
    select day, 'system', 'error_rate', 'high', error_rate from ({VOLUME_BY_DAY}) where error_rate > 0.01e0
    union all
    select day, 'run', run_id, if(unusable > 0, 'high', 'low'), unusable from (
        select run_id, max(prediction_timestamp)::date as day,
            count(*) filter ({IS_PROBABILITY} is not true) as unusable
        from predictions group by run_id
    )
)
"""

HEALTH_BY_AREA = f"""
with days as (
    select received_ts::date as day from applications
    union select prediction_timestamp::date from predictions
    union select invoked_ts::date from invocations
),
cells as (
    select day, unnest(['performance', 'drift', 'run', 'system']) as kind,
        unnest(['model_performance', 'data_quality', 'data_quality', 'system_health']) as area
    from days
)
select day, area, count(*) filter (severity = 'high') as n_high, count(*) filter (severity = 'medium') as n_medium,
    case when n_high > 0 then 'critical' when n_medium > 0 then 'warning' else 'normal' end as status
from cells left join ({RAISED_ALERTS}) using (day, kind) group by day, area
"""
