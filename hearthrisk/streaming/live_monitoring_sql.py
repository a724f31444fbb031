"""DuckDB reference queries for the live monitoring tables after all input has been processed."""

from hearthrisk.plans.monitoring_sql import mean_drift_sql
from hearthrisk.plans.shared_sql import DEDUPLICATED_INVOCATIONS

ENDPOINT_WINDOWS = f"""
select time_bucket(interval 5 minutes, invoked_ts) as window_start, coalesce(variant, 'unknown') as variant,
    count(*) as calls, count(*) filter (failed) as errors,
    avg(latency) as avg_latency_ms, max(latency) as max_latency_ms,
    count(*) filter (logged_ts > invoked_ts + interval 10 minutes) as n_late
from {DEDUPLICATED_INVOCATIONS} group by 1, 2
"""

ALARM_EPISODES = f"""
with alarms as (
    select date_trunc('hour', invoked_ts) as start, count(*) as calls, count(*) filter (failed) as errors
    from {DEDUPLICATED_INVOCATIONS} where status_code is not null group by start having 20 * errors > calls
)
select min(start) as alarm_start, max(start) + interval 1 hour as alarm_end, count(*)::int as n_hours,
    sum(calls)::bigint as calls, sum(errors)::bigint as errors, max(alarms.errors / alarms.calls) as peak_error_rate
from (select *, start - to_hours(row_number() over (order by start)) as episode from alarms) alarms group by episode
"""

DAILY_DRIFT = mean_drift_sql("received_ts::date")
