"""DuckDB reference queries for the release tables after all input has been processed.

The notifications' ``message`` column is omitted.
"""


def _state_changes(event_type: str) -> str:
    return f"""(
        select distinct event_id, event_ts,
            event ->> '$.detail.workflow' as workflow, event ->> '$.detail.state' as state,
            event ->> '$.detail."execution-id"' as execution_id, event ->> '$.detail.stage' as stage
        from (select *, try_cast(payload as json) as event from ci_events)
        where (event ->> '$.source') = 'ci.workflow' and (event ->> '$."detail-type"') = '{event_type}'
    )"""


def _current_states(event_type: str, keys: tuple[str, ...]) -> str:
    return f"""
        select {", ".join(keys)}, last(state order by event_ts, event_id) as state, min(event_ts) as started_ts,
            max(event_ts) as updated_ts, count(*) as n_events
        from {_state_changes(event_type)} where {" || ".join(keys)} || state is not null group by all
    """


def _window_aggregate_sql(key: str, agg_expr: str, condition: str) -> str:
    return f"""
        select time_bucket(interval 5 minutes, metric_ts) as window_start, {key}, count(*) as n_points, {agg_expr}
        from (select distinct * from ci_metrics) where isfinite(metric_value) and {condition} group by all
    """


FINISHED_EXECUTIONS = f"""
select * exclude (stage) from {_state_changes("Execution State Change")}
where workflow = 'release-main' and state in ('FAILED', 'SUCCEEDED', 'CANCELED')
"""

EXECUTION_STATES = f"""
select *, row_number() over (partition by workflow order by started_ts desc, execution_id desc) = 1 as is_latest
from ({_current_states("Execution State Change", ("workflow", "execution_id"))})
"""

STAGE_STATES = _current_states(
    "Stage State Change", ("workflow", "execution_id", "stage")
)

OUTCOME_WINDOWS = _window_aggregate_sql(
    "metric_name",
    "sum(metric_value) as total",
    "resource = 'release-main' and metric_name in ('ExecutionSuccess', 'ExecutionFailure')",
)

DURATION_WINDOWS = _window_aggregate_sql(
    "resource",
    "avg(metric_value) as avg_seconds",
    "metric_name = 'Duration'"
    " and resource in ('release-main-training', 'release-main-testing', 'release-main-data-validation')",
)
