"""DuckDB SQL queries for the dashboard metrics."""

from hearthrisk.plans.monitoring_sql import PERFORMANCE_BY_DAY, TREND, VOLUME_BY_DAY


def _kpi_card_sql(name: str, series_sql: str, value_expr: str) -> str:
    return f"""select '{name}' as card, max(day) as day, list({value_expr}::double order by day desc)[1] as value,
        list({value_expr}::double order by day desc)[2] as previous_value from ({series_sql})"""


KPI_CARDS = f"""
select *, {TREND} from (
    {_kpi_card_sql("accuracy", PERFORMANCE_BY_DAY, "100 * accuracy")}
    union all {_kpi_card_sql("precision", PERFORMANCE_BY_DAY, '100 * "precision"')}
    union all {_kpi_card_sql("daily_predictions", VOLUME_BY_DAY, "total_predictions")}
    union all {_kpi_card_sql("error_rate", VOLUME_BY_DAY, "100 * error_rate")}
)
"""

LAST_WEEK_METRICS = f"""
select day, coalesce(n, 0) as n_labelled, accuracy, "precision", recall, f1, auc,
    coalesce(total_predictions, 0) as total_predictions, avg_processing_ms, error_rate,
    coalesce(throughput, 0) as throughput
from (select latest - unnest(range(7))::int as day from (select max(invoked_ts)::date as latest from invocations))
left join ({PERFORMANCE_BY_DAY}) using (day) left join ({VOLUME_BY_DAY}) using (day)
where day is not null
"""
