"""DuckDB SQL equivalents of the data quality jobs."""

from hearthrisk.plans.shared_sql import (
    REQUEST_LOANS,
    expand_template,
    finite_or_null,
    unpivot,
)
from hearthrisk.sources.schemas import TEXT
from hearthrisk.sources.tables import CREDIT_EXTRACT, NUMBER_FIELDS, TEXT_FIELDS

_EXTRACT_TEXTS = [
    field.name for field in CREDIT_EXTRACT.schema if field.dataType == TEXT
]
_EXTRACT_NUMBERS = [
    name for name in CREDIT_EXTRACT.schema.names[1:] if name not in _EXTRACT_TEXTS
]
_TEXT = "(case when trim(@, ' ') <> '' then @ end)"


def _rule_sql(
    rule_type: str,
    columns: tuple[str, ...],
    value_expr: str,
    n_failed_expr: str,
    count_arg: str = "value",
) -> str:
    template = f"""select '{rule_type}' as rule, '@' as column_name, count({count_arg}) as n_checked, {n_failed_expr} as n_failed
        from (select {value_expr} as value from applications)"""
    return expand_template(columns, template, " union all ")


_RULES = (
    _rule_sql("required", ("loan_id",), _TEXT, "count(*) - count(value)", "*"),
    _rule_sql(
        "required",
        ("loan_amount", "property_value", "monthly_income"),
        finite_or_null("@"),
        "count(*) - count(value)",
        "*",
    ),
    _rule_sql("unique", ("loan_id",), _TEXT, "count(value) - count(distinct value)"),
    _rule_sql(
        "positive",
        (
            "loan_amount",
            "property_value",
            "monthly_income",
            "credit_limit",
            "loan_term",
        ),
        finite_or_null("@"),
        "count(*) filter (value <= 0)",
    ),
    _rule_sql(
        "range",
        ("credit_score", "primary_credit_score", "secondary_credit_score"),
        finite_or_null("@"),
        "count(*) filter (value not between 300 and 850)",
    ),
    _rule_sql(
        "range", ("birth_year", "year_built"), "@", "count(*) filter (value > 2024)"
    ),
    _rule_sql(
        "in_set",
        ("occupancy_type",),
        _TEXT,
        "count(*) filter (value not in ('owner', 'second_home', 'investor'))",
    ),
)

RULE_RESULTS = f"select *, n_failed = 0 as passed from ({' union all '.join(_RULES)})"

EXTRACT_PROFILE = f"""
select name as column_name, 'number' as kind, count(*) as n_rows, count(*) - count(value) as n_missing,
    count(distinct value) as n_distinct, avg(value) as mean, stddev_samp(value) as std, min(value) as min,
    max(value) as max, quantile_cont(value, 0.25) as q1, median(value) as median, quantile_cont(value, 0.75) as q3,
    null::varchar as top_value, null::bigint as top_count
from {unpivot("credit_extract", _EXTRACT_NUMBERS, value=finite_or_null("@"))} group by name
union all
select name, 'text', count(*), count(*) - count(value), count(distinct value), null, null, null, null, null, null, null,
    first(value order by frequency desc, value), nullif(max(frequency), 0)
from (
    select *, count(value) over (partition by name, value) as frequency
    from {unpivot("credit_extract", _EXTRACT_TEXTS)}
)
group by name
"""

LOAN_BOOK_BASELINE = f"""
select name as column_name, if(name in ('birth_year', 'year_built'), 'integral', 'fractional') as data_type,
    count(value) as n_present, count(*) - count(value) as n_missing, count(value) / count(*) as completeness,
    avg(value) as mean, stddev_pop(value) as std, min(value) as min, max(value) as max,
    count(*) filter (value < 0) = 0 as non_negative, null::varchar[] as allowed_values
from {unpivot("loans", NUMBER_FIELDS, value=finite_or_null("@"))} group by name
union all
select name, 'string', count(value), count(*) - count(value), count(value) / count(*), null, null, null, null, null,
    list_sort(list_distinct(list(value)))
from {unpivot("loans", TEXT_FIELDS)} group by name
"""

DAILY_VIOLATIONS = f"""
with sent as materialized (select received_ts::date as day, * from {REQUEST_LOANS}),
cells as (
    select day, name, value as number, null as text from {unpivot("sent", NUMBER_FIELDS, "day", finite_or_null("@"))}
    union all
    select day, name, null, value from {unpivot("sent", TEXT_FIELDS, "day")}
),
tested as (select * from cells join ({LOAN_BOOK_BASELINE}) on name = column_name)
select day, column_name, 'completeness' as constraint_name, count(*) as n_rows,
    count(*) - count(number) - count(text) as n_bad,
    n_bad * max(n_present + n_missing) > max(n_missing) * n_rows as violated
from tested group by day, column_name
union all
select day, column_name, 'non_negative', count(*), count(*) filter (number < 0) as n_bad, n_bad > 0
from tested where non_negative group by day, column_name
union all
select day, column_name, 'allowed_values', count(*),
    count(*) filter (not list_contains(allowed_values, text)) as n_bad, n_bad > 0
from tested where data_type = 'string' group by day, column_name
"""
