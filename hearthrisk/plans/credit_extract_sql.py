"""DuckDB reference queries for the deterministic steps of credit extract preprocessing."""

from hearthrisk.plans.shared_sql import expand_template, finite_or_null
from hearthrisk.sources.schemas import DOUBLE
from hearthrisk.sources.tables import CREDIT_EXTRACT

_TEXTS = ("housing", "loan_purpose", "state")
_AMOUNTS = [field.name for field in CREDIT_EXTRACT.schema if field.dataType == DOUBLE]
_RATIOS = ("debt_to_income", "loan_to_value", "credit_utilization", "payment_to_income")
_MODE_FILLED = "coalesce(@, (select @ from records where @ is not null group by @ order by count(*) desc, @ limit 1))"

MODE_FILLED_TEXT = f"""
with records as (from credit_extract)
select record_id, {expand_template(_TEXTS, _MODE_FILLED + " as @")}, {expand_template(_TEXTS, "(records.@ is null)::int", " + ")} as n_filled
from records
"""

UNSCALED_RECORDS = f"""
with records as (
    select *, total_debt / nullif(income, 0) as debt_to_income,
        loan_amount / nullif(property_value, 0) as loan_to_value,
        credit_card_balance / nullif(credit_limit, 0) as credit_utilization,
        monthly_payment / nullif(income / 12, 0) as payment_to_income
    from (select * replace ({expand_template(_AMOUNTS, finite_or_null("@") + " as @")}) from credit_extract where defaulted in (0, 1))
)
select record_id, defaulted as target, {expand_template(_AMOUNTS, "coalesce(@, median(@) over ()) as @")},
    {expand_template(_TEXTS, f"(dense_rank() over (order by {_MODE_FILLED}) - 1)::int as @")},
    {expand_template(_RATIOS, "coalesce(@, median(@) over ()) as @")}
from records
"""
