"""DuckDB SQL queries for the results of the preprocessing jobs."""

from hearthrisk.functions.features import DIRECT_FEATURES, NUMERIC_FEATURES
from hearthrisk.plans.shared_sql import (
    LABELLED_LOANS,
    bundle_inputs,
    expand_template,
    feature_values,
    finite_or_null,
    unpivot,
    model_inputs,
    quintile,
    with_features,
)
from hearthrisk.sources.tables import TEXT_FIELDS

DERIVED_FEATURES = f"""
select loan_id, {expand_template(NUMERIC_FEATURES[len(DIRECT_FEATURES):], "@")},
    coalesce(monthly_income = 0 or property_value = 0 or credit_limit = 0, false) as zero_denominator
from {with_features("loans")}
"""

FEATURE_MEDIANS = f"""
select name as feature, count(value) as n_present, count(*) - count(value) as n_missing, median(value) as median
from {feature_values(LABELLED_LOANS)} group by name
"""

TRAINING_INPUTS = f"""
select loan_id, {expand_template(NUMERIC_FEATURES, "coalesce(@::double, median(@::double) over ()) as @")},
    {expand_template(TEXT_FIELDS, "(dense_rank() over (order by coalesce(@, 'Unknown')) - 1)::int as @_encoded")}, default_flag
from {with_features(LABELLED_LOANS)}
"""

APPLICATION_INPUTS = f"""
select row_key as application_id, {expand_template(NUMERIC_FEATURES, "max(value) filter (name = '@') as @")},
    {expand_template(TEXT_FIELDS, "(max(value) filter (name = '@_encoded'))::int as @_encoded")}
from {model_inputs("applications", "application_id", "batch_id", "gradient_boosting")} group by row_key
"""

TEXT_CLASSES = f"""
select name as column_name, value as class_value, (rank() over (partition by name order by value) - 1)::int as code,
    count(*) as n
from {unpivot(LABELLED_LOANS, TEXT_FIELDS, value="coalesce(@, 'Unknown')")} group by name, value
"""

ENCODED_APPLICATION_TEXT = f"""
select t.name as column_name, value as input_value, n, list_contains(classes, value) as seen,
    case when seen then value when list_contains(classes, 'Unknown') then 'Unknown' else classes[1] end as class_value,
    (list_position(classes, class_value) - 1)::int as code
from (
    select name, value, count(*) as n
    from {unpivot("applications", TEXT_FIELDS, value="coalesce(@, 'Unknown')")} group by all
) t join {bundle_inputs("gradient_boosting")} i on i.name = t.name || '_encoded'
"""

_STANDARD_SCORE = "(@ - (select avg(@) from book)) / (select coalesce(nullif(stddev_pop(@), 0), 1) from book) as @"

SCALED_APPLICATIONS = f"""
with book as {with_features(LABELLED_LOANS)}
select application_id, {expand_template(NUMERIC_FEATURES, _STANDARD_SCORE)} from {with_features("applications")}
"""

BALANCED_WEIGHTS = f"""
select loan_id, default_flag, count(*) over (partition by default_flag) as n_class,
    count(*) over () / (count(distinct default_flag) over () * n_class) as weight
from {LABELLED_LOANS}
"""

AMOUNT_QUINTILES = f"""
select loan_id, {finite_or_null("l.loan_amount")} as loan_amount, {quintile("l.loan_amount", "loans")} as quintile from loans l
"""
