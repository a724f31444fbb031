"""DuckDB SQL equivalents of the ingestion jobs."""

from hearthrisk.functions.features import DIRECT_FEATURES, NUMERIC_FEATURES
from hearthrisk.plans.shared_sql import (
    VALID_LINES,
    PARSED_LINES,
    expand_template,
    finite_or_null,
    with_features,
)
from hearthrisk.sources.schemas import DOUBLE
from hearthrisk.sources.tables import LOAN_FIELDS

_FIELDS = expand_template([*LOAN_FIELDS, "default_flag"], "@")
_AMOUNTS = [name for name, data_type in LOAN_FIELDS.items() if data_type == DOUBLE]

LOADED_LOANS = f"""
select line_id, {_FIELDS}, {expand_template(NUMERIC_FEATURES[len(DIRECT_FEATURES):], "@")} from {with_features(VALID_LINES)}
"""

QUARANTINED_LINES = f"""
select line_id, file_name, line_no, reason, bad_column, line from {PARSED_LINES} where reason is not null
"""

MERGED_LOAN_BOOK = f"""
with winners as (
    select * from {VALID_LINES} where loan_id is not null
    qualify row_number() over (partition by loan_id order by landed_ts desc, line_id desc) = 1
)
select {_FIELDS}, if(loan_id in (select loan_id from loans), 'updated', 'inserted') as origin, line_id as source_line_id
from winners
union all
select {_FIELDS}, 'kept', null from (select * replace ({expand_template(_AMOUNTS, finite_or_null("@") + " as @")}) from loans)
where loan_id not in (select loan_id from winners)
"""
