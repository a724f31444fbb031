"""Shared DuckDB SQL fragments used by the ``*_sql`` modules to define each job's expected result.

They favour readability over scalability and hard-code their own thresholds, so that they
verify the Spark jobs independently. Every function returns a subquery or an expression.
"""

from hearthrisk.functions.features import DIRECT_FEATURES, NUMERIC_FEATURES
from hearthrisk.sources.schemas import INT, TEXT
from hearthrisk.sources.tables import LOAN_FIELDS, TEXT_FIELDS

LABELLED_LOANS = "(select * from loans where default_flag in (0, 1))"

LATEST_LABELS = """(
    select loan_id, default_flag from outcomes
    where loan_id is not null and default_flag in (0, 1)
    qualify row_number() over (partition by loan_id order by reported_ts desc, outcome_id desc) = 1
)"""

# isfinite is required: DuckDB skips range filters that a Parquet file's statistics satisfy, and those exclude NaN.
IS_PROBABILITY = (
    "(isfinite(default_probability) and default_probability between 0 and 1)"
)

VALID_SCORES = f"""(
    select distinct *, default_probability as p, prediction_timestamp::date as day
    from predictions where {IS_PROBABILITY}
)"""

LABELLED_SCORES = f"(select s.*, default_flag as y from {VALID_SCORES} s join {LATEST_LABELS} using (loan_id))"

DEDUPLICATED_INVOCATIONS = """(
    select distinct *, invoked_ts::date as day, status_code >= 400 as failed,
        case when isfinite(latency_ms) and latency_ms >= 0 then latency_ms end as latency
    from invocations
)"""


def expand_template(names, template: str, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(value: str) -> str:
    return f"(case when isfinite({value}::double) then {value}::double end)"


def conditional_rate(condition: str, row_filter: str = "true") -> str:
    """Return an aggregate for the fraction of rows matching ``row_filter`` that also satisfy ``condition``."""
    return f"(count(*) filter (({condition}) and ({row_filter})) / nullif(count(*) filter ({row_filter}), 0))"


def risk_category(score: str) -> str:
    return f"""(case when {score} < 0.2e0 then 'LOW' when {score} < 0.4e0 then 'MEDIUM'
        when {score} < 0.6e0 then 'HIGH' when {score} is not null then 'VERY_HIGH' end)"""


def prediction_columns(score: str = "p") -> str:
    return f"""{score} as default_probability, ({score} > 0.5)::int as risk_prediction,
        {risk_category(score)} as risk_category, greatest({score}, 1 - {score}) as confidence_score"""


def class_metrics(label: int = 1, suffix: str = "") -> str:
    """Return precision, recall and F1 aggregates for one class, computed from score ``p`` and label ``y``."""
    predicted = f"(p > 0.5)::int = {label}"
    actual = f"y = {label}"
    precision = f"coalesce({conditional_rate(actual, predicted)}, 0)"
    recall = f"coalesce({conditional_rate(predicted, actual)}, 0)"
    return f"""{precision} as "precision{suffix}", {recall} as recall{suffix},
        coalesce(2 * {precision} * {recall} / nullif({precision} + {recall}, 0), 0) as f1{suffix}"""


ACCURACY = conditional_rate("(p > 0.5)::int = y")

# AUC from the Mann-Whitney U statistic. Aggregates over the output of ``with_ranks``.
AUC = (
    "((sum(midrank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0))"
)


def with_ranks(source: str, partition_by: str) -> str:
    """Add the ``midrank`` of ``p`` within its partition, and the precision at threshold ``p`` (inclusive)."""
    return f"""(
        select *,
            rank() over (partition by {partition_by} order by p) + (count(*) over (partition by {partition_by}, p) - 1) / 2 as midrank,
            avg(y) over (partition by {partition_by} order by p desc) as precision_here
        from {source}
    )"""


def with_features(source: str) -> str:
    def safe_divide(numerator: str, denominator: str) -> str:
        return f"{finite_or_null(numerator)} / nullif({finite_or_null(denominator)}, 0)"

    return f"""(
        select * replace ({expand_template(DIRECT_FEATURES, finite_or_null("@") + " as @")}),
            {safe_divide("monthly_debt", "monthly_income")} as debt_to_income_ratio,
            {safe_divide("loan_amount", "property_value")} as loan_to_value_ratio,
            {safe_divide("credit_used", "credit_limit")} as credit_utilization,
            {safe_divide("monthly_payment", "monthly_income")} as payment_to_income,
            2024 - birth_year as borrower_age, 2024 - year_built as property_age,
            list_avg([{finite_or_null("primary_credit_score")}, {finite_or_null("secondary_credit_score")}]) as combined_credit_score
        from {source}
    )"""


def unpivot(
    source: str, columns, id_columns: str = "1 as one", value: str = "@"
) -> str:
    """Unpivot ``columns`` into ``name`` and ``value``, with one row per source row and column."""
    names = expand_template(columns, "'@'")
    return f"(select {id_columns}, unnest([{names}]) as name, unnest([{expand_template(columns, value)}]) as value from {source})"


def feature_values(source: str, id_columns: str = "1 as one") -> str:
    return unpivot(with_features(source), NUMERIC_FEATURES, id_columns, "@::double")


def quintile(amount: str, population: str) -> str:
    """Return the quintile of ``amount`` within the population's ``loan_amount`` distribution."""
    edges = f"""(
        select [amounts[k * (len(amounts) - 1) // 5 + 1] for k in [1, 2, 3, 4]]
        from (select list(loan_amount order by loan_amount) as amounts from {population} where isfinite(loan_amount))
    )"""
    return f"('Q' || (1 + {expand_template('1234', f'({finite_or_null(amount)} > {edges}[@])::int', ' + ')}))"


def age_group(age: str) -> str:
    return f"""(case when {age} <= 0 then null when {age} <= 30 then 'Under 30' when {age} <= 45 then '30-45'
        when {age} <= 60 then '45-60' when {age} <= 100 then 'Over 60' end)"""


def bundle_inputs(model_name: str) -> str:
    return f"""(
        select unnest(features, max_depth := 2), generate_subscripts(features, 1) as place
        from model_bundles where model_name = '{model_name}'
    )"""


def model_inputs(source: str, row_key: str, group_key: str, model_name: str) -> str:
    """Return a model's inputs in long format: ``row_key``, ``place``, ``name``, ``value`` and ``scaled``."""
    keys = f"{row_key} as row_key, {group_key} as set_key"
    return f"""(
        select row_key, place, name, value, (value - mean) / scale as scaled from (
            select row_key, i.*, coalesce(value, median(value) over (partition by set_key, name), mean) as value
            from {feature_values(source, keys)} join {bundle_inputs(model_name)} i using (name)
            union all
            select row_key, i.*, coalesce(list_position(classes, value), list_position(classes, 'Unknown'), 1) - 1
            from {unpivot(source, TEXT_FIELDS, keys)} t join {bundle_inputs(model_name)} i on i.name = t.name || '_encoded'
        )
    )"""


def leaf_values(source: str, row_key: str, group_key: str, model_name: str) -> str:
    """Traverse the model's trees and return the leaf ``node_value`` for each ``row_key`` and ``tree_no``."""
    return f"""(
        with recursive nodes as materialized (
            select tree_no, generate_subscripts(tree.feature, 1) - 1 as node,
                {expand_template(("feature", "threshold", "left_child", "right_child", "node_value"), "unnest(tree.@) as @")}
            from (
                select unnest(trees) as tree, generate_subscripts(trees, 1) - 1 as tree_no
                from model_bundles where model_name = '{model_name}'
            )
        ),
        inputs as materialized {model_inputs(source, row_key, group_key, model_name)},
        walk as (
            select row_key, nodes.* from inputs join nodes on place = node + 1 and node = 0
            union all
            select w.row_key, n.* from walk w
            join inputs i on i.row_key = w.row_key and i.place = w.feature + 1
            join nodes n on n.tree_no = w.tree_no and n.node = if(i.scaled <= w.threshold, w.left_child, w.right_child)
        )
        select row_key, tree_no, node_value from walk where feature = -1
    )"""


def with_scores(source: str, row_key: str, group_key: str, model_name: str) -> str:
    """Add the model's predicted probability ``p`` to each source row."""
    leaf_sum = "sum(node_value order by tree_no)"
    score = (
        f"{leaf_sum} / count(*)"
        if model_name == "random_forest"
        else f"1 / (1 + exp(-{leaf_sum}))"
    )
    return f"""(
        with to_score as materialized (from {source})
        select to_score.*, p from to_score
        join (select row_key, {score} as p from {leaf_values("to_score", row_key, group_key, model_name)} group by row_key)
        on row_key = {row_key}
    )"""


def csv_fields(line: str) -> str:
    field_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""(case when regexp_full_match({line}, '({field_pattern})(,({field_pattern}))*') then [
        if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        for f in regexp_extract_all(',' || {line}, ',({field_pattern})', 1)
    ] end)"""


def csv_value(text: str, data_type) -> str:
    if data_type == TEXT:
        return f"nullif({text}, '')"
    pattern = (
        r"[+-]?\d+" if data_type == INT else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    number = f"try_cast(trim({text}) as {data_type.simpleString()})"
    return f"(case when regexp_full_match(trim({text}), '{pattern}') and isfinite({number}::double) then {number} end)"


def is_invalid_csv_value(text: str, data_type) -> str:
    if data_type == TEXT:
        return "false"
    return (
        f"coalesce(trim({text}) <> '' and {csv_value(text, data_type)} is null, false)"
    )


def parsed_lines(source: str) -> str:
    schema = {**LOAN_FIELDS, "default_flag": INT}
    fields = [
        (name, data_type, f"fields[{position}]")
        for position, (name, data_type) in enumerate(schema.items(), 1)
    ]
    invalid_column_cases = " ".join(
        f"when {is_invalid_csv_value(text, data_type)} then '{name}'"
        for name, data_type, text in fields
    )
    return f"""(
        select * exclude (fields), {", ".join(f"{csv_value(text, data_type)} as {name}" for name, data_type, text in fields)},
            case when len(fields) is distinct from 23 then null {invalid_column_cases} end as bad_column,
            case when len(fields) is distinct from 23 then 'field_count'
                when bad_column is not null then 'bad_number' end as reason
        from (select *, {csv_fields("line")} as fields from {source} where line_no > 1 and trim(line, ' ') <> '')
    )"""


def _unpacked_requests() -> str:
    def is_invalid_json_value(name: str, data_type) -> str:
        allowed_types = "'NULL', 'BIGINT', 'UBIGINT'" + (
            "" if data_type == INT else ", 'DOUBLE'"
        )
        return (
            "false"
            if data_type == TEXT
            else f"coalesce(json_type(item, '$.{name}') not in ({allowed_types}), false)"
        )

    fields = [
        (name, data_type, f"fields[list_position(header, '{name}')]")
        for name, data_type in LOAN_FIELDS.items()
    ]
    json_values = [
        f"try_cast(item ->> '$.{name}' as {data_type.simpleString()}) as {name}"
        for name, data_type, _ in fields
    ]
    return f"""(
        with once as (select distinct * from requests),
        objects as (
            select request_id, unnest(items) as item, generate_subscripts(items, 1) - 1 as pos from (
                select request_id, if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [body]) as items
                from (
                    select request_id, try_cast(body as json) as body from once where content_type = 'application/json'
                )
            )
        ),
        lines as (
            select request_id, pos, {csv_fields("first_line")} as header, {csv_fields("line")} as fields from (
                select request_id, parts[1] as first_line, unnest(parts[2:]) as line,
                    generate_subscripts(parts[2:], 1) - 1 as pos
                from (
                    select request_id, [l for l in regexp_split_to_array(body, '\\r?\\n') if l <> ''] as parts
                    from once where content_type = 'text/csv'
                )
            )
        ),
        items as (
            select request_id, pos, json_type(item) is distinct from 'OBJECT'
                    or {" or ".join(is_invalid_json_value(name, data_type) for name, data_type, _ in fields)} as bad,
                {", ".join(json_values)}
            from objects
            union all
            select request_id, pos, coalesce(len(fields) <> len(header), true)
                    or {" or ".join(is_invalid_csv_value(text, data_type) for _, data_type, text in fields)},
                {", ".join(csv_value(text, data_type) for _, data_type, text in fields)}
            from lines
        ),
        good as (select * from items qualify not bool_or(bad) over (partition by request_id))
        select request_id, received_ts, accept_type, coalesce(pos, 0)::int as pos,
            case when coalesce(content_type, '') not in ('application/json', 'text/csv') then 'unsupported_content_type'
                when good.pos is null then 'bad_body' end as error,
            {expand_template(LOAN_FIELDS, "@")}
        from once left join good using (request_id)
    )"""


PARSED_LINES = parsed_lines("loan_csv_lines")
VALID_LINES = f"(select * from {PARSED_LINES} where reason is null)"
UNPACKED_REQUESTS = _unpacked_requests()
REQUEST_LOANS = f"(select * from {UNPACKED_REQUESTS} where error is null)"
