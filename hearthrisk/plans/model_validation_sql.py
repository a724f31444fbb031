"""DuckDB SQL equivalents of the model validation jobs."""

from hearthrisk.plans import variant_validation_sql as figures
from hearthrisk.plans.shared_sql import (
    ACCURACY,
    AUC,
    LABELLED_LOANS,
    bundle_inputs,
    class_metrics,
    expand_template,
    finite_or_null,
    leaf_values,
    unpivot,
    quintile,
    with_ranks,
    with_scores,
)

_BOTH_MODELS = " union all ".join(
    f"select '{model}' as model_name, p, default_flag as y from {with_scores(LABELLED_LOANS, 'loan_id', '1', model)}"
    for model in ("random_forest", "gradient_boosting")
)

MODEL_COMPARISON = f"""
select *, row_number() over (order by auc desc nulls last, model_name desc) = 1 as is_best from (
    select model_name, count(*) as n, {AUC} as auc, {ACCURACY} as accuracy,
        {class_metrics(0, "_0")}, {class_metrics(1, "_1")}
    from {with_ranks(f"({_BOTH_MODELS})", "model_name")} group by model_name
)
"""

_OVERALL_RANKS = f"""(
    select model_name, p, y, midrank as overall_rank from {with_ranks(f"({_BOTH_MODELS})", "model_name")}
)"""

# DeLong's method: a loan's placement is its overall midrank minus its midrank within its class.
MODEL_QUALITY = f"""
with placed as (
    select *, overall_rank - midrank as placement
    from {with_ranks(_OVERALL_RANKS, "model_name, y")}
)
select * exclude (f1) from (
    select model_name, count(*) as n, avg(placement) filter (y = 1) / nullif(sum(1 - y), 0) as auc,
        sqrt(var_samp(placement) filter (y = 1) / sum(1 - y) ^ 2 / sum(y)
            + var_samp(placement) filter (y = 0) / sum(y) ^ 2 / sum(1 - y)) as auc_std, {class_metrics()}
    from placed group by model_name
)
"""

_MARGINS = f"""(
    select tree_no, default_flag as y, sum(node_value) over (partition by loan_id order by tree_no) as p
    from {leaf_values(LABELLED_LOANS, "loan_id", "1", "gradient_boosting")} join loans on loan_id = row_key
)"""

LOSS_BY_TREE = f"""
select *, row_number() over (order by log_loss, round_no) = 1 as is_best from (
    select tree_no::int as round_no, avg(ln(1 + exp(if(y = 1, -p, p)))) as log_loss, {AUC} as auc
    from {with_ranks(_MARGINS, "tree_no")} group by tree_no
)
"""


def _section_sql(query: str, section_expr: str, item_expr: str, metrics: str) -> str:
    id_columns = f"{section_expr} as section, {item_expr}::varchar as item"
    return f"""select section, item, name as metric, value
        from {unpivot(f"({query})", metrics.split(), id_columns, '"@"::double')}"""


_VERDICT = f"select *, coalesce(auc > 0.7e0, false) as passed from ({figures.ranking_metrics_sql('prepared')})"
_DECISION_METRICS = "precision recall false_positive_rate approval_rate"
_SECTIONS = (
    _section_sql(
        _VERDICT, "'overall'", "'all'", "n default_rate auc average_precision passed"
    ),
    _section_sql(
        figures.confusion_matrix_sql("prepared"), "'confusion'", "'all'", "tn fp fn tp"
    ),
    _section_sql(
        figures.classification_report_sql("prepared"),
        "'classes'",
        "row_label",
        "precision recall f1 support",
    ),
    _section_sql(
        figures.segment_stability_sql("prepared"),
        "segment",
        "segment_value",
        "auc default_rate n",
    ),
    _section_sql(
        figures.age_group_risk_sql("prepared"),
        "'bias'",
        "age_group",
        "avg_predicted actual_rate n",
    ),
    _section_sql(
        figures.calibration_sql("prepared"),
        "'calibration'",
        "bin",
        "avg_predicted actual_rate n",
    ),
    _section_sql(
        figures.threshold_sweep_sql("prepared"),
        "'business'",
        "threshold",
        _DECISION_METRICS,
    ),
)


def prepared_loans_cte(model: str) -> str:
    """Build the ``prepared`` CTE: labelled loans with the model's score and preprocessed input values."""
    category_template = f"""
        if(@ in (select unnest(classes) from {bundle_inputs(model)} where name = '@_encoded'), @, 'Unknown') as @
    """
    return f"""
        with filled as materialized (
            select 1 as variant, p, default_flag as y, {expand_template(("state", "loan_purpose"), category_template)},
                coalesce({finite_or_null("loan_amount")}, median({finite_or_null("loan_amount")}) over ()) as loan_amount,
                coalesce(2024e0 - birth_year, median(2024e0 - birth_year) over ()) as borrower_age
            from {with_scores(LABELLED_LOANS, "loan_id", "1", model)}
        ),
        prepared as materialized (
            select *, {quintile("f.loan_amount", "filled")} as loan_amount_quintile from filled f
        )
    """


VALIDATION_METRICS = prepared_loans_cte("gradient_boosting") + " union all ".join(
    _SECTIONS
)
