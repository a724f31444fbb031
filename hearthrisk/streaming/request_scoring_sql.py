"""DuckDB SQL for the request stream's predictions, excluding the prediction timestamp."""

from hearthrisk.plans.shared_sql import REQUEST_LOANS, prediction_columns, with_scores


def _request_scores(model_name: str) -> str:
    return f"""
        select request_id, pos, coalesce(loan_id, 'loan_' || pos) as loan_id, {prediction_columns()}
        from {with_scores(REQUEST_LOANS, "request_id || '/' || pos", "request_id", model_name)}
    """


BOOSTED_REQUEST_SCORES = _request_scores("gradient_boosting")
FOREST_REQUEST_SCORES = _request_scores("random_forest")
