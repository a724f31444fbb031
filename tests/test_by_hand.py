"""Hand-computed test cases for jobs that are otherwise only checked against reference SQL."""

import json
import math
from datetime import timedelta

import pytest

from hearthrisk.plans import model_validation, monitoring, scoring
from hearthrisk.sources.bundles import GRADIENT_BOOSTING, RANDOM_FOREST
from hearthrisk.sources.tables import (
    APPLICATIONS,
    INVOCATIONS,
    LOANS,
    MODEL_BUNDLES,
    OUTCOMES,
    PREDICTIONS,
    RELEASE_EVENTS,
)
from hearthrisk.streaming import release_events
from tests.comparing import collect_as_map
from tests.made_up import SAMPLE_LOAN, NOON, make_prediction, write_table


def write_predictions(folder, *scores: tuple) -> None:
    write_table(
        folder,
        PREDICTIONS,
        [make_prediction(index, *score) for index, score in enumerate(scores)],
    )


def write_outcomes(folder, **labels: int) -> None:
    rows = [
        {"loan_id": loan_id, "default_flag": label, "reported_ts": NOON}
        for loan_id, label in labels.items()
    ]
    write_table(
        folder,
        OUTCOMES,
        [row | {"outcome_id": index} for index, row in enumerate(rows)],
    )


def write_applications(folder, *loans: dict) -> None:
    metadata = {"batch_id": "batch", "received_ts": NOON}
    write_table(
        folder,
        APPLICATIONS,
        [
            SAMPLE_LOAN | metadata | loan | {"application_id": i}
            for i, loan in enumerate(loans)
        ],
    )


def write_stump_models(folder, **leaf_values: list[tuple[float, float]]) -> None:
    """Write decision stump ensembles, given each tree's leaf values for credit scores <= 650 and > 650."""
    split = {
        "feature": [0, -1, -1],
        "threshold": [650, 0, 0],
        "left_child": [1, -1, -1],
        "right_child": [2, -1, -1],
    }
    features = [{"name": "credit_score", "mean": 0, "scale": 1, "classes": []}]
    trees = {
        name: [split | {"node_value": [0, *pair]} for pair in pairs]
        for name, pairs in leaf_values.items()
    }
    models = [
        {"model_name": name, "features": features, "trees": trees[name]}
        for name in trees
    ]
    write_table(folder, MODEL_BUNDLES, models)


def test_score_shift(spark, tmp_path):
    """Two bins swap smoothed proportions of 2.5 / 5 and 0.5 / 5; day 0 is outside day 8's reference window."""
    write_predictions(tmp_path, *[(0.05, "L1", 0), (0.9, "L1", 7), (1.0, "L1", 8)] * 2)
    actual = (
        monitoring.score_shift(spark, str(tmp_path))
        .orderBy("day")
        .select("n_reference", "psi")
        .collect()
    )
    assert actual == [(0, None), (2, pytest.approx(2 * 0.4 * math.log(5))), (2, 0)]


def test_metric_trend(spark, tmp_path):
    write_outcomes(tmp_path, bad=1, good=0)
    write_predictions(
        tmp_path,
        (0.9, "bad", 0),
        (0.8, "good", 0),
        (0.9, "bad", 3),
        (0.1, "good", 3),
        (0.1, "bad", 4),
    )
    trend_df = (
        monitoring.metric_trend(spark, str(tmp_path))
        .filter("metric = 'accuracy'")
        .orderBy("day")
    )
    changes = trend_df.select("value", "change_pct", "trend").collect()
    assert changes == [(0.5, None, None), (1, 100, "up"), (0, -100, "down")]


def test_health_summary(spark, tmp_path):
    """The loan term is 4% above the loan book baseline, the model's ranking is inverted, and no invocation fails."""
    write_table(tmp_path, LOANS, [SAMPLE_LOAN])
    write_applications(tmp_path, {"loan_term": 20.8})
    write_outcomes(tmp_path, bad=1, good=0)
    write_predictions(tmp_path, (0.1, "bad"), (0.9, "good"))
    write_table(
        tmp_path,
        INVOCATIONS,
        [{"invocation_id": 1, "invoked_ts": NOON, "status_code": 200}],
    )
    statuses = collect_as_map(
        monitoring.health_summary(spark, str(tmp_path)), "area", "status"
    )
    assert statuses == {
        "data_quality": "warning",
        "model_performance": "critical",
        "system_health": "normal",
    }


def test_daily_approval_parity(spark, tmp_path):
    """Approval rates are 24/30 for older and 18/30 for younger applicants; 29 is below the minimum sample size."""
    birth_years = {"old": 1950, "young": 1994, "few": 1980}
    write_applications(
        tmp_path,
        *(
            {"loan_id": loan_id, "birth_year": year}
            for loan_id, year in birth_years.items()
        )
    )
    counts = {
        (0.1, "old"): 24,
        (0.3, "old"): 6,
        (0.29, "young"): 18,
        (0.7, "young"): 12,
        (0.1, "few"): 29,
    }
    write_predictions(
        tmp_path, *(score for score, count in counts.items() for _ in range(count))
    )
    parity_df = monitoring.daily_approval_parity(spark, str(tmp_path))
    assert collect_as_map(parity_df, "age_group", "impact_ratio") == pytest.approx(
        {"Over 60": 1, "Under 30": 0.75}
    )
    assert collect_as_map(parity_df, "age_group", "adverse_impact") == {
        "Over 60": False,
        "Under 30": True,
    }


def test_compare_shadow_model(spark, tmp_path):
    """The random forest predicts 0.7 or 0.1; the gradient boosting model always predicts 0.5."""
    write_stump_models(
        tmp_path,
        **{RANDOM_FOREST: [(0.8, 0.2), (0.6, 0.0)], GRADIENT_BOOSTING: [(0, 0)]}
    )
    write_applications(
        tmp_path, *({"credit_score": score} for score in (650, 651, 700, 800))
    )
    transitions_df = (
        scoring.compare_shadow_model(spark, str(tmp_path))
        .filter("n > 0")
        .drop("avg_forest", "avg_boosted")
    )
    assert sorted(transitions_df.collect()) == [
        ("LOW", "HIGH", 3, 0.75, 3),
        ("VERY_HIGH", "HIGH", 1, 0.25, 0),
    ]


def test_decline_reasons(spark, tmp_path):
    """The mean credit score is 0 here, so the baseline log-odds are -2; only the higher credit score is declined."""
    write_stump_models(tmp_path, **{GRADIENT_BOOSTING: [(-2, 1)]})
    write_applications(tmp_path, {"credit_score": 600}, {"credit_score": 700})
    reasons_df = scoring.get_decline_reasons(spark, str(tmp_path)).drop(
        "default_probability"
    )
    assert reasons_df.collect() == [(1, "L1", 1, "credit_score", 3)]


def test_vintage_curves(spark, tmp_path):
    """One loan is a non-default on day 29, another is corrected to a default on day 60, and one has no outcome yet."""
    write_applications(tmp_path, *({"loan_id": loan_id} for loan_id in "abc"))
    outcomes = [(1, "a", 0, 29), (2, "b", 0, 30), (3, "b", 1, 60)]
    rows = [
        dict(zip(OUTCOMES.schema.names, (*row, NOON + timedelta(days=days))))
        for *row, days in outcomes
    ]
    write_table(tmp_path, OUTCOMES, rows)
    curves_df = monitoring.vintage_curves(spark, str(tmp_path)).drop("week")
    assert sorted(curves_df.collect()) == [(0, 3, 1, 0, 0), (2, 3, 2, 1, 0.5)]


def test_boosting_curve(spark, tmp_path):
    """The odds of the true class are 1:1, 3:1 and 1:3 over the three boosting rounds."""
    log_odds = math.log(3)
    write_stump_models(
        tmp_path,
        **{
            GRADIENT_BOOSTING: [
                (0, 0),
                (log_odds, -log_odds),
                (-2 * log_odds, 2 * log_odds),
            ]
        }
    )
    loans = [
        {"loan_id": "a", "credit_score": 600, "default_flag": 1},
        {"loan_id": "b", "default_flag": 0},
    ]
    write_table(tmp_path, LOANS, [SAMPLE_LOAN | loan for loan in loans])
    curve = (
        model_validation.boosting_curve(spark, str(tmp_path))
        .orderBy("round_no")
        .collect()
    )
    assert [row.log_loss for row in curve] == pytest.approx(
        [math.log(2), math.log(4 / 3), math.log(4)]
    )
    assert [(row.auc, row.is_best) for row in curve] == [
        (0.5, False),
        (1, True),
        (0, False),
    ]


def test_stage_status(spark, tmp_path):
    """The train stage's start event is late and duplicated; the test stage's two events have the same timestamp."""

    def make_event(event_id: int, minute: int, stage: str, state: str) -> dict:
        detail = {
            "workflow": "release",
            "execution-id": "x",
            "stage": stage,
            "state": state,
        }
        payload = json.dumps(
            {
                "source": "ci.workflow",
                "detail-type": "Stage State Change",
                "detail": detail,
            }
        )
        return {
            "event_id": event_id,
            "event_ts": NOON + timedelta(minutes=minute),
            "payload": payload,
        }

    changes = [
        (1, 5, "train", "SUCCEEDED"),
        (2, 6, "test", "STARTED"),
        (3, 6, "test", "FAILED"),
    ]
    write_table(
        tmp_path,
        RELEASE_EVENTS,
        [make_event(*change) for change in changes + [(4, 0, "train", "STARTED")] * 2],
    )
    stages_df = release_events.stage_status(spark, str(tmp_path)).select(
        "stage", "state", "n_events"
    )
    assert sorted(stages_df.collect()) == [
        ("test", "FAILED", 2),
        ("train", "SUCCEEDED", 2),
    ]
