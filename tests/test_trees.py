"""Tests for vectorised tree traversal and Shapley values against row-by-row, brute-force reference implementations."""

import math
from itertools import combinations

import numpy as np
import pytest

from hearthrisk.operators import scoring, tree_arrays
from hearthrisk.plans.monitoring import score_shift_attribution
from hearthrisk.plans.scoring import run_explanation
from hearthrisk.plans.shared_sql import with_scores
from hearthrisk.sources.bundles import ModelInput, load_bundle
from hearthrisk.sources.schemas import create_local_df
from hearthrisk.sources.tables import APPLICATIONS
from tests.comparing import read_json_file, collect_rows, run_sql

NUM_FEATURES = 5


def generate_random_tree(rng: np.random.Generator, depth: int) -> dict[str, np.ndarray]:
    """Generate a random tree that can have shallow leaves and repeated splits on the same feature.

    Thresholds can equal the baseline value (0). The last feature is never used in a split.
    """
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_leaf = (nodes >= len(nodes) // 2) | (
        (nodes > 0) & (rng.random(len(nodes)) < 0.2)
    )
    return {
        "feature": np.where(
            is_leaf, -1, rng.integers(NUM_FEATURES - 1, size=len(nodes))
        ),
        "threshold": rng.integers(-2, 3, len(nodes)) / 2,
        "left_child": np.where(is_leaf, -1, 2 * nodes + 1),
        "right_child": np.where(is_leaf, -1, 2 * nodes + 2),
        "node_value": rng.normal(size=len(nodes)),
    }


def get_leaf_value(tree: dict, row: np.ndarray) -> float:
    node = 0
    while tree["feature"][node] != -1:
        node = tree[
            (
                "left_child"
                if row[tree["feature"][node]] <= tree["threshold"][node]
                else "right_child"
            )
        ][node]
    return tree["node_value"][node]


def compute_shapley_value(trees: list[dict], row: np.ndarray, feature: int) -> float:
    def compute_margin(coalition: tuple[int, ...]) -> float:
        masked_row = np.where(np.isin(np.arange(NUM_FEATURES), coalition), row, 0)
        return sum(get_leaf_value(tree, masked_row) for tree in trees)

    other_features = [other for other in range(NUM_FEATURES) if other != feature]
    return sum(
        (compute_margin((*coalition, feature)) - compute_margin(coalition))
        / (NUM_FEATURES * math.comb(NUM_FEATURES - 1, size))
        for size in range(NUM_FEATURES)
        for coalition in combinations(other_features, size)
    )


@pytest.fixture(scope="module")
def trees():
    rng = np.random.default_rng(6)
    return [generate_random_tree(rng, depth) for depth in (0, 1, 2, 3, 4, 5, 5, 6)]


@pytest.fixture(scope="module")
def inputs():
    return np.random.default_rng(7).integers(-6, 7, (2_500, NUM_FEATURES)) / 4


def test_vectorised_traversal_matches_row_by_row_traversal(trees, inputs):
    expected = np.cumsum(
        [[get_leaf_value(tree, row) for tree in trees] for row in inputs], axis=1
    )
    np.testing.assert_array_equal(
        tree_arrays.cumulative_leaf_sums(tree_arrays.pack_trees(trees), inputs),
        expected,
    )
    np.testing.assert_array_equal(
        tree_arrays.cumulative_leaf_sums(tree_arrays.pack_trees(trees[:1]), inputs),
        expected[:, :1],
    )


def test_contributions_match_exact_shapley_values(trees, inputs):
    actual = tree_arrays.compute_shapley_values(
        tree_arrays.pack_trees(trees), inputs[:40]
    )
    expected = [
        [compute_shapley_value(trees, row, feature) for feature in range(NUM_FEATURES)]
        for row in inputs[:40]
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert not actual[:, -1].any()


def test_input_columns_follow_saved_order_and_missing_columns_are_zero(spark):
    model_inputs = [
        ModelInput("state_encoded", 0, 1, ("OH", "TX")),
        ModelInput("absent", 5, 1),
        ModelInput("amount", 7, 1),
    ]
    df = create_local_df(
        spark, [(1.0, "TX"), (None, "unseen")], "amount double, state string"
    )
    result_df = df.select(*scoring.input_columns(df, model_inputs).values())
    assert [tuple(row) for row in result_df.collect()] == [(1, 0, 1), (0, 0, 7)]


def compute_margins_with_sql(
    folder: str, table: str, id_col: str, group_key: str
) -> dict:
    sql = f"select {id_col}, ln(p / (1 - p)) from {with_scores(table, id_col, group_key, 'gradient_boosting')}"
    return dict(zip(*run_sql(sql, folder).to_pydict().values()))


def test_contributions_sum_to_margin_minus_base_margin(
    spark, portfolio_dir, models_path, tmp_path
):
    rows = collect_rows(
        run_explanation(
            spark, APPLICATIONS.path(portfolio_dir), str(tmp_path), models_path
        )
    )
    feature_names = [
        model_input.name for model_input in load_bundle(spark, models_path).inputs
    ]
    margins = compute_margins_with_sql(
        portfolio_dir, "applications", "application_id", "batch_id"
    )

    assert {row["application_id"]: row["margin"] for row in rows} == pytest.approx(
        margins
    )
    for row in rows:
        assert sum(row["contributions"]) == pytest.approx(
            row["margin"] - row["base_margin"], abs=1e-9
        )
        assert row["top_feature"] == feature_names[np.argmax(row["contributions"])]
    importances = dict(
        zip(feature_names, np.abs([row["contributions"] for row in rows]).mean(axis=0))
    )
    assert read_json_file(tmp_path / "explainability_report.json")[
        "mean_absolute_contribution"
    ] == pytest.approx(importances)


def test_feature_shifts_sum_to_mean_margin_shift(spark, portfolio_dir):
    baseline_margins = compute_margins_with_sql(
        portfolio_dir, "loans", "loan_id", "1"
    ).values()
    current_margins = compute_margins_with_sql(
        portfolio_dir, "applications", "application_id", "batch_id"
    ).values()
    shifts = [
        row["shift"]
        for row in collect_rows(score_shift_attribution(spark, portfolio_dir))
    ]
    assert len(shifts) == 21
    assert sum(shifts) == pytest.approx(
        np.mean([*current_margins]) - np.mean([*baseline_margins])
    )


def test_shapley_computation_skips_unreachable_leaves(monkeypatch):
    nodes = np.arange(63)
    tree = {
        "feature": np.where(nodes < 31, np.log2(nodes + 1).astype(int), -1),
        "threshold": np.ones(63),
        "left_child": 2 * nodes + 1,
        "right_child": 2 * nodes + 2,
        "node_value": nodes / 7,
    }
    rows = np.zeros((100, NUM_FEATURES))
    rows[0, 0] = 2
    comparison_counts = []
    original_inside = tree_arrays._inside
    monkeypatch.setattr(
        tree_arrays,
        "_inside",
        lambda *args: comparison_counts.append(np.size(args[0]))
        or original_inside(*args),
    )
    actual = tree_arrays.compute_shapley_values(tree_arrays.pack_trees([tree]), rows)
    np.testing.assert_allclose(
        actual[0],
        [
            compute_shapley_value([tree], rows[0], feature)
            for feature in range(NUM_FEATURES)
        ],
    )
    assert not actual[1:].any() and sum(comparison_counts) < 3 * rows.size
