"""Test approximate statistics against their error bounds and fitted values against independent computations."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from hearthrisk.operators.calibration import fit_calibration
from hearthrisk.operators.drift import chi_square_tail, chi_square_test
from hearthrisk.operators.endpoint_calls import LATENCY_PERCENTILES
from hearthrisk.operators.run_results import PERCENTILES
from hearthrisk.plans import data_quality, monitoring, monitoring_sql, run_reports
from hearthrisk.sources.schemas import create_local_df
from hearthrisk.sources.tables import (
    APPLICATIONS,
    INVOCATIONS,
    LOAN_FIELDS,
    NUMBER_FIELDS,
    OUTCOMES,
    PREDICTIONS,
)
from tests.comparing import assert_matches_sql, collect_rows
from tests.made_up import NOON, applications, make_prediction, write_table


def logistic(margin):
    return 1 / (1 + np.exp(-margin))


def is_present(value) -> bool:
    return isinstance(value, str) or (value is not None and math.isfinite(value))


def assert_ranks_within(row: dict, levels: dict, values: list[float], error: float):
    sorted_values = sorted(values)
    tolerance = error * len(values) + 1
    for name, level in levels.items():
        min_rank = bisect_left(sorted_values, row[name])
        max_rank = bisect_right(sorted_values, row[name])
        assert min_rank - tolerance <= level * len(values) <= max_rank + tolerance


def test_score_percentiles_per_run_and_overall(spark, tmp_path):
    rng = random.Random(1)
    runs = {
        "large": [rng.betavariate(1, 9) for _ in range(30_000)],
        "all": [-0.5, 0.2, 0.2, 1.5],
        "unusable": [],
    }
    rows = [
        make_prediction(0, p, run_id=run)
        for run, scores in runs.items()
        for p in [*scores, None, math.nan, math.inf]
    ]
    write_table(
        tmp_path,
        PREDICTIONS,
        [row | {"prediction_id": index} for index, row in enumerate(rows)],
    )

    actual = collect_rows(run_reports.probability_stats_approx(spark, str(tmp_path)))
    assert {(row["scope"], row["run_id"]) for row in actual} == {
        ("run", "large"),
        ("run", "all"),
        ("all", "all"),
    }
    for row in actual:
        scores = (
            runs[row["run_id"]]
            if row["scope"] == "run"
            else runs["large"] + runs["all"]
        )
        assert (row["n"], row["min_probability"], row["max_probability"]) == (
            len(scores),
            min(scores),
            max(scores),
        )
        assert row["mean_probability"] == pytest.approx(np.mean(scores))
        assert_ranks_within(row, PERCENTILES, scores, error=0.001)


def test_latency_percentiles_exclude_duplicate_and_invalid_invocations(spark, tmp_path):
    rng = random.Random(2)
    latencies = [0.0, *(rng.lognormvariate(4, 1) for _ in range(20_000))]
    calls = [
        {
            "invocation_id": index,
            "invoked_ts": NOON,
            "variant": "blue",
            "latency_ms": latency,
            "status_code": 500,
        }
        for index, latency in enumerate([*latencies, None, math.nan, -1.0])
    ]
    write_table(
        tmp_path,
        INVOCATIONS,
        calls + calls[:1] * 9_000 + [calls[1] | {"invocation_id": -1, "variant": None}],
    )

    (row,) = collect_rows(monitoring.latency_percentiles(spark, str(tmp_path)))
    assert (row["day"], row["n"], row["max_ms"]) == (
        NOON.date(),
        len(latencies),
        max(latencies),
    )
    assert_ranks_within(row, LATENCY_PERCENTILES, latencies, error=0.001)


def test_approx_profile_has_exact_missing_counts_and_bounded_estimates(spark, tmp_path):
    rows = [row | {"down_payment": None} for row in applications(20_000)]
    write_table(tmp_path, APPLICATIONS, rows)

    profile = collect_rows(data_quality.data_profile_approx(spark, str(tmp_path)))
    assert sorted(stats["column_name"] for stats in profile) == sorted(LOAN_FIELDS)
    for stats in profile:
        values = [
            value for row in rows if is_present(value := row[stats["column_name"]])
        ]
        assert (stats["n_present"], stats["n_missing"]) == (
            len(values),
            len(rows) - len(values),
        )
        assert stats["n_distinct"] == pytest.approx(len(set(values)), rel=0.03)
        if values and stats["column_name"] in NUMBER_FIELDS:
            assert_ranks_within(
                stats, {"q1": 0.25, "median": 0.5, "q3": 0.75}, values, error=0.002
            )
        else:
            assert stats["q1"] is stats["median"] is stats["q3"] is None


def test_approx_rolling_auc_is_within_tolerance_across_score_distributions(
    spark, tmp_path
):
    rng = random.Random(3)
    transforms = {
        "smooth": lambda p: p,
        "tied": lambda p: round(p, 1),
        "narrow": lambda p: 0.5 + p * 1e-9,
    }
    rows = [
        make_prediction(-1, 0.5, "sound", variant="rare"),
        make_prediction(-2, math.nan, "sound"),
        make_prediction(-3, 0.5),
    ]
    for prediction_id in range(24_000):
        p, variant, day = (
            rng.random(),
            rng.choice(list(transforms)),
            rng.choice([0, 0, 0, 1, 6, 7, 20]),
        )
        loan_id = "defaulted" if rng.random() < p * p else "sound"
        rows.append(
            make_prediction(
                prediction_id, transforms[variant](p), loan_id, day, variant=variant
            )
        )
    write_table(tmp_path, PREDICTIONS, rows + rows[:500])
    outcomes = [
        ("sound", 1, NOON),
        ("sound", 0, NOON + timedelta(days=1)),
        ("defaulted", 1, NOON),
    ]
    write_table(
        tmp_path,
        OUTCOMES,
        [dict(zip(OUTCOMES.schema.names, (i, *row))) for i, row in enumerate(outcomes)],
    )

    result_df = monitoring.rolling_auc_approx(spark, str(tmp_path))
    assert_matches_sql(
        result_df, monitoring_sql.EXACT_WEEKLY_AUC, str(tmp_path), tolerance=0.0035
    )


@pytest.fixture(scope="module")
def calibration_cases():
    """Return (score, label) pairs sampled from a known intercept and slope, plus edge cases such as no finite fit."""
    rng = random.Random(4)

    def generate_samples(intercept: float, slope: float) -> list[tuple[float, int]]:
        logits = [rng.gauss(-1, 2) for _ in range(2_000)]
        return [
            (logistic(x), int(rng.random() < logistic(intercept + slope * x)))
            for x in logits
        ]

    return {
        "too extreme": generate_samples(0.5, 0.4),
        "inverted": generate_samples(-3, -4),
        "barely overlapping": [(0.01, 0), (0.5, 1), (0.5001, 0), (0.99, 1)],
        "separated": [(0.1, 0), (0.4, 0), (0.4, 1), (0.9, 1)],
        "one class": [(0.1, 0), (0.2, 0)],
        "one score": [(0.3, 0), (0.3, 1)],
    }


@pytest.fixture(scope="module")
def calibration_fits(spark, calibration_cases):
    rows = [
        (name, *pair)
        for name, pairs in calibration_cases.items()
        for pair in [*pairs, (0.0, 1), (1.0, 0)]
    ]
    scored_df = create_local_df(
        spark, rows, "variant string, default_probability double, default_flag int"
    )
    return {
        row["variant"]: row
        for row in collect_rows(fit_calibration(scored_df, "variant"))
    }


@pytest.mark.parametrize("variant", ["too extreme", "inverted", "barely overlapping"])
def test_calibration_fit_has_zero_log_likelihood_gradient(
    calibration_cases, calibration_fits, variant
):
    fit = calibration_fits[variant]
    scores, labels = np.array(calibration_cases[variant]).T
    logits = np.log(scores / (1 - scores))
    fitted = logistic(fit["intercept"] + fit["slope"] * logits)

    def log_loss(probabilities):
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()

    assert fit["n"] == len(labels)
    assert [
        np.mean(labels - fitted),
        np.mean((labels - fitted) * logits),
    ] == pytest.approx([0, 0], abs=1e-11)
    assert (fit["log_loss_before"], fit["log_loss_after"]) == pytest.approx(
        (log_loss(scores), log_loss(fitted))
    )


@pytest.mark.parametrize("variant", ["separated", "one class", "one score"])
def test_calibration_returns_nulls_without_finite_fit(calibration_fits, variant):
    fit = calibration_fits[variant]
    assert fit["intercept"] is fit["slope"] is fit["log_loss_after"] is None
    assert fit["log_loss_before"] > 0


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 3.8415), (2, 5.9915), (5, 11.0705), (1_000, 1_074.679)],
)
def test_chi_square_tail_at_five_percent_critical_values(degrees, critical):
    assert chi_square_tail(critical, degrees) == pytest.approx(0.05, abs=1e-5)


def test_chi_square_test_on_hand_computed_tables(spark):
    baseline_df = spark.range(100).selectExpr(
        "if(id < 60, 'a', null) as moved", "'a' as fixed", "'old' as replaced"
    )
    current_df = spark.range(100).selectExpr(
        "if(id < 40, 'a', 'Unknown') as moved", "'a' as fixed", "'new' as replaced"
    )
    moved, fixed, replaced = (
        tuple(row)
        for row in chi_square_test(
            baseline_df, current_df, baseline_df.columns
        ).collect()
    )
    assert moved == ("moved", 2, 0, pytest.approx(8), pytest.approx(math.erfc(2)), True)
    assert fixed == ("fixed", 1, 0, 0, 1, False)
    assert replaced == ("replaced", 2, 1, pytest.approx(200), 0, True)
    assert tuple(
        chi_square_test(baseline_df, current_df.limit(0), ["fixed"]).first()
    ) == ("fixed", 1, 0, None, None, None)
