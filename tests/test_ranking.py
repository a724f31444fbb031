"""Test running totals and ranking metrics against row-by-row reference implementations."""

import random
from itertools import accumulate

import numpy as np
import pytest

from hearthrisk.operators.ranking import (
    compute_auc_by_group,
    compute_curve_points,
    summarize_curve,
)
from hearthrisk.operators.running import with_running_totals
from hearthrisk.sources.schemas import create_local_df
from tests.comparing import collect_as_map, pairwise_auc, collect_rows

SCHEMA = "variant string, default_probability double, default_flag int"


@pytest.fixture(scope="module")
def scored(spark):
    """Return scored groups: a large one with ties, one with near-equal scores, a null key, and two with one class."""
    rng = random.Random(3)
    rows = [
        ("tied", round(p := rng.random(), 1), int(rng.random() < p)) for _ in range(600)
    ]
    rows += [
        ("narrow", 0.5 + (p := rng.random()) * 1e-9, int(rng.random() < p))
        for _ in range(300)
    ]
    rows += [
        (None, 0.0, 0),
        (None, -0.0, 1),
        (None, 1.0, 1),
        ("sound", 0.3, 0),
        ("defaulted", 0.3, 1),
    ]
    return create_local_df(spark, rows, SCHEMA)


def collect_variant_rows(scored_df, variant):
    return [row for row in collect_rows(scored_df) if row["variant"] == variant]


def test_running_totals_accumulate_across_partitions(spark):
    rows = [("hot", position, position % 7) for position in range(500)] + [
        (None, 1, 4),
        (None, 2, 5),
        ("small", 0, 3),
    ]
    totals_df = with_running_totals(
        create_local_df(spark, rows, "key string, place int, n int"),
        ["key"],
        ["place"],
        ["n"],
    )
    actual = collect_rows(totals_df.orderBy("place"))
    for key in ("hot", None, "small"):
        amounts = [n for row_key, _, n in rows if row_key == key]
        assert [row["running_n"] for row in actual if row["key"] == key] == list(
            accumulate(amounts)
        )
        assert {row["total_n"] for row in actual if row["key"] == key} == {sum(amounts)}


def test_both_auc_implementations_match_pairwise_auc(spark, scored):
    variants = ("tied", "narrow", None, "sound", "defaulted")
    expected = pytest.approx(
        {
            variant: pairwise_auc(collect_variant_rows(scored, variant))
            for variant in variants
        },
        abs=1e-12,
    )
    assert (
        collect_as_map(compute_auc_by_group(scored, ["variant"]), "variant", "auc")
        == expected
    )
    assert (
        collect_as_map(
            summarize_curve(compute_curve_points(scored, ["variant"]), ["variant"]),
            "variant",
            "auc",
        )
        == expected
    )


def test_average_precision_equals_mean_precision_over_positives(spark, scored):
    rows = collect_variant_rows(scored, "tied")
    scores, labels = (
        np.array([row[name] for row in rows])
        for name in ("default_probability", "default_flag")
    )
    summary_df = summarize_curve(compute_curve_points(scored, ["variant"]), ["variant"])
    actual = collect_as_map(summary_df, "variant", "average_precision")
    assert actual["tied"] == pytest.approx(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
    assert (actual["defaulted"], actual["sound"]) == (1.0, None)


def test_auc_standard_error_matches_bootstrap_estimate(spark, scored):
    rows = collect_variant_rows(scored, "narrow")
    rng = random.Random(4)
    bootstrap_aucs = [
        pairwise_auc(rng.choices(rows, k=len(rows))) for _ in range(1_000)
    ]
    actual = collect_as_map(
        summarize_curve(compute_curve_points(scored, ["variant"]), ["variant"]),
        "variant",
        "auc_std",
    )
    assert actual["narrow"] == pytest.approx(np.std(bootstrap_aucs), rel=0.1)
    assert actual["sound"] is None
