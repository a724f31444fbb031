"""Test exact quantiles against NumPy for small, large and mixed group sizes."""

import random
from fractions import Fraction

import numpy as np
import pytest

from hearthrisk.operators.quantiles import (
    MEDIAN,
    QuantileLevels,
    collect_quantiles,
    compute_quantiles_by_key,
)
from hearthrisk.sources.schemas import create_local_df

COLUMNS = ("smooth", "tied", "sparse", "empty")
SCHEMA = "key string, " + ", ".join(f"{name} double" for name in COLUMNS)
FRACTIONS = (Fraction(0), Fraction(1, 5), Fraction(1, 2), Fraction(19, 20), Fraction(1))


def sample(sizes: dict[str, int]) -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            key,
            rng.lognormvariate(0, 4),
            rng.choice([-1.0, -0.0, 0.0, 7.0]),
            None if i % 40 else float(i),
            None,
        )
        for key, size in sizes.items()
        for i in range(size)
    ]


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize(
    "levels",
    [QuantileLevels(FRACTIONS), MEDIAN, QuantileLevels(FRACTIONS, interpolate=False)],
)
@pytest.mark.parametrize(
    "sizes",
    [
        {"one": 1, "two": 2, "some": 41},
        {"even": 900, "odd": 301},
        {"hot": 1_500, "one": 1, "some": 60},
    ],
    ids=["small", "large", "mixed"],
)
def test_quantiles_match_numpy(spark, sizes, levels):
    rows = sample(sizes)
    method = "linear" if levels.interpolate else "lower"
    actual = compute_quantiles_by_key(
        create_local_df(spark, rows, SCHEMA), "key", COLUMNS, levels
    )
    groups = actual.rows.collect()

    assert actual.size == len(groups) == len(sizes)
    for group in groups:
        assert len(group.quantiles) == len(COLUMNS)
        for column_index, quantiles in enumerate(group.quantiles, start=1):
            values = [
                row[column_index]
                for row in rows
                if row[0] == group.key and row[column_index] is not None
            ]
            expected = [
                np.quantile(values, float(q), method=method) if values else None
                for q in levels.fractions
            ]
            assert quantiles == (
                pytest.approx(expected, rel=1e-12) if values else expected
            )


@pytest.mark.usefixtures("low_limits")
def test_median_interpolates_between_two_clusters(spark):
    df = spark.range(1_000).selectExpr("if(id < 500, 1d, 9d) as value")
    assert collect_quantiles(df, ["value"], MEDIAN) == {"value": [5.0]}


def test_empty_dataframe_returns_null_quantiles(spark):
    assert collect_quantiles(
        create_local_df(spark, [], "value double"), ["value"], MEDIAN
    ) == {"value": [None]}
