"""Test that moments for multiple columns are computed in one narrow aggregation with a cheap grouping key."""

from hearthrisk.operators.columns import compute_column_moments
from hearthrisk.sources.schemas import create_local_df


def test_moments_are_aggregated_by_column_position(spark, capsys):
    df = create_local_df(
        spark,
        [("a", 1.0, 4), (None, 3.0, None)],
        "text string, amount double, term int",
    )
    moments_df = compute_column_moments(df)
    assert sorted(map(tuple, moments_df.collect())) == [
        ("amount", 2, 0, 2.0, 1.0, 1.0, 3.0),
        ("term", 1, 1, 4.0, 0.0, 4.0, 4.0),
        ("text", 1, 1, None, None, None, None),
    ]
    moments_df.explain()
    assert "HashAggregate(keys=[position" in capsys.readouterr().out
