"""Tests for dataset splits, folds, and the preprocessing artifacts used by downstream jobs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthrisk.operators import encoding
from hearthrisk.plans.preparation import run_encoder_fit, run_split
from hearthrisk.sources.tables import LOANS
from tests import made_up
from tests.comparing import collect_as_map


def make_labelled_df(spark, n_non_defaults: int, n_defaults: int):
    return spark.range(n_non_defaults + n_defaults).select(
        "id", (F.col("id") < n_defaults).cast("int").alias("default_flag")
    )


def test_each_labelled_loan_is_written_to_exactly_one_split(
    spark, portfolio_dir, tmp_path
):
    splits = collect_as_map(
        run_split(spark, LOANS.path(portfolio_dir), str(tmp_path), share=0.25),
        "loan_id",
        "split",
    )
    assert splits.keys() == {loan["loan_id"] for loan in made_up.generate_loans(1_200)}
    assert Counter(splits.values())["validation"] == pytest.approx(300, abs=1)
    for name in ("train", "validation"):
        written_ids = [
            row.loan_id for row in LOANS.read(spark, f"{tmp_path}/{name}").collect()
        ]
        assert sorted(written_ids) == sorted(
            loan_id for loan_id, split in splits.items() if split == name
        )


def test_saved_classes_follow_code_point_order(spark, tmp_path):
    states = ["", " a", "B", "Unknown", "a", "é", "Ａ", "\U0001f3e0"]
    loans = [
        loan | {"state": state}
        for loan, state in zip(made_up.generate_loans(9), [None, *reversed(states)])
    ]
    run_encoder_fit(spark, made_up.write_table(tmp_path, LOANS, loans), str(tmp_path))
    classes_df = encoding.load_classes(spark, f"{tmp_path}/classes").filter(
        "column_name = 'state'"
    )
    assert collect_as_map(classes_df, "code", "class_value") == dict(enumerate(states))
    assert encoding.collect_model_classes(classes_df, ["state"]) == {
        "state": tuple(states)
    }


def test_high_cardinality_column_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_MODEL_CLASSES", 10)
    remarks_df = spark.range(11).selectExpr("string(id) as remark")
    with pytest.raises(ValueError, match="not a category"):
        encoding.collect_model_classes(
            encoding.count_classes(remarks_df, ["remark"]), ["remark"]
        )
