"""Tests for registering and serving saved and retrained models."""

import json
import math
import shutil
from pathlib import Path

import pytest
from hearthrisk.sources import storage
from hearthrisk.sources.bundles import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    load_bundle,
    load_bundles,
    save_bundle,
)
from hearthrisk.sources.registry import APPROVED, PENDING, ModelRegistry
from hearthrisk.sources.tables import PREDICTIONS, REQUESTS
from hearthrisk.streaming import request_scoring
from tests.comparing import models_match
from tests.made_up import SAMPLE_LOAN, NOON, write_rows, write_table
from tests.test_streaming import delete_checkpoint_commits


def test_interrupted_save_preserves_previous_model(
    spark, models_path, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    boosted, forest = load_bundles(
        spark, models_path, (GRADIENT_BOOSTING, RANDOM_FOREST)
    )
    boosted_path = save_bundle(spark, boosted, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(storage, "write_document", simulate_crash)
        save_bundle(spark, forest, str(tmp_path))
    assert models_match(load_bundle(spark, str(tmp_path)), boosted)
    save_bundle(spark, forest, str(tmp_path))
    assert models_match(load_bundle(spark, str(tmp_path)), forest) and models_match(
        load_bundle(spark, boosted_path), boosted
    )


def test_routing_weight_update_does_not_affect_served_requests(
    spark, models_path, tmp_path
):
    def serve_batch(weights: dict, batch_id: int) -> dict:
        request = {
            "received_ts": NOON,
            "content_type": "application/json",
            "body": json.dumps(SAMPLE_LOAN),
        }
        write_rows(
            tmp_path / "in" / f"{batch_id}.parquet",
            REQUESTS,
            [request | {"request_id": i} for i in (0, batch_id)],
        )
        paths = (f"{tmp_path}/{name}" for name in ("in", "out", "registry"))
        responses_df = request_scoring.run_version_serving(spark, *paths, weights)
        return sorted(responses_df.select("request_id", "model_version").collect())

    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    bundle_path = save_bundle(
        spark, load_bundle(spark, models_path), f"{tmp_path}/model"
    )
    for status in (APPROVED, APPROVED, PENDING):
        registry.register(GRADIENT_BOOSTING, bundle_path, {}, approval_status=status)
    with pytest.raises(ValueError, match="no approved model of version 3"):
        serve_batch({3: 1}, batch_id=1)
    assert serve_batch({1: 1}, batch_id=1) == [(0, 1), (1, 1)]
    delete_checkpoint_commits(tmp_path / "out")
    assert serve_batch({2: 1}, batch_id=2) == [(0, 1), (1, 1), (2, 2)]
    assert sorted(
        row.variant for row in PREDICTIONS.read(spark, f"{tmp_path}/out/log").collect()
    ) == ["1", "1", "2"]
