"""Streaming scoring of endpoint requests, with a single model or a weighted traffic split across models."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.risk import SCORE, decision_columns, loan_id_or_placeholder
from hearthrisk.functions.routing import assign_variant
from hearthrisk.functions.times import now_literal, timestamp_literal
from hearthrisk.operators.scoring import (
    probability,
    scaled_inputs,
    with_request_features,
)
from hearthrisk.operators.training import Settings
from hearthrisk.plans.scoring import PREDICTION_FIELDS
from hearthrisk.plans.training import PRODUCTION_BOOSTING, run_final_training
from hearthrisk.session import cached
from hearthrisk.sources import prediction_log, sinks
from hearthrisk.sources.bundles import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    ModelBundle,
    load_bundle,
    load_bundles,
    save_bundle,
)
from hearthrisk.sources.registry import APPROVED, ModelRegistry
from hearthrisk.sources.requests import (
    get_accepted_loans,
    get_rejected_requests,
    unpack_requests,
)
from hearthrisk.sources.schemas import BIGINT, INT, TEXT, TIMESTAMP, struct_of
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import LOANS, MODEL_BUNDLES, REQUESTS
from hearthrisk.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate,
    for_each_micro_batch,
)

SERVED_SCHEMA = struct_of(
    request_id=BIGINT,
    pos=INT,
    model_name=TEXT,
    **PREDICTION_FIELDS,
    received_ts=TIMESTAMP,
)
AB_WEIGHTS = {RANDOM_FOREST: 1.0, GRADIENT_BOOSTING: 3.0}

# Rollout plan for version 2: initial traffic weights, updated weights, and the cutover time.
ROLLOUT_WEIGHTS = {1: 3.0, 2: 1.0}
ROLLOUT_UPDATE = {1: 1.0, 2: 3.0}
ROLLOUT_TIME = datetime(2024, 4, 1)


def score_requests(
    loans_df: DataFrame, models: Mapping[str, ModelBundle], model_name_col: Column
) -> DataFrame:
    """Score each request's loans as one group, using the model that ``model_name_col`` selects for the request."""
    features_df = with_request_features(loans_df).withColumn(
        "model_name", model_name_col
    )
    score_cols = [
        probability(
            features_df,
            bundle,
            F.when(
                F.col("model_name") == name, scaled_inputs(features_df, bundle.inputs)
            ),
        )
        for name, bundle in models.items()
    ]
    return (
        features_df.withColumn(SCORE, F.coalesce(*score_cols))
        .withColumns(
            {
                **decision_columns(),
                "prediction_timestamp": now_literal(),
                "loan_id": loan_id_or_placeholder("pos"),
            }
        )
        .select(*SERVED_SCHEMA.names)
    )


def run_request_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    model_name: str = GRADIENT_BOOSTING,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    log_path: str | None = None,
) -> DataFrame:
    """Score each request exactly once, writing results to ``predictions`` and rejected requests to ``errors``.

    Scores are also appended to the prediction log at ``log_path``, if given.
    """
    bundle = load_bundle(spark, model_path, model_name)
    served_df = _serve(
        spark,
        input_path,
        output_path,
        {bundle.name: bundle},
        F.lit(bundle.name),
        options,
        log_path,
    )
    return served_df.drop("received_ts")


def run_ab_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    bundles_path: str,
    weights: Mapping[str, float] = AB_WEIGHTS,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    log_path: str | None = None,
) -> DataFrame:
    """Score each request with one model from a bundle table, routing by traffic weight."""
    models = dict(zip(weights, load_bundles(spark, bundles_path, tuple(weights))))
    return _serve(
        spark,
        input_path,
        output_path,
        models,
        assign_variant(F.col("request_id"), weights),
        options,
        log_path,
    )


def run_version_serving(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    registry_path: str,
    weights: Mapping[int, float],
    update: Mapping[int, float] | None = None,
    update_from: datetime | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    log_path: str | None = None,
) -> DataFrame:
    """Route requests across approved model registry versions by traffic weight.

    ``update`` overrides the weights for requests received at or after ``update_from``. Routing uses event time, so
    a late request is routed as if it had arrived on time. A later run may use different weights without changing
    predictions already served. Scores are appended to the prediction log at ``log_path`` (default:
    ``<output_path>/log``), with the model version as the variant.
    """
    if (update is None) != (update_from is None):
        raise ValueError("A weight update needs both its weights and its time")
    old_weights = {str(version): weight for version, weight in weights.items()}
    new_weights = old_weights | {
        str(version): weight for version, weight in (update or {}).items()
    }
    registry = ModelRegistry(spark, registry_path)
    models = {
        version: load_bundle(spark, registry.approved_model_path(int(version)))
        for version in new_weights
    }
    is_after_cutover = F.col("received_ts") >= timestamp_literal(
        update_from or datetime.max
    )
    version_col = F.when(
        is_after_cutover, assign_variant(F.col("request_id"), new_weights)
    ).otherwise(assign_variant(F.col("request_id"), old_weights))
    served_df = _serve(
        spark,
        input_path,
        output_path,
        models,
        version_col,
        options,
        log_path or f"{output_path}/log",
    )
    return served_df.select(
        *("request_id", "pos", "loan_id"),
        F.when(is_after_cutover, "after").otherwise("before").alias("phase"),
        F.col("model_name").cast("int").alias("model_version"),
        *(SCORE, "risk_category"),
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the loans in each valid request with the saved gradient boosting model."""
    scratch_path = new_scratch_path(spark, "serving")
    return run_request_scoring(
        spark, REQUESTS.path(data_dir), scratch_path, MODEL_BUNDLES.path(data_dir)
    ).drop("model_name")


def variant_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the loans in each valid request, routing 25% of requests to the random forest."""
    scratch_path = new_scratch_path(spark, "serving")
    served_df = run_ab_scoring(
        spark, REQUESTS.path(data_dir), scratch_path, MODEL_BUNDLES.path(data_dir)
    )
    return served_df.select(
        "request_id", "pos", "loan_id", "model_name", SCORE, "risk_category"
    )


def serve_registry_versions(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION_BOOSTING
) -> DataFrame:
    """Score loans during a rollout that shifts most traffic from the saved boosted model to a newly trained version."""
    scratch_path = new_scratch_path(spark, "rollout")
    registry_path = f"{scratch_path}/registry"
    save_bundle(
        spark,
        load_bundle(spark, MODEL_BUNDLES.path(data_dir)),
        f"{scratch_path}/current",
    )
    run_final_training(spark, LOANS.path(data_dir), f"{scratch_path}/new", settings)
    registry = ModelRegistry(spark, registry_path)
    for name, path in (
        (GRADIENT_BOOSTING, f"{scratch_path}/current"),
        (settings.name, f"{scratch_path}/new"),
    ):
        registry.decide(registry.register(name, path, {}), APPROVED)
    rollout = ROLLOUT_WEIGHTS, ROLLOUT_UPDATE, ROLLOUT_TIME
    return run_version_serving(
        spark,
        REQUESTS.path(data_dir),
        f"{scratch_path}/serving",
        registry_path,
        *rollout,
    )


def _serve(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    models: Mapping[str, ModelBundle],
    model_name_col: Column,
    options: StreamOptions,
    log_path: str | None,
) -> DataFrame:
    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        partition = f"increment={micro_batch_id}"
        with cached(unpack_requests(batch_df)) as unpacked_df:
            # Keep replays idempotent: don't rescore a completed micro-batch, even if the weights have changed.
            if not sinks.is_complete(spark, f"{output_path}/predictions/{partition}"):
                predictions_df = score_requests(
                    get_accepted_loans(unpacked_df), models, model_name_col
                )
                sinks.write(predictions_df, f"{output_path}/predictions", partition)
            sinks.write(
                get_rejected_requests(unpacked_df), f"{output_path}/errors", partition
            )
        if log_path:
            served_df = sinks.read_complete(
                spark, f"{output_path}/predictions/{partition}", SERVED_SCHEMA
            )
            prediction_log.append(
                prediction_log.from_request_scores(served_df), log_path
            )

    requests_df = REQUESTS.stream(spark, input_path, options.files_per_batch).drop(
        "accept_type"
    )
    for_each_micro_batch(
        deduplicate(requests_df, "request_id", options),
        "append",
        process_batch,
        output_path,
        options,
    )
    return sinks.read_complete(
        spark, f"{output_path}/predictions/increment=*", SERVED_SCHEMA
    )
