"""Model registration jobs for saved models and for challengers retrained on new outcomes."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.risk import LABEL, SCORE
from hearthrisk.operators import live_scores, scoring, segments
from hearthrisk.operators.encoding import known_or_unknown
from hearthrisk.operators.model_selection import compare_models
from hearthrisk.operators.running import with_running_totals
from hearthrisk.operators.training import Settings, train
from hearthrisk.plans.model_validation import compute_quality_metrics
from hearthrisk.plans.preparation import load_labelled_loans
from hearthrisk.plans.release import LINKED_REPORTS, ReleaseCheck
from hearthrisk.plans.stages import new_run_id
from hearthrisk.plans.training import PRODUCTION_BOOSTING, training_set
from hearthrisk.policy import MIN_AUC, MIN_IMPACT_RATIO, VALIDATION_FRACTION
from hearthrisk.session import run_concurrently
from hearthrisk.sources import sinks
from hearthrisk.sources.bundles import (
    GRADIENT_BOOSTING,
    ModelBundle,
    load_all_bundles,
    load_bundle,
    save_bundle,
)
from hearthrisk.sources.registry import PENDING, ModelRegistry, check_status
from hearthrisk.sources.schemas import as_struct, create_local_df
from hearthrisk.sources.storage import checkpoint, new_scratch_path, write_document
from hearthrisk.sources.tables import (
    APPLICATIONS,
    LOAN_FIELDS,
    LOANS,
    MODEL_BUNDLES,
    OUTCOMES,
)

_REGISTRATION_SCHEMA = (
    "model_name string, n bigint, auc double, impact_ratio double, min_segment_auc double, failed_checks string, "
    "verdict string, model_version int, approval_status string"
)


@dataclass(frozen=True)
class RegistrationThresholds:
    """Minimum overall AUC, age group impact ratio and per-segment AUC required to register a saved model."""

    min_auc: float = MIN_AUC
    min_impact_ratio: float = MIN_IMPACT_RATIO
    min_segment_auc: float = 0.5


def run_registration(
    spark: SparkSession,
    model_path: str,
    test_data_path: str,
    registry_path: str,
    output_path: str,
    approval_status: str = PENDING,
    limits: RegistrationThresholds = RegistrationThresholds(),
) -> DataFrame:
    """Validate a saved model, or every model in a bundle table, and register those that pass, without retraining.

    Test results and quality, bias and stability reports are written for every model. Passing models are copied to
    keep registered versions immutable, and are linked to those reports and an explainability report.
    """
    check_status(approval_status)
    run_path = f"{output_path}/{new_run_id('registration')}"
    registry = ModelRegistry(spark, registry_path)
    loans = checkpoint(
        scoring.with_imputed_features(load_labelled_loans(spark, test_data_path))
    )
    bundles = load_all_bundles(spark, model_path)
    n_loans = loans.count()
    tasks = [
        partial(
            list, _validate_model(loans, bundle, f"{run_path}/{bundle.name}", limits)
        )
        for bundle in bundles
    ]
    rows = []
    for bundle, checks in zip(bundles, run_concurrently(spark, tasks)):
        artifact_dir = f"{run_path}/{bundle.name}"
        results = [{**check._asdict(), "status": check.status} for check in checks]
        write_document(spark, f"{artifact_dir}/test_results.json", results)
        metrics = {check.check_name: check.value for check in checks}
        if failed_stages := ",".join(
            check.stage for check in checks if check.status == "FAILED"
        ):
            rows.append(
                (
                    bundle.name,
                    n_loans,
                    *metrics.values(),
                    failed_stages,
                    "NEEDS REVIEW",
                    None,
                    None,
                )
            )
            continue
        report_paths = {
            kind: f"{artifact_dir}/{name}" for kind, name in LINKED_REPORTS.items()
        }
        explanations = scoring.with_explanations(loans, bundle)
        write_document(
            spark,
            report_paths["explainability"],
            scoring.build_explainability_report(explanations, bundle),
        )
        bundle_path = save_bundle(spark, bundle, f"{artifact_dir}/model")
        version = registry.register(
            bundle.name, bundle_path, metrics, report_paths, approval_status
        )
        rows.append(
            (
                bundle.name,
                n_loans,
                *metrics.values(),
                "",
                "PASSED",
                version,
                approval_status,
            )
        )
    column_names = as_struct(_REGISTRATION_SCHEMA).names
    write_document(
        spark,
        f"{run_path}/registration_report.json",
        [dict(zip(column_names, row)) for row in rows],
    )
    return create_local_df(spark, rows, _REGISTRATION_SCHEMA)


def run_retraining(
    spark: SparkSession,
    loans_path: str,
    applications_path: str,
    outcomes_path: str,
    model_path: str,
    registry_path: str,
    output_path: str,
    model_name: str = GRADIENT_BOOSTING,
    settings: Settings = PRODUCTION_BOOSTING,
) -> DataFrame:
    """Train a challenger on historical loans and labelled applications; register it if it outperforms the current model.

    Holds out the latest 20% of labelled applications and returns both models' scores for them. An application replaces
    the historical row with the same loan_id. The challenger must also exceed ``MIN_AUC`` and is left pending approval.
    """
    run_path = f"{output_path}/{new_run_id('retraining')}"
    current_model = load_bundle(spark, model_path, model_name)
    labelled = _label_applications(
        APPLICATIONS.read(spark, applications_path), OUTCOMES.read(spark, outcomes_path)
    )
    historical_loans = load_labelled_loans(spark, loans_path).join(
        labelled, "loan_id", "anti"
    )
    columns = [*LOAN_FIELDS, LABEL]
    train_data = training_set(
        historical_loans.select(*columns).union(
            labelled.filter("not held_out").select(*columns)
        )
    )
    challenger_path = save_bundle(
        spark, train(train_data, settings), f"{run_path}/model"
    )
    models = {
        "current": current_model,
        "challenger": load_bundle(spark, challenger_path),
    }

    held_out = scoring.with_imputed_features(labelled.filter("held_out"))
    score_cols = (
        scoring.probability(held_out, bundle).alias(f"p_{role}")
        for role, bundle in models.items()
    )
    scored = sinks.write_table(
        held_out.select("loan_id", "application_id", LABEL, *score_cols),
        run_path,
        "held_out_scores",
    )
    comparison = compare_models(
        scored, {role: F.col(f"p_{role}") for role in models}
    ).select("model_name", "auc")
    aucs = {
        f"auc_{role}": auc
        for role, auc in (dict.fromkeys(models) | dict(comparison.collect())).items()
    }
    should_promote = aucs["auc_challenger"] is not None and aucs[
        "auc_challenger"
    ] > max(aucs["auc_current"], MIN_AUC)
    report = {
        "n_train": train_data.rows.count(),
        "n_held_out": scored.count(),
        **aucs,
        "promote": should_promote,
    }
    report_paths = {"comparison": f"{run_path}/comparison_report.json"}
    write_document(spark, report_paths["comparison"], report)
    if should_promote:
        ModelRegistry(spark, registry_path).register(
            settings.name, challenger_path, aucs, report_paths
        )
    return scored.select(
        "*",
        F.lit(report["n_train"]).cast("bigint").alias("n_train"),
        *(F.lit(auc).cast("double").alias(name) for name, auc in aucs.items()),
        F.lit(should_promote).alias("promote"),
    )


def register_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's validation metrics and status, plus its version in a new registry if it passed."""
    scratch_path = new_scratch_path(spark, "registration")
    return run_registration(
        spark,
        MODEL_BUNDLES.path(data_dir),
        LOANS.path(data_dir),
        f"{scratch_path}/registry",
        scratch_path,
    )


def retrain_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest labelled applications with the saved boosted model and a retrained challenger."""
    scratch_path = new_scratch_path(spark, "retraining")
    paths = (
        table.path(data_dir) for table in (LOANS, APPLICATIONS, OUTCOMES, MODEL_BUNDLES)
    )
    return run_retraining(spark, *paths, f"{scratch_path}/registry", scratch_path)


def _validate_model(
    loans: DataFrame, bundle: ModelBundle, folder: str, limits: RegistrationThresholds
) -> Iterator[ReleaseCheck]:
    """Write a model's validation reports and yield its checks. Categorical segments use the model's encoder classes."""

    def normalize_category(name: str) -> Column:
        return (
            known_or_unknown(name, bundle.encoders[name])
            if name in bundle.encoders
            else F.col(name)
        )

    categorical_cols = (
        normalize_category(name).alias(name) for name in ("state", "loan_purpose")
    )
    score_col = scoring.probability(loans, bundle).alias(SCORE)
    scored = checkpoint(
        loans.select(LABEL, score_col, "loan_amount", "borrower_age", *categorical_cols)
    )

    metrics = compute_quality_metrics(scored, []).first()
    write_document(
        loans.sparkSession,
        f"{folder}/{LINKED_REPORTS['model_quality']}",
        metrics.asDict(),
    )
    yield ReleaseCheck("performance", "auc", metrics.auc, ">", limits.min_auc)

    parity = sinks.publish_report(
        segments.compute_age_group_parity(scored, []), folder, LINKED_REPORTS["bias"]
    )
    yield ReleaseCheck(
        "bias",
        "impact_ratio",
        parity.agg(F.min("impact_ratio")).first()[0],
        ">=",
        limits.min_impact_ratio,
    )

    binned = scored.withColumn(
        "loan_amount_quintile", segments.quantile_bin(scored, "loan_amount")
    )
    by_segment = sinks.publish_report(
        segments.compute_segment_performance(binned, []),
        folder,
        LINKED_REPORTS["stability"],
    )
    yield ReleaseCheck(
        "stability",
        "min_segment_auc",
        by_segment.agg(F.min("auc")).first()[0],
        ">=",
        limits.min_segment_auc,
    )


def _label_applications(applications: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each loan's latest application to its latest label and flag the most recent applications as ``held_out``."""
    labels = live_scores.filter_valid_outcomes(outcomes).groupBy("loan_id")
    labels = labels.agg(
        F.max(live_scores.outcome_struct())[LABEL].alias(LABEL),
        F.lit(1).cast("bigint").alias("loans"),
    )
    latest = live_scores.get_latest_applications(
        applications, *(name for name in LOAN_FIELDS if name != "loan_id")
    )
    newest_first = [F.desc("received_ts"), F.desc("application_id")]
    ranked = with_running_totals(
        latest.join(labels, "loan_id"), [], newest_first, ["loans"]
    )
    is_held_out = F.col("running_loans") <= F.floor(
        F.col("total_loans") * VALIDATION_FRACTION + 0.5
    )
    return checkpoint(
        ranked.select(
            "application_id", *LOAN_FIELDS, LABEL, is_held_out.alias("held_out")
        )
    )
