"""Release gate: validation checks a new model must pass before it is submitted for manual approval."""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.features import NUMERIC_FEATURES
from hearthrisk.functions.risk import LABEL, SCORE, is_probability, score_range_index
from hearthrisk.operators import drift, scoring, segments
from hearthrisk.operators.imputation import fill_missing
from hearthrisk.operators.profiling import compute_approximate_profile
from hearthrisk.operators.rules import LOAN_RULES
from hearthrisk.operators.splitting import TRAIN, VALIDATION, class_sizes, with_split
from hearthrisk.operators.training import Settings, train
from hearthrisk.plans.data_quality import validate_table
from hearthrisk.plans.model_validation import compute_quality_metrics
from hearthrisk.plans.preparation import load_labelled_loans
from hearthrisk.plans.stages import StageLog, new_run_id
from hearthrisk.plans.training import (
    PRODUCTION_BOOSTING,
    training_set,
    write_importances,
)
from hearthrisk.policy import MIN_AUC, MIN_GROUP_SIZE, MIN_IMPACT_RATIO, SCORE_RANGES
from hearthrisk.session import run_concurrently
from hearthrisk.sources import sinks
from hearthrisk.sources.bundles import ModelBundle, load_bundle, save_bundle
from hearthrisk.sources.registry import PENDING, ModelRegistry
from hearthrisk.sources.schemas import create_local_df
from hearthrisk.sources.storage import checkpoint, new_scratch_path, write_document
from hearthrisk.sources.tables import APPLICATIONS, LOAN_FIELDS, LOANS

BLOCKED = "Blocked"
# Reports linked to a registered model version, mapped to their names in the reports directory.
LINKED_REPORTS = {
    "model_quality": "model_quality.json",
    "bias": "bias_report",
    "stability": "stability_report",
    "explainability": "explainability_report.json",
}

_COMPARISONS = {">": operator.gt, ">=": operator.ge, "<=": operator.le}


@dataclass(frozen=True)
class ReleaseThresholds:
    """Thresholds for the release checks. The minimum impact ratio follows the fair lending four-fifths rule."""

    min_valid_share: float = 0.8
    min_class_size: int = MIN_GROUP_SIZE
    min_auc: float = MIN_AUC
    min_impact_ratio: float = MIN_IMPACT_RATIO
    min_segment_auc: float = 0.6
    min_segment_size: int = 150
    max_score_shift: float = 0.25
    max_feature_share: float = 0.5


class ReleaseCheck(NamedTuple):
    """A release check that compares a metric to a threshold. A metric that could not be computed never passes."""

    stage: str
    check_name: str
    value: float | None
    comparison: str
    threshold: float
    blocking: bool = True

    @property
    def status(self) -> str:
        if self.value is not None and _COMPARISONS[self.comparison](
            self.value, self.threshold
        ):
            return "PASSED"
        return "FAILED" if self.blocking else "WARNING"


class CandidateModel(NamedTuple):
    """A saved and reloaded model with its scores for the held-out loans and new applications."""

    path: str
    bundle: ModelBundle
    held_out: DataFrame
    applications: DataFrame


def run_release(
    spark: SparkSession,
    loans_path: str,
    applications_path: str,
    output_path: str,
    registry_path: str,
    settings: Settings = PRODUCTION_BOOSTING,
    limits: ReleaseThresholds = ReleaseThresholds(),
) -> DataFrame:
    """Validate the data, train and test a model, and publish reports. Register the model only if no check fails.

    Returns one row per check. A data validation failure stops the release before training. Model checks
    all run even if some fail, so a single report lists every failure.
    """
    run_path = f"{output_path}/{new_run_id('release')}"
    reports_dir = f"{run_path}/reports"
    stage_log = StageLog(spark, run_path)

    def has_no_failures() -> bool:
        return all(check.status != "FAILED" for check in checks)

    with stage_log.stage("data_validation"):
        checks = list(_validate_data(spark, loans_path, run_path, limits))
    if has_no_failures():
        with stage_log.stage("training"):
            candidate = _train_candidate(spark, applications_path, run_path, settings)
        with stage_log.stage("testing"):
            checks += _validate_candidate(candidate, reports_dir, limits)
    if has_no_failures():
        with stage_log.stage("registration"):
            metrics = {check.check_name: check.value for check in checks}
            report_paths = {
                kind: f"{reports_dir}/{name}" for kind, name in LINKED_REPORTS.items()
            }
            ModelRegistry(spark, registry_path).register(
                settings.name, candidate.path, metrics, report_paths
            )

    release_status = PENDING if has_no_failures() else BLOCKED
    results = [{**check._asdict(), "status": check.status} for check in checks]
    write_document(
        spark,
        f"{reports_dir}/release_gate.json",
        {"release_status": release_status, "checks": results},
    )
    return create_local_df(
        spark,
        [(*check, check.status, release_status) for check in checks],
        "stage string, check_name string, value double, comparison string, threshold double, blocking boolean, "
        "status string, release_status string",
    )


def run_approval(
    spark: SparkSession, registry_path: str, version: int, decision: str
) -> DataFrame:
    """Mark a model version as Approved or Rejected and return all registered versions."""
    registry = ModelRegistry(spark, registry_path)
    registry.decide(version, decision)
    return registry.versions()


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release checks for a newly trained model and whether it is eligible for approval."""
    scratch_path = new_scratch_path(spark, "release")
    return run_release(
        spark,
        LOANS.path(data_dir),
        APPLICATIONS.path(data_dir),
        scratch_path,
        f"{scratch_path}/registry",
    )


def _validate_data(
    spark: SparkSession, loans_path: str, run_path: str, limits: ReleaseThresholds
) -> Iterator[ReleaseCheck]:
    # Skip uniqueness rules: the loans table is keyed by loan_id and has no other ID to break ties between duplicates.
    rules = [rule for rule in LOAN_RULES if rule.kind != "unique"]
    validate_table(spark, LOANS, "loan_id", loans_path, f"{run_path}/data", rules)
    loans = LOANS.read(spark, loans_path)
    valid_loans = LOANS.read(spark, f"{run_path}/data/valid")
    profile = compute_approximate_profile(valid_loans.select(*LOAN_FIELDS))
    write_profile = partial(
        sinks.write, profile, f"{run_path}/reports", "data_profile", "json"
    )
    n_loans, n_valid, sizes, _ = run_concurrently(
        spark,
        [
            loans.count,
            valid_loans.count,
            partial(class_sizes, valid_loans),
            write_profile,
        ],
    )
    yield ReleaseCheck(
        "data_validation",
        "valid_share",
        n_valid / n_loans if n_loans else None,
        ">=",
        limits.min_valid_share,
    )
    yield ReleaseCheck(
        "data_validation",
        "smallest_class",
        min(sizes.get(0, 0), sizes.get(1, 0)),
        ">=",
        limits.min_class_size,
    )


def _train_candidate(
    spark: SparkSession, applications_path: str, run_path: str, settings: Settings
) -> CandidateModel:
    loans = with_split(load_labelled_loans(spark, f"{run_path}/data/valid"), "loan_id")
    trained = train(training_set(loans.filter(F.col("split") == TRAIN)), settings)
    model_path = save_bundle(spark, trained, f"{run_path}/model")
    write_importances(spark, trained, f"{run_path}/reports")
    reloaded = load_bundle(spark, model_path)

    held_out = fill_missing(
        scoring.with_features(loans.filter(F.col("split") == VALIDATION)),
        reloaded.fills,
    )
    score_cols = {
        SCORE: scoring.probability(held_out, reloaded),
        "before_saving": scoring.probability(held_out, trained),
    }
    applications = scoring.with_imputed_features(
        APPLICATIONS.read(spark, applications_path), "batch_id"
    )
    return CandidateModel(
        model_path,
        reloaded,
        checkpoint(held_out.withColumns(score_cols)),
        checkpoint(
            applications.select(
                *NUMERIC_FEATURES,
                scoring.probability(applications, reloaded).alias(SCORE),
            )
        ),
    )


def _validate_candidate(
    candidate: CandidateModel, reports: str, limits: ReleaseThresholds
) -> list[ReleaseCheck]:
    """Run all model validators concurrently, writing their reports and collecting their checks."""
    validators = (
        _check_functionality,
        _check_performance,
        _check_bias,
        _check_segments,
        _check_drift,
        _check_explainability,
    )
    tasks = [
        partial(list, validator(candidate, reports, limits)) for validator in validators
    ]
    return [
        check
        for checks in run_concurrently(candidate.held_out.sparkSession, tasks)
        for check in checks
    ]


def _check_functionality(
    candidate: CandidateModel, reports: str, limits: ReleaseThresholds
) -> Iterator[ReleaseCheck]:
    n_changed = candidate.held_out.filter(
        ~F.col(SCORE).eqNullSafe(F.col("before_saving"))
    ).count()
    n_invalid = candidate.applications.filter(
        F.isnull(SCORE) | ~is_probability()
    ).count()
    yield ReleaseCheck("functionality", "scores_changed_by_reload", n_changed, "<=", 0)
    yield ReleaseCheck(
        "functionality", "applications_without_valid_score", n_invalid, "<=", 0
    )


def _check_performance(
    candidate: CandidateModel, reports: str, limits: ReleaseThresholds
) -> Iterator[ReleaseCheck]:
    metrics = compute_quality_metrics(candidate.held_out, []).first()
    write_document(
        candidate.held_out.sparkSession,
        f"{reports}/model_quality.json",
        metrics.asDict(),
    )
    yield ReleaseCheck("performance", "auc", metrics.auc, ">", limits.min_auc)


def _check_bias(
    candidate: CandidateModel, reports: str, limits: ReleaseThresholds
) -> Iterator[ReleaseCheck]:
    parity = sinks.publish_report(
        segments.compute_age_group_parity(candidate.held_out, []),
        reports,
        "bias_report",
    )
    lowest_impact_ratio = parity.agg(F.min("impact_ratio")).first()[0]
    yield ReleaseCheck(
        "bias",
        "lowest_age_impact_ratio",
        lowest_impact_ratio,
        ">=",
        limits.min_impact_ratio,
    )


def _check_segments(
    candidate: CandidateModel, reports: str, limits: ReleaseThresholds
) -> Iterator[ReleaseCheck]:
    held_out = candidate.held_out
    binned = held_out.withColumn(
        "loan_amount_quintile", segments.quantile_bin(held_out, "loan_amount")
    )
    by_segment = sinks.publish_report(
        segments.compute_segment_performance(binned, []), reports, "stability_report"
    )
    lowest_auc = (
        by_segment.filter(F.col("n") >= limits.min_segment_size)
        .agg(F.min("auc"))
        .first()[0]
    )
    yield ReleaseCheck(
        "stability",
        "lowest_segment_auc",
        lowest_auc,
        ">=",
        limits.min_segment_auc,
        blocking=False,
    )


def _check_drift(
    candidate: CandidateModel, reports: str, limits: ReleaseThresholds
) -> Iterator[ReleaseCheck]:
    held_out = candidate.held_out
    applications = candidate.applications
    bin_counts = [
        F.count_if(score_range_index() == index) for index in range(len(SCORE_RANGES))
    ]
    expected_counts = [F.lit(count) for count in held_out.agg(*bin_counts).first()]
    psi = applications.agg(
        drift.population_stability_index(bin_counts, expected_counts)
    ).first()[0]
    yield ReleaseCheck(
        "stability", "score_shift_on_applications", psi, "<=", limits.max_score_shift
    )

    baseline_means = {
        feature.name: feature.mean
        for feature in candidate.bundle.inputs
        if feature.name in NUMERIC_FEATURES
    }
    feature_drift = sinks.publish_report(
        drift.compute_mean_drift(applications, baseline_means), reports, "feature_drift"
    )
    n_critical = feature_drift.filter(F.col("status") == "critical").count()
    yield ReleaseCheck(
        "stability", "features_in_critical_drift", n_critical, "<=", 0, blocking=False
    )


def _check_explainability(
    candidate: CandidateModel, reports: str, limits: ReleaseThresholds
) -> Iterator[ReleaseCheck]:
    explanations = scoring.with_explanations(
        candidate.held_out.drop(LABEL), candidate.bundle
    )
    report = scoring.build_explainability_report(explanations, candidate.bundle)
    write_document(
        explanations.sparkSession, f"{reports}/explainability_report.json", report
    )
    # A single feature dominating the score usually indicates label leakage.
    contributions = [
        value for value in report["mean_absolute_contribution"].values() if value
    ]
    top_share = max(contributions) / sum(contributions) if contributions else None
    yield ReleaseCheck(
        "explainability",
        "strongest_feature_share",
        top_share,
        "<=",
        limits.max_feature_share,
        blocking=False,
    )
