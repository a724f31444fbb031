"""Command-line interface. Each job is a subcommand, and each job parameter is an option."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType

from pyspark.sql import DataFrame, SparkSession

from hearthrisk.operators.training import Settings, settings_from
from hearthrisk.plans import (
    build_logs,
    credit_extract,
    dashboard,
    data_quality,
    degradation,
    ingest,
    model_validation,
    monitoring,
    own_scores,
    preparation,
    registration,
    release,
    run_reports,
    scoring,
    training,
    variant_validation,
)
from hearthrisk.session import build_session
from hearthrisk.sources import sinks
from hearthrisk.streaming import (
    live_monitoring,
    loan_tracking,
    release_events,
    request_scoring,
    scheduled_scoring,
)

PREVIEW_ROWS = 20
EXIT_CHECK_FAILED = 3

JOBS: dict[str, Callable] = {
    "etl": ingest.run_csv_etl,
    "start-book": ingest.run_book_start,
    "load-book": ingest.run_book_load,
    "validate-data": data_quality.run_data_validation,
    "profile-data": data_quality.run_data_profile,
    "fit-baseline": data_quality.run_baseline_profile,
    "check-baseline": data_quality.run_baseline_check,
    "split": preparation.run_split,
    "fit-encoders": preparation.run_encoder_fit,
    "fit-scaler": preparation.run_scaler_fit,
    "train": training.run_training,
    "train-final": training.run_final_training,
    "cross-validate": training.run_cross_validation,
    "tune": training.run_search,
    "rank-features": training.run_importance_study,
    "backtest": training.run_backtest,
    "preprocess-extract": credit_extract.run_preprocessing,
    "train-extract": credit_extract.run_managed_training,
    "score-extract": credit_extract.run_extract_scoring,
    "validate-model": model_validation.run_validation,
    "report-quality": model_validation.run_quality_report,
    "report-bias": variant_validation.run_bias_report,
    "release": release.run_release,
    "register": registration.run_registration,
    "retrain": registration.run_retraining,
    "approve": release.run_approval,
    "score": scoring.run_batch_scoring,
    "score-and-report": scoring.run_batch_workflow,
    "score-files": scoring.run_csv_scoring,
    "score-new-batches": scheduled_scoring.run_scheduled_scoring,
    "score-inbox": scheduled_scoring.run_inbox_scoring,
    "score-requests": request_scoring.run_request_scoring,
    "score-requests-ab": request_scoring.run_ab_scoring,
    "serve-versions": request_scoring.run_version_serving,
    "score-and-monitor": own_scores.run_scoring_and_monitoring,
    "explain": scoring.run_explanation,
    "check-runs": run_reports.run_checks,
    "report-runs": run_reports.run_report,
    "raise-alerts": monitoring.run_alerting,
    "raise-degradation-alerts": degradation.run_degradation_alerting,
    "refresh-dashboard": dashboard.run_dashboard_refresh,
    "watch-drift": live_monitoring.run_drift_monitoring,
    "watch-endpoint": live_monitoring.run_endpoint_health,
    "watch-errors": live_monitoring.run_error_alarms,
    "track-scores": loan_tracking.run_latest_scores,
    "track-outcomes": loan_tracking.run_outcome_merge,
    "track-performance": loan_tracking.run_performance_tracking,
    "notify-releases": release_events.run_notifications,
    "track-executions": release_events.run_execution_tracking,
    "track-stages": release_events.run_stage_tracking,
    "count-executions": release_events.run_outcome_windows,
    "time-builds": release_events.run_duration_windows,
}

# A check job exits with EXIT_CHECK_FAILED if any result row matches its condition, so a scheduler stops downstream tasks.
FAILURE_CONDITIONS = {
    "release": f"release_status = '{release.BLOCKED}'",
    "register": "model_version is null",
    "validate-model": "metric = 'passed' and value = 0",
    "score-and-report": "overall_status = 'FAILED'",
    "check-runs": "overall_status = 'FAILED'",
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run a command, preview its result, and return the exit code."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthrisk").setLevel(logging.INFO)
    command = options.pop("command")
    job = options.pop("job")
    result = job(spark or build_session(), **options)
    if isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS)
    return (
        EXIT_CHECK_FAILED
        if command in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[command]).isEmpty()
        else 0
    )


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in the job modules whose only required parameters are ``spark`` and ``data_dir``."""
    modules = dict.fromkeys([*map(inspect.getmodule, JOBS.values()), build_logs])
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query against a directory of standard tables, and optionally write the result."""
    queries = find_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    return sinks.write_table(result, output_path, name) if output_path else result


def build_parser() -> argparse.ArgumentParser:
    return build_jobs_parser(
        {**JOBS, "query": run_query}, "hearthrisk", "Home-loan default risk on Spark."
    )


def build_jobs_parser(
    jobs: Mapping[str, Callable], program: str, program_description: str
) -> argparse.ArgumentParser:
    """Build a parser whose subcommands, options and help text come from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog=program, description=program_description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_option_parser(parameter.annotation),
                required=required,
                default=argparse.SUPPRESS,
                help="required" if required else f"default: {parameter.default}",
            )
    return parser


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _get_option_parser(annotation: object) -> Callable[[str], object]:
    """Return the converter for an option: plain strings and numbers, ISO 8601 dates and datetimes, otherwise JSON."""
    target_type = (
        typing.get_args(annotation)[0]
        if NoneType in typing.get_args(annotation)
        else annotation
    )
    if target_type in (str, int, float):
        return target_type
    if target_type in (date, datetime):
        return target_type.fromisoformat

    def from_json(text: str) -> object:
        try:
            return _from_json_value(target_type, json.loads(text))
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return from_json


def _from_json_value(target_type: object, value: Mapping | Sequence | bool) -> object:
    if typing.get_origin(target_type) is Sequence:
        return [
            _from_json_value(typing.get_args(target_type)[0], item) for item in value
        ]
    if target_type == Settings:
        return settings_from(**value)
    return target_type(**value) if dataclasses.is_dataclass(target_type) else value
