"""Data quality jobs: rule validation, profiling and baseline checks on live traffic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.times import day_column, in_date_range
from hearthrisk.operators import baseline
from hearthrisk.operators.profiling import (
    compute_approximate_profile,
    compute_exact_profile,
)
from hearthrisk.operators.rules import (
    LOAN_RULES,
    ValidationRule,
    build_rule_report,
    with_failed_rules,
)
from hearthrisk.session import cached, run_concurrently
from hearthrisk.sources import sinks
from hearthrisk.sources.requests import (
    get_accepted_loans,
    deduplicate_requests,
    unpack_requests,
)
from hearthrisk.sources.storage import checkpoint, new_scratch_path
from hearthrisk.sources.tables import (
    APPLICATIONS,
    CREDIT_EXTRACT,
    LOAN_FIELDS,
    LOANS,
    REQUESTS,
    Table,
)

MONITORED_FIELDS = tuple(name for name in LOAN_FIELDS if name != "loan_id")


def validate_table(
    spark: SparkSession,
    table: Table,
    id_column: str,
    input_path: str,
    output_path: str,
    rules: Sequence[ValidationRule],
) -> DataFrame:
    """Validate a table against its schema and rules, and write ``valid`` rows, ``quarantine`` rows and a report."""
    if schema_errors := table.schema_faults(spark, input_path):
        raise ValueError(
            f"{input_path} does not have the schema of {table.name}: {'; '.join(schema_errors)}"
        )
    with cached(
        with_failed_rules(table.read(spark, input_path), id_column, rules)
    ) as checked:
        is_valid = F.size("failed_rules") == 0
        report, *_ = run_concurrently(
            spark,
            [
                lambda: sinks.publish_report(
                    build_rule_report(checked, rules), output_path, "validation_report"
                ),
                lambda: sinks.write(
                    checked.filter(is_valid).drop("failed_rules"), output_path, "valid"
                ),
                lambda: sinks.write(
                    checked.filter(~is_valid), output_path, "quarantine"
                ),
            ],
        )
    return report


def run_data_validation(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Validate incoming applications against the loan rules, writing valid rows and quarantining the rest."""
    return validate_table(
        spark, APPLICATIONS, "application_id", input_path, output_path, LOAN_RULES
    )


def run_data_profile(
    spark: SparkSession, data_path: str, profile_path: str
) -> DataFrame:
    """Write a JSON profile of a training source's numeric and string columns, excluding ``record_id``."""
    records = CREDIT_EXTRACT.read_as_stored(spark, data_path).drop("record_id")
    return sinks.publish_report(compute_exact_profile(records), profile_path, "profile")


def run_baseline_profile(
    spark: SparkSession, loans_path: str, baseline_path: str
) -> DataFrame:
    """Compute baseline ``statistics`` and suggested ``constraints`` for the loan book, and write both as JSON."""
    loans = LOANS.read(spark, loans_path).select(*MONITORED_FIELDS)
    statistics = sinks.publish_report(
        baseline.compute_baseline_statistics(loans), baseline_path, "statistics"
    )
    sinks.write(
        baseline.suggest_constraints(loans, statistics),
        baseline_path,
        "constraints",
        "json",
    )
    return baseline.with_allowed_values(
        statistics, load_constraints(spark, baseline_path)
    )


def load_constraints(spark: SparkSession, baseline_path: str) -> DataFrame:
    """Load the constraints saved by ``run_baseline_profile``."""
    return spark.read.schema(baseline.CONSTRAINT_SCHEMA).json(
        f"{baseline_path}/constraints"
    )


def run_baseline_check(
    spark: SparkSession,
    requests_path: str,
    baseline_path: str,
    output_path: str,
    day: date | None = None,
) -> DataFrame:
    """Check request loans against the baseline for one day or all days, overwriting those days' violation reports."""
    requests = REQUESTS.read(spark, requests_path).drop("accept_type")
    if day:
        requests = requests.filter(in_date_range("received_ts", day, day))
    loans = get_accepted_loans(unpack_requests(deduplicate_requests(requests))).select(
        day_column("received_ts"), *MONITORED_FIELDS
    )
    results = checkpoint(
        baseline.check_constraints(loans, load_constraints(spark, baseline_path), "day")
    )
    violation = F.when(
        F.col("violated"), F.struct("column_name", "constraint_name", "n_bad")
    )
    reports = results.groupBy("day", "n_rows").agg(
        F.sort_array(F.collect_list(violation)).alias("violations")
    )
    sinks.write_reports(reports, f"{output_path}/violations", key="day", folder="date")
    return results


def data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of checked and failed applications for each rule."""
    return run_data_validation(
        spark, APPLICATIONS.path(data_dir), new_scratch_path(spark, "data-validation")
    )


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact profile of the credit extract."""
    return run_data_profile(
        spark, CREDIT_EXTRACT.path(data_dir), new_scratch_path(spark, "data-profile")
    )


def data_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the applications' loan fields using approximate distinct counts and quartiles."""
    return compute_approximate_profile(
        APPLICATIONS.load(spark, data_dir).select(*LOAN_FIELDS)
    )


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring baseline for each loan field."""
    return run_baseline_profile(
        spark, LOANS.path(data_dir), new_scratch_path(spark, "baseline")
    )


def baseline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily endpoint traffic against the loan book's baseline constraints."""
    scratch_path = new_scratch_path(spark, "baseline")
    run_baseline_profile(spark, LOANS.path(data_dir), scratch_path)
    return run_baseline_check(
        spark, REQUESTS.path(data_dir), scratch_path, scratch_path
    )
