"""Tests for the reports and tables written by validation and monitoring jobs, including rerun behaviour."""

import json
from datetime import date, timedelta

import pytest

from hearthrisk.operators.run_results import CheckThresholds
from hearthrisk.plans import (
    dashboard,
    data_quality,
    model_validation,
    monitoring,
    run_reports,
    variant_validation,
)
from hearthrisk.plans.build_logs import get_latest_log_lines
from hearthrisk.sources.tables import (
    APPLICATIONS,
    BUILD_LOGS,
    INVOCATIONS,
    LOANS,
    OUTCOMES,
    PREDICTIONS,
    REQUESTS,
)
from tests.comparing import (
    assert_same_rows,
    collect_as_map,
    read_json_file,
    read_json_lines,
    collect_rows,
)
from tests.made_up import SAMPLE_LOAN, NOON, make_prediction, write_table


@pytest.fixture
def predictions_path(tmp_path):
    runs = {
        "healthy": [0.1] * 4 + [0.3] * 3 + [0.4] * 2 + [0.8],
        "broken": [None, 1.5, 0.5],
    }
    return write_table(
        tmp_path,
        PREDICTIONS,
        [make_prediction(0, p, run_id=run) for run in runs for p in runs[run]],
    )


def test_check_reports_list_passes_failures_and_warnings(
    spark, predictions_path, tmp_path
):
    run_reports.run_checks(spark, predictions_path, str(tmp_path))
    broken, healthy = read_json_lines(tmp_path / "checks")
    assert (healthy["overall_status"], len(healthy["checks_passed"])) == ("PASSED", 5)
    assert [failure["check"] for failure in broken["checks_failed"]] == [
        "probability_range",
        "missing_predictions",
    ]
    assert broken["warnings"][-1]["actual"] == {
        "LOW": 0,
        "MEDIUM": 0,
        "HIGH": 0.5,
        "VERY_HIGH": 0.5,
    }
    assert broken["warnings"][-1]["expected"] == CheckThresholds().expected_shares

    run_reports.run_checks(
        spark,
        predictions_path,
        str(tmp_path),
        CheckThresholds(max_probability=0.7),
        run_id="healthy",
    )
    unchanged, rechecked = read_json_lines(tmp_path / "checks")
    assert unchanged == broken
    assert [warning["check"] for warning in rechecked["warnings"]] == [
        "extreme_probabilities"
    ]


@pytest.mark.parametrize("business_impact", [True, False])
def test_report_business_impact_section_is_optional(
    spark, predictions_path, tmp_path, business_impact
):
    run_reports.run_report(spark, predictions_path, str(tmp_path), business_impact)
    (report,) = read_json_lines(tmp_path / "report" / "run=healthy")
    assert report["executive_summary"]["high_risk_percentage"] == 30
    assert report["probability"]["median"] == 0.3
    assert report["metadata"].keys() == {"generated_at", "report_version"}
    assert ("business_impact" in report) == business_impact


def test_validation_writes_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    overrides = [
        {},
        {},
        {"loan_id": " ", "credit_score": 299.0},
        {"loan_id": "L4", "credit_score": None},
    ]
    rows = [
        SAMPLE_LOAN | {"application_id": i} | override
        for i, override in enumerate(overrides)
    ]
    report_df = data_quality.run_data_validation(
        spark, write_table(tmp_path, APPLICATIONS, rows), str(tmp_path)
    )

    assert collect_as_map(
        spark.read.parquet(f"{tmp_path}/valid"), "application_id", "loan_id"
    ) == {0: "L1", 3: "L4"}
    quarantined = collect_as_map(
        spark.read.parquet(f"{tmp_path}/quarantine"), "application_id", "failed_rules"
    )
    assert quarantined == {
        1: ["unique:loan_id"],
        2: ["required:loan_id", "range:credit_score"],
    }
    assert read_json_lines(tmp_path / "validation_report") == collect_rows(report_df)


def test_validation_rejects_schema_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("'many' as loan_amount").write.parquet(
        f"{tmp_path}/input"
    )
    with pytest.raises(
        ValueError,
        match="batch_id: expected string, found no such.*expected double, found string",
    ):
        data_quality.run_data_validation(spark, f"{tmp_path}/input", str(tmp_path))


def test_baseline_check_rerun_overwrites_only_the_requested_day(spark, tmp_path):
    def run_check(loan: dict, day: date | None) -> list[list]:
        request = {"content_type": "application/json", "body": json.dumps(loan)}
        requests = [
            request | {"request_id": n, "received_ts": NOON + timedelta(days=n)}
            for n in (0, 1)
        ]
        data_quality.run_baseline_check(
            spark, write_table(tmp_path, REQUESTS, requests), folder, folder, day
        )
        reports = read_json_lines(tmp_path / "violations")
        return [
            [(v["column_name"], v["constraint_name"]) for v in report["violations"]]
            for report in reports
        ]

    folder = str(tmp_path)
    data_quality.run_baseline_profile(
        spark, write_table(tmp_path, LOANS, [SAMPLE_LOAN]), folder
    )
    violations = [
        ("birth_year", "completeness"),
        ("loan_amount", "non_negative"),
        ("state", "allowed_values"),
    ]
    assert run_check(
        SAMPLE_LOAN | {"birth_year": None, "loan_amount": -1, "state": "oh"}, None
    ) == [violations, violations]
    assert run_check(SAMPLE_LOAN, NOON.date()) == [[], violations]


def test_validation_report_and_summary_match_returned_metrics(
    spark, portfolio_dir, models_path, tmp_path
):
    metrics = collect_rows(
        model_validation.run_validation(
            spark, models_path, LOANS.path(portfolio_dir), str(tmp_path)
        )
    )
    report = read_json_file(tmp_path / "validation_report.json")
    assert all(
        report[row["section"]][row["item"]][row["metric"]] == row["value"]
        for row in metrics
    )
    assert report["metadata"]["model_type"] == "gradient_boosting"

    summary = (tmp_path / "validation_summary.txt").read_text()
    assert f"{report['business']['0.3']['approval_rate']:.4f}" in summary
    assert summary.endswith(
        "PASSED\n" if report["overall"]["all"]["auc"] > 0.7 else "NEEDS REVIEW\n"
    )


def test_quality_and_bias_reports_match_returned_metrics(
    spark, small_dir, models_path, tmp_path
):
    quality_df = model_validation.run_quality_report(
        spark, models_path, LOANS.path(small_dir), str(tmp_path)
    )
    assert_same_rows(
        read_json_lines(tmp_path / "model_quality"), collect_rows(quality_df)
    )
    assert len(list((tmp_path / "model_quality").glob("model=*"))) == 2
    bias_df = variant_validation.run_bias_report(spark, small_dir, str(tmp_path))
    assert_same_rows(read_json_lines(tmp_path / "bias_report"), collect_rows(bias_df))


@pytest.fixture
def live_dir(tmp_path):
    """Write 30 days of data with one failed invocation. Only one first-day and one last-day loan can be labelled."""
    invocation = {"invoked_ts": NOON + timedelta(days=29), "record_count": 3}
    daily_rows = [make_prediction(day, 0.1, "never reported", day) for day in range(30)]
    write_table(tmp_path, LOANS, [SAMPLE_LOAN])
    write_table(
        tmp_path,
        APPLICATIONS,
        [
            SAMPLE_LOAN
            | {"received_ts": NOON + timedelta(days=28), "interest_rate": 9.0}
        ],
    )
    write_table(
        tmp_path,
        INVOCATIONS,
        [
            invocation | {"invocation_id": code, "status_code": code}
            for code in (200, 500)
        ],
    )
    write_table(
        tmp_path,
        PREDICTIONS,
        [
            *daily_rows,
            make_prediction(30, 0.9, "early"),
            make_prediction(31, 0.9, "late", day=29),
        ],
    )
    write_outcomes(tmp_path, early=1)
    return str(tmp_path)


def write_outcomes(folder, **labels: int):
    rows = [
        {"loan_id": loan_id, "default_flag": label, "reported_ts": NOON}
        for loan_id, label in labels.items()
    ]
    write_table(
        folder, OUTCOMES, [row | {"outcome_id": i} for i, row in enumerate(rows)]
    )


def test_alerting_rerun_does_not_duplicate_alerts(spark, live_dir):
    first, second = (
        collect_rows(monitoring.run_alerting(spark, live_dir, f"{live_dir}/alerts"))
        for _ in range(2)
    )
    assert sorted(alert["subject"] for alert in first) == [
        "error_rate",
        "interest_rate",
        "run",
    ]
    assert all(alert["subject"] in alert["message"] for alert in first)
    assert_same_rows(second, first)


def test_dashboard_refresh_includes_late_arriving_labels(spark, live_dir):
    def refresh() -> dict:
        return collect_as_map(
            dashboard.run_dashboard_refresh(spark, live_dir, live_dir),
            "day",
            "n_labelled",
        )

    def read_table(name: str) -> list[dict]:
        return collect_rows(spark.read.parquet(f"{live_dir}/7d/{name}"))

    zero_counts = dict.fromkeys(
        (NOON.date() + timedelta(days=day) for day in range(23, 30)), 0
    )
    assert refresh() == zero_counts
    write_outcomes(live_dir, early=1, late=0)
    assert refresh() == zero_counts | {max(zero_counts): 1}
    assert [row["accuracy"] for row in read_table("performance")] == [0]
    assert sum(row["n"] for row in read_table("score_distribution")) == 8
    assert [
        row["feature"]
        for row in read_table("feature_drift")
        if row["status"] != "normal"
    ] == ["interest_rate"]
    assert [row["kind"] for row in read_table("alerts")] == ["run", "system", "drift"]


def test_dashboard_rejects_unsupported_date_range(spark, live_dir):
    with pytest.raises(ValueError, match="one of"):
        dashboard.run_dashboard_refresh(spark, live_dir, live_dir, days=3)


def test_kpi_cards_fall_back_to_latest_labelled_day(spark, live_dir):
    cards = {
        row.card: (row.day, row.value, row.trend)
        for row in dashboard.kpi_cards(spark, live_dir).collect()
    }
    assert cards["accuracy"] == (NOON.date(), 100, None)
    assert cards["error_rate"] == (NOON.date() + timedelta(days=29), 50, None)


def test_latest_log_lines_are_deduplicated_before_limit(spark, tmp_path):
    lines = [
        {"log_id": i, "log_ts": NOON + timedelta(seconds=i // 3)} for i in range(500)
    ]
    logs_df = BUILD_LOGS.read(
        spark, write_table(tmp_path, BUILD_LOGS, lines + lines[-1:] * 300)
    )
    assert collect_as_map(get_latest_log_lines(logs_df, 10), "log_rank", "log_id") == {
        rank: 500 - rank for rank in range(1, 11)
    }
