"""Tests that reruns after late or corrected rows match a fresh run, without redundant reads or duplicate alerts."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest

from hearthrisk.operators.alerting import DegradationThresholds
from hearthrisk.plans import dashboard, degradation, monitoring, own_scores, run_reports
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.tables import (
    APPLICATIONS,
    INVOCATIONS,
    LOANS,
    OUTCOMES,
    PREDICTIONS,
    REQUESTS,
)
from hearthrisk.streaming import loan_tracking
from tests.comparing import assert_same_rows, collect_as_map, collect_rows
from tests.made_up import (
    SAMPLE_LOAN,
    NOON,
    applications,
    make_prediction,
    write_rows,
    write_table,
)

TODAY = NOON.date()
TOMORROW = NOON.date() + timedelta(days=1)


def write_invocations(folder, *status_codes: int, day: int = 0) -> None:
    invocations = [
        {"invocation_id": i, "status_code": code} for i, code in enumerate(status_codes)
    ]
    write_table(
        folder,
        INVOCATIONS,
        [row | {"invoked_ts": NOON + timedelta(days=day)} for row in invocations],
    )


def make_request(request_id: int, *loans: dict) -> dict:
    return {
        "request_id": request_id,
        "received_ts": NOON,
        "content_type": "application/json",
        "body": json.dumps(loans),
    }


def read_outbox(spark, table_path: str) -> list[tuple]:
    return sorted(
        KeyedTable.open(spark, f"{table_path}/outbox")
        .read()
        .select("kind", "day", "value")
        .collect()
    )


def test_alerts_reflect_late_arriving_rows_and_are_sent_once(spark, tmp_path):
    def refresh_alerts() -> list[tuple]:
        alerts_df = monitoring.run_alerting(spark, str(tmp_path), f"{tmp_path}/alerts")
        return sorted(alerts_df.select("kind", "day", "value").collect())

    for table in (LOANS, APPLICATIONS, OUTCOMES):
        write_table(tmp_path, table, [])
    write_invocations(tmp_path, 200, 500)
    write_table(tmp_path, PREDICTIONS, [make_prediction(1, None)])
    initial_alerts = [("run", TODAY, 1), ("system", TODAY, 0.5)]
    assert refresh_alerts() == initial_alerts

    write_invocations(tmp_path, 200, 500, *[200] * 998)
    write_table(
        tmp_path,
        PREDICTIONS,
        [make_prediction(1, None), make_prediction(2, 1.5, day=1)],
    )
    assert refresh_alerts() == [("run", TOMORROW, 2)]
    assert read_outbox(spark, f"{tmp_path}/alerts") == initial_alerts


def test_each_degradation_alert_type_is_sent_once_and_can_resolve(spark, tmp_path):
    def write_labels(older_defaulted: bool) -> None:
        labels = [
            {"loan_id": f"L{n}", "default_flag": int((n < 30) == older_defaulted)}
            for n in range(60)
        ]
        write_table(
            tmp_path,
            OUTCOMES,
            [
                row | {"outcome_id": n, "reported_ts": NOON}
                for n, row in enumerate(labels)
            ],
        )

    def refresh_alerts(thresholds: DegradationThresholds) -> dict:
        alerts_df = degradation.run_degradation_alerting(
            spark, str(tmp_path), f"{tmp_path}/alerts", thresholds
        )
        return collect_as_map(alerts_df, "subject", "value")

    # The 30 older borrowers score 0.25 on both days; the younger ones score 0.15, then 0.9 the next day.
    borrowers = [
        SAMPLE_LOAN | {"loan_id": f"L{n}", "birth_year": 1950 if n < 30 else 2000}
        for n in range(60)
    ]
    write_table(
        tmp_path,
        APPLICATIONS,
        [row | {"application_id": n} for n, row in enumerate(borrowers)],
    )
    scores = [
        (0.25 if n < 30 else younger_score, f"L{n}", day)
        for day, younger_score in enumerate((0.15, 0.9))
        for n in range(60)
    ]
    write_table(
        tmp_path,
        PREDICTIONS,
        [make_prediction(i, *score) for i, score in enumerate(scores)],
    )
    write_table(tmp_path, LOANS, [SAMPLE_LOAN])
    write_table(
        tmp_path,
        REQUESTS,
        [
            make_request(
                1, SAMPLE_LOAN, SAMPLE_LOAN, SAMPLE_LOAN, SAMPLE_LOAN | {"state": "ZZ"}
            )
        ],
    )
    write_labels(older_defaulted=True)
    expected = {"auc": 1, "blue": 3.915118, "state:allowed_values": 0.25, "Under 30": 0}
    assert refresh_alerts(DegradationThresholds()) == pytest.approx(expected)
    messages = read_outbox(spark, f"{tmp_path}/alerts")

    write_labels(older_defaulted=False)
    assert refresh_alerts(DegradationThresholds(max_score_shift=4)).keys() == {
        "state:allowed_values",
        "Under 30",
    }
    assert len(messages) == 4 and read_outbox(spark, f"{tmp_path}/alerts") == messages


def test_incremental_refresh_skips_processed_files(spark, tmp_path):
    def load_run_parts() -> list[tuple]:
        parts_df = dashboard._load_run_parts(
            spark, f"{tmp_path}/log", f"{tmp_path}/runs"
        )
        return sorted(parts_df.select("day", "unusable").collect())

    old_file = Path(
        write_rows(
            tmp_path / "log" / "old.parquet", PREDICTIONS, [make_prediction(1, None)]
        )
    )
    os.utime(old_file, (0, 1_000))
    assert load_run_parts() == [(TODAY, 1)]
    # Corrupt the file, preserving its size and modification time, so that reading it again would fail.
    old_file.write_bytes(bytes(old_file.stat().st_size))
    os.utime(old_file, (0, 1_000))
    write_rows(
        tmp_path / "log" / "new.parquet",
        PREDICTIONS,
        [make_prediction(n, 2.0, day=1) for n in (2, 3)],
    )
    write_rows(tmp_path / "log" / "empty.parquet", PREDICTIONS, [])
    assert load_run_parts() == load_run_parts() == [(TODAY, 1), (TOMORROW, 2)]
    old_file.unlink()
    assert load_run_parts() == [(TOMORROW, 2)]


def test_pipeline_predictions_are_logged_once_and_feed_downstream_jobs(
    spark, models_path, tmp_path
):
    def run_pipeline(run_number: int) -> list[dict]:
        boundary_id_rows = [
            applications(1)[0] | {"application_id": app_id}
            for app_id in (-1, 2**63 - 1)
        ]
        write_table(
            tmp_path, APPLICATIONS, applications(10 * run_number) + boundary_id_rows
        )
        write_rows(
            tmp_path / "requests" / f"{run_number}.parquet",
            REQUESTS,
            [make_request(n, SAMPLE_LOAN, SAMPLE_LOAN) for n in (-1, run_number)],
        )
        input_paths = (
            APPLICATIONS.path(tmp_path),
            f"{tmp_path}/requests",
            write_table(tmp_path, OUTCOMES, []),
        )
        (daily_stats,) = own_scores.run_scoring_and_monitoring(
            spark, *input_paths, models_path, f"{tmp_path}/out"
        ).collect()
        assert (
            daily_stats.n_predictions,
            daily_stats.n_runs,
            daily_stats.n_labelled,
        ) == (4 + 12 * run_number, 3, 0)
        return collect_rows(spark.read.parquet(log_path))

    log_path = PREDICTIONS.path(f"{tmp_path}/out")
    first, second = run_pipeline(1), run_pipeline(2)
    assert (
        list(second[0]) == PREDICTIONS.schema.names
        and len({row["prediction_id"] for row in second}) == 28
    )
    assert {row["run_id"] for row in second} == {"first", "second", "endpoint-20240305"}
    assert_same_rows([row for row in second if row in first], first)

    write_table(tmp_path, LOANS, [SAMPLE_LOAN])
    write_invocations(tmp_path, 200)
    dashboard.run_dashboard_refresh(
        spark, str(tmp_path), f"{tmp_path}/board", predictions_path=log_path
    )
    assert (
        sum(
            row.n
            for row in spark.read.parquet(
                f"{tmp_path}/board/7d/score_distribution"
            ).collect()
        )
        == 28
    )
    latest_scores_df = loan_tracking.run_latest_scores(
        spark, log_path, f"{tmp_path}/latest"
    )
    assert sum(row.n_predictions for row in latest_scores_df.collect()) == 28
    with pytest.raises(ValueError, match="no column run_id"):
        run_reports.run_report(
            spark, str(next(tmp_path.glob("out/batches/*/scores"))), str(tmp_path)
        )
