"""Tests that streaming jobs produce correct tables despite restarts, late or duplicate rows and micro-batch replays.

Each input arrives in two shuffled batches, both containing duplicates. The first run simulates a crash
after the output is written but before the checkpoint is committed.
"""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthrisk.sources import sinks
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.tables import (
    APPLICATIONS,
    INVOCATIONS,
    LOANS,
    MODEL_BUNDLES,
    OUTCOMES,
    PREDICTIONS,
    RELEASE_EVENTS,
    RELEASE_METRICS,
    REQUESTS,
)
from hearthrisk.streaming import (
    live_monitoring,
    live_monitoring_sql,
    loan_tracking,
    loan_tracking_sql,
    release_events,
    release_events_sql,
    request_scoring,
    request_scoring_sql,
    scheduled_scoring,
)
from hearthrisk.streaming.runner import StreamOptions
from tests.comparing import (
    assert_matches_sql,
    collect_as_map,
    read_json_file,
    read_json_lines,
    collect_rows,
)
from tests.made_up import applications, write_rows

# Maps each job to (input tables in argument order, the subset read as streams, SQL for the expected result).
STREAMS = {
    live_monitoring.run_endpoint_health: (
        [INVOCATIONS],
        [INVOCATIONS],
        live_monitoring_sql.ENDPOINT_WINDOWS,
    ),
    live_monitoring.run_error_alarms: (
        [INVOCATIONS],
        [INVOCATIONS],
        live_monitoring_sql.ALARM_EPISODES,
    ),
    live_monitoring.run_drift_monitoring: (
        [APPLICATIONS, LOANS],
        [APPLICATIONS],
        live_monitoring_sql.DAILY_DRIFT,
    ),
    loan_tracking.run_latest_scores: (
        [PREDICTIONS],
        [PREDICTIONS],
        loan_tracking_sql.LATEST_SCORES,
    ),
    loan_tracking.run_outcome_merge: (
        [APPLICATIONS, OUTCOMES],
        [APPLICATIONS, OUTCOMES],
        loan_tracking_sql.LABELLED_APPLICATIONS,
    ),
    loan_tracking.run_performance_tracking: (
        [PREDICTIONS, OUTCOMES],
        [PREDICTIONS, OUTCOMES],
        loan_tracking_sql.DAILY_ERROR_COUNTS,
    ),
    release_events.run_notifications: (
        [RELEASE_EVENTS],
        [RELEASE_EVENTS],
        release_events_sql.FINISHED_EXECUTIONS,
    ),
    release_events.run_execution_tracking: (
        [RELEASE_EVENTS],
        [RELEASE_EVENTS],
        release_events_sql.EXECUTION_STATES,
    ),
    release_events.run_outcome_windows: (
        [RELEASE_METRICS],
        [RELEASE_METRICS],
        release_events_sql.OUTCOME_WINDOWS,
    ),
}


def write_input_batch(source_dir: str, table, inbox: Path, batch_index: int) -> str:
    """Write the first (batch 0) or second (batch 1) half of the table to its inbox directory and return that path."""
    rows = pq.read_table(table.path(source_dir))
    table_dir = inbox / table.name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows[len(rows) // 2 :] if batch_index else rows[: len(rows) // 2],
        table_dir / f"{batch_index}.parquet",
    )
    return str(table_dir)


def delete_checkpoint_commits(output_dir: Path) -> None:
    """Clear the checkpoint's commit log to simulate a crash between writing the output and committing."""
    for commit_file in (output_dir / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()


@pytest.mark.parametrize("job", STREAMS)
def test_streaming_result_matches_batch_query_after_replay(
    spark, awkward_dir, tmp_path, job
):
    input_tables, streaming_tables, expected_sql = STREAMS[job]

    def run_job(batch_index: int):
        paths = [
            (
                write_input_batch(awkward_dir, t, tmp_path, batch_index)
                if t in streaming_tables
                else t.path(awkward_dir)
            )
            for t in input_tables
        ]
        return job(spark, *paths, f"{tmp_path}/output")

    run_job(batch_index=0)
    delete_checkpoint_commits(tmp_path / "output")
    assert_matches_sql(
        run_job(batch_index=1).drop("message"), expected_sql, awkward_dir
    )


def test_each_request_is_scored_once(spark, awkward_dir, tmp_path):
    def run_job(batch_index: int):
        requests_dir = write_input_batch(awkward_dir, REQUESTS, tmp_path, batch_index)
        return request_scoring.run_request_scoring(
            spark, requests_dir, str(tmp_path), MODEL_BUNDLES.path(awkward_dir)
        )

    run_job(batch_index=0)
    delete_checkpoint_commits(tmp_path)
    scores_df = run_job(batch_index=1).drop("model_name", "prediction_timestamp")
    assert_matches_sql(
        scores_df, request_scoring_sql.BOOSTED_REQUEST_SCORES, awkward_dir
    )


def test_outcome_merge_ignores_unmatched_outcomes(spark, small_dir, tmp_path):
    empty_table_path = write_rows(tmp_path / "none.parquet", APPLICATIONS, [])
    assert loan_tracking.run_outcome_merge(
        spark, empty_table_path, OUTCOMES.path(small_dir), f"{tmp_path}/output"
    ).isEmpty()


def test_redelivery_horizon_does_not_drop_late_rows(spark, awkward_dir, tmp_path):
    for batch_index in (0, 1):
        inbox = write_input_batch(awkward_dir, INVOCATIONS, tmp_path, batch_index)
    options = StreamOptions(files_per_batch=1, redelivery_horizon="7 days")
    windows_df = live_monitoring.run_endpoint_health(
        spark, inbox, f"{tmp_path}/output", options
    )
    assert_matches_sql(windows_df, live_monitoring_sql.ENDPOINT_WINDOWS, awkward_dir)


def test_job_with_trigger_interval_updates_table_until_stopped(
    spark, awkward_dir, tmp_path
):
    def wait_for_commit(batch_id: int):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "output" / "_checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    inbox = write_input_batch(awkward_dir, RELEASE_METRICS, tmp_path, 0)
    output_dir = f"{tmp_path}/output"
    late_file = Path(
        write_input_batch(awkward_dir, RELEASE_METRICS, tmp_path / "elsewhere", 1),
        "1.parquet",
    )
    options = StreamOptions(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            release_events.run_duration_windows,
            spark,
            inbox,
            output_dir,
            options=options,
        )
        try:
            wait_for_commit(0)
            Path(inbox, "1.parquet").hardlink_to(late_file)
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(
        KeyedTable.open(spark, output_dir).read(),
        release_events_sql.DURATION_WINDOWS,
        awkward_dir,
    )


def test_csv_stream_produces_same_result_as_parquet(spark, small_dir, tmp_path):
    inbox = sinks.write(
        RELEASE_METRICS.load(spark, small_dir), str(tmp_path), "inbox", "csv"
    )
    windows_df = release_events.run_outcome_windows(spark, inbox, f"{tmp_path}/output")
    assert_matches_sql(windows_df, release_events_sql.OUTCOME_WINDOWS, small_dir)


def test_notification_message_contains_event_fields_as_json(spark, small_dir):
    rows = collect_rows(release_events.filter_finished_executions(spark, small_dir))
    assert rows
    for row in rows:
        message = json.loads(row["message"])
        assert datetime.fromisoformat(message.pop("timestamp")) == row["event_ts"]
        assert message == {
            "workflow": row["workflow"],
            "state": row["state"],
            "execution-id": row["execution_id"],
        }


def test_scheduled_runs_score_each_batch_once_despite_a_crash(
    spark, models_path, tmp_path, monkeypatch
):
    def run_job(prefix: str):
        inbox = f"{tmp_path}/inbox"
        return scheduled_scoring.run_scheduled_scoring(
            spark, inbox, str(tmp_path), models_path, output_prefix=prefix
        )

    def crash_after_writing(*args):
        original_write(*args)
        raise OSError("power cut")

    original_write = scheduled_scoring.write_scored_batches
    write_rows(
        tmp_path / "inbox" / "0.parquet", APPLICATIONS, applications(30, ("a", "b"))
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(scheduled_scoring, "write_scored_batches", crash_after_writing)
        run_job("first")
    write_rows(
        tmp_path / "inbox" / "1.parquet", APPLICATIONS, applications(9, ("c",), seed=3)
    )

    for prefix in ("second", "idle"):
        assert collect_as_map(run_job(prefix), "batch_id", "total_loans") == {
            "a": 15,
            "b": 15,
            "c": 9,
        }
    batch_ids = [
        line["batch_id"]
        for folder in tmp_path.glob("runs/*/*/summary")
        for line in read_json_lines(folder)
    ]
    assert sorted(batch_ids) == ["a", "b", "c"]
    notices = [read_json_file(path) for path in tmp_path.glob("notices/*.json")]
    outcomes = {
        notice["run"]: (notice["status"], len(notice["result_paths"]))
        for notice in notices
    }
    assert outcomes == {
        "first": ("FAILED", 1),
        "second": ("COMPLETED", 2),
        "idle": ("COMPLETED", 0),
    }
