"""Test the inputs and outputs of the batch scoring jobs. Scores are compared with SQL elsewhere."""

import math
from collections import Counter

import pytest

from hearthrisk.operators import run_results
from hearthrisk.plans import scoring
from hearthrisk.sources.tables import APPLICATIONS, CSV_LINES
from tests.comparing import (
    collect_as_map,
    read_csv_rows,
    read_json_file,
    read_json_lines,
)
from tests.made_up import (
    CSV_HEADER,
    SAMPLE_LOAN,
    NOON,
    applications,
    make_csv_line,
    write_rows,
    write_table,
)


@pytest.fixture(scope="module")
def input_path(tmp_path_factory):
    rows = applications(90, batches=("bulk", "bulk", "a/b=c"))
    rows[0]["loan_term"] = math.nan
    return write_table(tmp_path_factory.mktemp("input"), APPLICATIONS, rows[::-1])


@pytest.fixture(scope="module")
def run_path(spark, input_path, models_path, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("runs")
    scoring.run_batch_workflow(
        spark, input_path, str(output_dir), models_path, run_id="monday"
    )
    return output_dir / "monday"


def test_predictions_are_partitioned_by_batch_in_application_order(run_path):
    rows = read_csv_rows(run_path / "predictions" / "batch=bulk")
    assert list(rows[0]) == list(scoring.PREDICTION_FIELDS)
    assert [row["loan_id"] for row in rows] == [
        f"L2-{i}" for i in range(90) if i % 3 < 2
    ]
    assert len(list((run_path / "predictions").glob("batch=*"))) == 2


def test_details_preserve_original_row_with_missing_values(run_path):
    original = read_json_lines(run_path / "details" / "batch=bulk")[0]["original_data"]
    assert list(original) == APPLICATIONS.schema.names
    assert (original["loan_id"], original["loan_term"], original["interest_rate"]) == (
        "L2-0",
        None,
        5.25,
    )


def test_summary_checks_and_report_match_written_predictions(run_path):
    category_counts = Counter(
        row["risk_category"]
        for row in read_csv_rows(run_path / "predictions" / "batch=bulk")
    )
    partition_dirs = (
        run_path / name / "batch=bulk" for name in ("summary", "checks", "report")
    )
    (summary,), (checks,), (report,) = map(read_json_lines, partition_dirs)
    assert (
        summary["total_loans"]
        == checks["total_predictions"]
        == report["executive_summary"]["total_loans"]
        == 60
    )
    assert (
        summary["high_risk_loans"]
        == category_counts["HIGH"] + category_counts["VERY_HIGH"]
    )
    assert (
        Counter(
            {entry["risk_category"]: entry["n"] for entry in report["risk_categories"]}
        )
        == category_counts
    )
    assert [stage["status"] for stage in read_json_file(run_path / "status.json")] == [
        "SUCCEEDED"
    ] * 3


def test_stage_failure_is_reported_and_skips_downstream_stages(
    spark, input_path, models_path, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(run_results, "check", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        scoring.run_batch_workflow(
            spark, input_path, str(tmp_path), models_path, run_id="run"
        )
    stages = [
        (stage["stage"], stage.get("error"))
        for stage in read_json_file(tmp_path / "run" / "status.json")
    ]
    assert stages == [("score", None), ("check", "disk full")]
    assert not (tmp_path / "run" / "report").exists()


def test_csv_and_parquet_inputs_produce_identical_scores(spark, models_path, tmp_path):
    loans = [
        SAMPLE_LOAN,
        SAMPLE_LOAN | {"loan_id": None, "credit_score": 540.0},
        SAMPLE_LOAN | {"loan_id": "L3", "credit_score": None},
    ]
    columns = ["remark", *reversed(SAMPLE_LOAN)]
    lines = [
        columns,
        *([str(loan.get(column) or "") for column in columns] for loan in loans),
    ]
    (tmp_path / "loans.csv").write_text(
        "\n".join(map(",".join, lines)).replace("1978", "1978.0")
    )
    application_rows = [
        loan | {"application_id": i, "batch_id": "loans.csv"}
        for i, loan in enumerate(loans)
    ]
    write_rows(
        tmp_path / "loans.parquet", APPLICATIONS, application_rows + applications(20)
    )

    def score_file(file_name: str) -> dict:
        scored_df = scoring.run_batch_scoring(
            spark, f"{tmp_path}/{file_name}", f"{tmp_path}/runs", models_path
        )
        return collect_as_map(
            scored_df.filter("batch_id = 'loans.csv'"), "loan_id", "default_probability"
        )

    csv_scores = score_file("loans.csv")
    assert csv_scores.keys() == {"L1", "loan_1", "L3"}
    assert csv_scores == score_file("loans.parquet")


def test_rejects_unsupported_input_format(spark, models_path, tmp_path):
    with pytest.raises(ValueError, match="neither CSV nor Parquet"):
        scoring.run_batch_scoring(
            spark, f"{tmp_path}/loans.xlsx", str(tmp_path), models_path
        )


def test_rejects_unknown_model(spark, input_path, models_path, tmp_path):
    with pytest.raises(ValueError, match="Expected the models"):
        scoring.run_batch_scoring(
            spark, input_path, str(tmp_path), models_path, "no_such_model"
        )


def test_csv_scoring_preserves_line_order_and_isolates_malformed_lines(
    spark, models_path, tmp_path
):
    valid_lines = [
        make_csv_line(loan_id=f"L{i}", credit_score=500 + 9 * i if i else "")
        for i in range(30)
    ]
    # The malformed line is synthetic test data.
    files = {
        "clean.csv": [CSV_HEADER, *valid_lines],
        "spoilt.csv": [
            CSV_HEADER,
            make_csv_line(credit_score="9999", loan_term="?"),
            *valid_lines,
        ],
    }
    lines = [
        (name, NOON, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]
    rows = [
        dict(zip(CSV_LINES.schema.names, (line_id, *line)))
        for line_id, line in enumerate(reversed(lines))
    ]
    scoring.run_csv_scoring(
        spark,
        write_table(tmp_path, CSV_LINES, rows),
        str(tmp_path),
        models_path,
        run_id="run",
    )

    clean_rows, (rejected_row, *remaining_rows) = (
        read_csv_rows(tmp_path / "run" / "predictions" / f"file={name}")
        for name in files
    )
    assert [int(row["line_no"]) for row in clean_rows] == list(range(2, 32))
    assert (rejected_row["status"], rejected_row["default_probability"]) == (
        "rejected",
        "",
    )
    assert [row["default_probability"] for row in remaining_rows] == [
        row["default_probability"] for row in clean_rows
    ]
