"""Plain files of loans, scored once and on a schedule. The broken lines and files are made up for the tests."""

import pyarrow.parquet as pq
import pytest

from hearthrisk.plans import preparation, scoring
from hearthrisk.sources.bundles import load_bundle
from hearthrisk.sources.tables import APPLICATIONS, LOAN_FIELDS, LOANS, MODEL_BUNDLES
from hearthrisk.streaming import scheduled_scoring
from tests.comparing import read_json_lines, collect_rows
from tests.made_up import (
    CSV_HEADER,
    SAMPLE_LOAN,
    applications,
    make_csv_line,
    generate_loans,
    write_rows,
    write_table,
)


def write_loans_parquet(path, rows: list[dict], without: tuple[str, ...] = ()) -> None:
    table = pq.read_table(write_rows(path, LOANS, rows))
    pq.write_table(
        table.select([name for name in LOAN_FIELDS if name not in without]),
        path,
        row_group_size=7,
    )


def collect_scores(df, *key: str) -> dict:
    return {
        tuple(row[:-2]): row[-2:]
        for row in df.select(*key, "loan_id", "default_probability").collect()
    }


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    loans_with_nulls = [
        loan | ({"credit_score": None, "loan_id": None} if i % 4 == 1 else {})
        for i, loan in enumerate(generate_loans(20))
    ]
    write_loans_parquet(inbox_dir / "a [1]+%.parquet", loans_with_nulls)
    write_loans_parquet(
        inbox_dir / "narrow.parquet",
        loans_with_nulls[:3],
        without=("credit_score", "state"),
    )
    csv_lines = [
        CSV_HEADER,
        make_csv_line(),
        "  ",
        make_csv_line(birth_year="1985.0"),
        make_csv_line(loan_id="", credit_score=""),
    ]
    (inbox_dir / "drop.csv").write_text("\n".join(csv_lines))
    (inbox_dir / "export.csv").write_text(
        "birth_year,remark,credit_score\r\n1985.0,,700\r\n1985.7,,700\r\n1,2\r\n,x,\r\n"
    )
    return inbox_dir


def test_scores_and_ids_match_across_scoring_jobs(spark, inbox, models_path, tmp_path):
    ad_hoc_scores = {}
    for path in inbox.iterdir():
        pattern = str(path).replace("[1]", "?1?")
        scored_df = scoring.run_batch_scoring(
            spark, pattern, f"{tmp_path}/once", models_path
        )
        ad_hoc_scores |= collect_scores(scored_df, "batch_id", "application_id")
    assert len(ad_hoc_scores) == 27
    assert (
        ad_hoc_scores["drop.csv", 3][0],
        ad_hoc_scores["a [1]+%.parquet", 13][0],
    ) == ("loan_3", "loan_13")

    scheduled_scoring.run_scheduled_scoring(
        spark, str(inbox), f"{tmp_path}/batches", models_path
    )
    scheduled_df = scheduled_scoring.read_all_predictions(spark, f"{tmp_path}/batches")
    assert collect_scores(scheduled_df, "batch_id", "application_id") == ad_hoc_scores
    inbox_df = scheduled_scoring.run_inbox_scoring(
        spark, str(inbox), f"{tmp_path}/files", models_path
    )
    assert (
        collect_scores(inbox_df.filter("status = 'scored'"), "source", "row_no")
        == ad_hoc_scores
    )

    expected_errors = {
        ("drop.csv", 2, "birth_year"),
        ("export.csv", 1, "birth_year"),
        ("export.csv", 2, None),
    }
    for pattern in ("once/*", "batches/runs/*/*", "files/runs/*/*"):
        quarantined = [
            row
            for path in tmp_path.glob(f"{pattern}/quarantine")
            for row in pq.read_table(path).to_pylist()
        ]
        assert {
            (row["file_name"], row["row_no"], row["bad_column"]) for row in quarantined
        } == expected_errors


def test_inbox_processes_files_exactly_once_despite_crash_and_invalid_files(
    spark, models_path, tmp_path, monkeypatch
):
    def run_scoring(prefix: str):
        inbox_dir = f"{tmp_path}/inbox"
        return scheduled_scoring.run_inbox_scoring(
            spark, inbox_dir, str(tmp_path), models_path, output_prefix=prefix
        )

    def simulate_crash(*_):
        raise OSError("power cut")

    write_loans_parquet(tmp_path / "inbox" / "first.parquet", generate_loans(5))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(scheduled_scoring, "summarize", simulate_crash)
        run_scoring("stopped")
    for name, text in {
        "second.csv": f"{CSV_HEADER}\n{make_csv_line()}\n?",
        "cut.parquet": "PAR1",
        "sheet.xlsx": "?",
    }.items():
        (tmp_path / "inbox" / name).write_text(text)

    assert [run_scoring(prefix).count() for prefix in ("resumed", "idle")] == [7, 7]
    notifications = [
        record
        for folder in tmp_path.glob("runs/*/*/notices")
        for record in read_json_lines(folder)
    ]
    assert sorted(
        (record["file_path"].rpartition("/")[2], record["status"])
        for record in notifications
    ) == [
        *(("cut.parquet", "FAILED"), ("first.parquet", "COMPLETED")),
        *(("second.csv", "COMPLETED"), ("sheet.xlsx", "REFUSED")),
    ]
    summaries = [
        record
        for folder in tmp_path.glob("runs/*/*/summaries")
        for record in read_json_lines(folder)
    ]
    assert sorted(
        (record["total_loans"], record["rejected_lines"]) for record in summaries
    ) == [(1, 1), (5, 0)]
    assert not (tmp_path / "runs" / "idle").exists()


def test_imputes_zero_for_missing_columns_and_mean_for_nulls(
    spark, models_path, tmp_path
):
    path = write_table(
        tmp_path,
        APPLICATIONS,
        [row | SAMPLE_LOAN | {"loan_term": None} for row in applications(1)],
    )
    missing_columns = [
        "interest_rate",
        "credit_limit",
        "secondary_credit_score",
        "state",
    ]
    pq.write_table(pq.read_table(path).drop_columns(missing_columns), path)
    pq.write_table(pq.read_table(models_path), MODEL_BUNDLES.path(tmp_path))
    (row,) = collect_rows(preparation.inference_matrix(spark, str(tmp_path)))
    means = {
        feature.name: feature.mean for feature in load_bundle(spark, models_path).inputs
    }
    assert (row["interest_rate"], row["credit_utilization"], row["state_encoded"]) == (
        0,
        0,
        0,
    )
    assert (row["loan_term"], row["combined_credit_score"]) == (
        means["loan_term"],
        SAMPLE_LOAN["primary_credit_score"],
    )


def test_fractional_label_is_rejected_not_truncated(spark, tmp_path):
    (tmp_path / "whole.csv").write_text("loan_id,default_flag\nL1,1.0")
    (tmp_path / "fraction.csv").write_text("loan_id,default_flag\nL1,0.9")
    assert LOANS.read(spark, f"{tmp_path}/whole.csv").first().default_flag == 1
    with pytest.raises(Exception, match="default_flag must be a whole number"):
        LOANS.read(spark, f"{tmp_path}/fraction.csv").collect()
