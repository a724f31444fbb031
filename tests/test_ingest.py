"""Reading CSV drops, and merging them into the stored loan book. The broken lines are made up for the tests."""

import os
from datetime import UTC, timedelta

import pytest

from hearthrisk.plans.ingest import run_book_load, run_book_start, run_csv_etl
from hearthrisk.plans.preparation import load_labelled_loans
from hearthrisk.sources.csv_drops import (
    get_invalid_lines,
    get_valid_lines,
    parse_lines,
    read_lines,
)
from hearthrisk.sources.loan_files import read_applications
from hearthrisk.sources.tables import CSV_LINES, LOANS
from tests.comparing import assert_same_rows, collect_as_map, collect_rows
from tests.made_up import (
    CSV_HEADER,
    SAMPLE_LOAN,
    NOON,
    make_csv_line,
    write_rows,
    write_table,
)

VALID_CSV_CASES = {
    make_csv_line(loan_amount=" 1.5e3 "): ("loan_amount", 1500.0),
    make_csv_line(loan_amount='"-.5"'): ("loan_amount", -0.5),
    make_csv_line(loan_amount="  "): ("loan_amount", None),
    make_csv_line(birth_year="+1980"): ("birth_year", 1980),
    make_csv_line(state='"a, ""b"""'): ("state", 'a, "b"'),
    make_csv_line(state=" Île "): ("state", " Île "),
    make_csv_line(state='""'): ("state", None),
    make_csv_line(loan_id=""): ("loan_id", None),
}
INVALID_CSV_CASES = {
    **{
        make_csv_line(loan_amount=text): "loan_amount"
        for text in ("$5", "5%", '"1,200"', "NaN", "1d", "0x1p3", "1e999")
    },
    **{
        make_csv_line(birth_year=text): "birth_year"
        for text in ("1980.0", "1e3", "99999999999")
    },
    make_csv_line(credit_score="n/a", default_flag="yes"): "credit_score",
    CSV_HEADER: "loan_amount",
    make_csv_line() + ",": None,
    make_csv_line(state='"open'): None,
    "total,n/a": None,
}


def drop(lines: list[str], id_offset: int = 0, day: int = 0) -> list[dict]:
    metadata = {
        "file_name": f"drop-{id_offset}.csv",
        "landed_ts": NOON + timedelta(days=day),
    }
    numbered = enumerate([CSV_HEADER, *lines], start=1)
    return [
        metadata | {"line_id": id_offset + line_no, "line_no": line_no, "line": line}
        for line_no, line in numbered
    ]


@pytest.fixture(scope="module")
def drop_path(tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("drop"),
        CSV_LINES,
        drop([*VALID_CSV_CASES, "", "   ", *INVALID_CSV_CASES]),
    )


def test_valid_lines_are_parsed_to_typed_values(spark, drop_path):
    actual = collect_rows(
        get_valid_lines(parse_lines(read_lines(spark, drop_path))).orderBy("line_no")
    )
    assert [
        row[name]
        for row, (name, _) in zip(actual, VALID_CSV_CASES.values(), strict=True)
    ] == [v for _, v in VALID_CSV_CASES.values()]


def test_invalid_lines_report_reason_and_first_invalid_column(spark, drop_path):
    actual = collect_rows(get_invalid_lines(parse_lines(read_lines(spark, drop_path))))
    assert {row["line"]: row["bad_column"] for row in actual} == INVALID_CSV_CASES
    assert all(
        row["reason"] == ("bad_number" if row["bad_column"] else "field_count")
        for row in actual
    )


def test_etl_rerun_overwrites_output(spark, drop_path, tmp_path):
    for _ in range(2):
        loaded_df = run_csv_etl(spark, drop_path, str(tmp_path))
    assert loaded_df.count() == len(VALID_CSV_CASES)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(
        INVALID_CSV_CASES
    )


def test_raw_lines_are_numbered_in_order_across_partitions(spark, tmp_path):
    files = {
        "later.csv": [CSV_HEADER, "", make_csv_line()],
        "older.csv": [CSV_HEADER, *(make_csv_line(loan_id=i) for i in range(60))],
    }
    for age_seconds, (name, lines) in enumerate(files.items()):
        (tmp_path / name).write_text("\r\n".join(lines))
        os.utime(
            tmp_path / name, (0, NOON.replace(tzinfo=UTC).timestamp() - age_seconds)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)

    actual = collect_rows(read_lines(session, str(tmp_path)).orderBy("line_id"))
    expected = [
        (name, line_no, line)
        for name in reversed(files)
        for line_no, line in enumerate(files[name], 1)
    ]
    assert [
        (row["file_name"], row["line_no"], row["line"]) for row in actual
    ] == expected
    assert [row["line_id"] for row in actual] == list(range(1, len(expected) + 1))
    assert actual[-1]["landed_ts"] == NOON


@pytest.fixture
def load_book(spark, tmp_path):
    """Return a function that initializes a loan book with two loans and upserts the named drops into it."""
    seed_loans = [
        SAMPLE_LOAN | {"loan_id": loan_id, "default_flag": 0, "application_ts": NOON}
        for loan_id in ("kept", "restated")
    ]
    drops = {
        "early": drop(
            [
                make_csv_line(loan_id="restated", state="early"),
                make_csv_line(loan_id="new", state="early"),
            ],
            100,
        ),
        "late": drop(
            [
                make_csv_line(loan_id="restated"),
                make_csv_line(loan_id="restated", state="", default_flag=1),
            ],
            day=1,
        ),
        "odd": drop(
            [make_csv_line(loan_id=""), make_csv_line(loan_id="new", loan_amount="?")],
            200,
            day=2,
        ),
    }
    loans_path = write_table(tmp_path, LOANS, seed_loans)
    paths = {
        name: write_rows(tmp_path / f"{name}.parquet", CSV_LINES, lines)
        for name, lines in drops.items()
    }

    def load(book_name: str, *drop_names: str):
        book_df = run_book_start(spark, loans_path, f"{tmp_path}/{book_name}")
        for name in drop_names:
            book_df = run_book_load(spark, paths[name], f"{tmp_path}/{book_name}")
        return book_df

    return load


def test_book_load_is_order_independent_and_idempotent(load_book):
    book_rows = collect_rows(load_book("in-order", "early", "late", "odd"))
    actual = {
        row["loan_id"]: (row["origin"], row["state"], row["source_line_id"])
        for row in book_rows
    }
    assert actual == {
        "kept": ("kept", "OH", None),
        "restated": ("updated", None, 3),
        "new": ("inserted", "early", 103),
    }
    assert_same_rows(
        collect_rows(load_book("mixed-up", "late", "early", "early")), book_rows
    )


def test_files_with_same_timestamp_load_identically_regardless_of_batching(
    spark, tmp_path
):
    files = {
        "a.csv": [make_csv_line(loan_id="other"), make_csv_line(loan_amount=111)],
        "b.csv": [make_csv_line(loan_amount=222)],
    }
    (tmp_path / "drops").mkdir()
    for name, lines in files.items():
        (tmp_path / "drops" / name).write_text("\n".join([CSV_HEADER, *lines]))
        os.utime(tmp_path / "drops" / name, (0, 1_000))

    def load_batches(*patterns: str) -> list[dict]:
        snapshots = [
            run_book_load(
                spark, f"{tmp_path}/drops/{pattern}.csv", f"{tmp_path}/{len(patterns)}"
            )
            for pattern in patterns
        ]
        return collect_rows(snapshots[-1].orderBy("loan_id"))

    single_batch_rows = load_batches("[ab]")
    assert single_batch_rows[0]["loan_amount"] == 222
    assert single_batch_rows == load_batches("a", "b") == load_batches("b", "a", "a")


def test_training_and_scoring_read_latest_records_from_loan_book(
    spark, load_book, tmp_path
):
    load_book("book", "late")
    loans_df = load_labelled_loans(spark, f"{tmp_path}/book")
    assert LOANS.schema_faults(spark, f"{tmp_path}/book") == []
    assert collect_as_map(loans_df, "loan_id", "default_flag") == {
        "kept": 0,
        "restated": 1,
    }
    assert collect_as_map(loans_df, "loan_id", "application_ts") == {
        "kept": NOON,
        "restated": NOON,
    }
    assert {
        row.batch_id
        for row in read_applications(spark, f"{tmp_path}/book").accepted.collect()
    } == {"book"}
