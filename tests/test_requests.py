"""The endpoint's wire formats. All bodies, the broken ones too, are made up for the tests."""

import csv
import io
import json
import math
import shutil
from datetime import datetime

import pytest

from hearthrisk.plans.scoring import format_responses, parse_requests
from hearthrisk.sources.bundles import GRADIENT_BOOSTING, RANDOM_FOREST
from hearthrisk.sources.requests import CSV_TYPE, JSON_TYPE, RESPONSE_FIELDS
from hearthrisk.sources.tables import MODEL_BUNDLES, REQUESTS
from hearthrisk.streaming import request_scoring
from hearthrisk.streaming.request_scoring_sql import (
    BOOSTED_REQUEST_SCORES,
    FOREST_REQUEST_SCORES,
)
from tests.comparing import collect_as_map, collect_rows, run_sql
from tests.made_up import SAMPLE_LOAN, NOON, write_table

LOANS = [
    SAMPLE_LOAN | {"loan_id": 'a,"b" é'},
    SAMPLE_LOAN | {"loan_id": None, "credit_score": 560.0},
    SAMPLE_LOAN | {"credit_score": None},
]
INVALID_JSON_BODIES = (
    *(
        None,
        "",
        "[]",
        "7",
        "null",
        "[{}, 7]",
        "[{}, null]",
        "[[{}]]",
        "{} {}",
        "{},{}",
        '{"state": "OH"',
        "{'a': 1}",
    ),
    *(
        '{"loan_amount": "5"}',
        '{"loan_amount": NaN}',
        '{"loan_amount": 1e999}',
        '[{}, {"birth_year": 1980.5}]',
    ),
)
INVALID_CSV_BODIES = (
    None,
    "",
    "loan_id\n",
    "loan_id\na,b",
    "loan_id,state\na",
    'loan_id\n"open',
    "loan_amount\n1\nmuch",
)


def as_csv(loans: list[dict]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, ["remark", *reversed(SAMPLE_LOAN)])
    writer.writeheader()
    writer.writerows(loans)
    return buffer.getvalue() + "\n"


REQUEST_ROWS = [
    (JSON_TYPE, CSV_TYPE, json.dumps(LOANS)),
    (CSV_TYPE, JSON_TYPE, as_csv(LOANS)),
    (JSON_TYPE, JSON_TYPE, ' {"state": "", "Loan_Amount": "other name"} '),
    (JSON_TYPE, "text/xml", "{}"),
    ("APPLICATION/JSON", None, "{}"),
    *((JSON_TYPE, JSON_TYPE, body) for body in INVALID_JSON_BODIES),
    *((CSV_TYPE, "text/xml", body) for body in INVALID_CSV_BODIES),
]
EXPECTED_STATUSES = (
    ["ok"] * 3
    + ["unsupported_accept_type", "unsupported_content_type"]
    + ["bad_body"] * len(INVALID_JSON_BODIES + INVALID_CSV_BODIES)
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory, models_path):
    """Create a directory containing the saved models and the requests, with every request duplicated."""
    path = str(tmp_path_factory.mktemp("requests"))
    rows = [
        dict(zip(REQUESTS.schema.names, (request_id, NOON, *row)))
        for request_id, row in enumerate(REQUEST_ROWS)
    ]
    write_table(path, REQUESTS, rows * 2)
    shutil.copy(models_path, MODEL_BUNDLES.path(path))
    return path


@pytest.fixture(scope="module")
def served(spark, folder):
    scores_df = request_scoring.run_request_scoring(
        spark, REQUESTS.path(folder), folder, MODEL_BUNDLES.path(folder)
    )
    return collect_rows(scores_df.orderBy("request_id", "pos"))


def test_request_bodies_are_fully_parsed_or_fully_rejected(spark, folder):
    rows = collect_rows(parse_requests(spark, folder).orderBy("request_id", "pos"))
    loans = [{name: row[name] for name in SAMPLE_LOAN} for row in rows]
    null_loan = dict.fromkeys(SAMPLE_LOAN)
    assert loans[:8] == [*LOANS, *LOANS, null_loan | {"state": ""}, null_loan]
    assert [(row["pos"], row["error"]) for row in rows[8:]] == [
        (0, status) for status in EXPECTED_STATUSES[4:]
    ]
    assert all(loan == null_loan for loan in loans[8:])


def test_json_and_csv_requests_produce_identical_scores(served):
    json_scores, csv_scores = (
        [(r["loan_id"], r["default_probability"]) for r in served[n : n + 3]]
        for n in (0, 3)
    )
    assert json_scores == csv_scores
    assert [loan_id for loan_id, _ in json_scores] == ['a,"b" é', "loan_1", "L1"]


@pytest.mark.usefixtures("served")
def test_rejected_requests_are_written_once_with_error_reason(spark, folder):
    errors_df = spark.read.parquet(f"{folder}/errors").orderBy("request_id")
    assert [row.error for row in errors_df.collect()] == EXPECTED_STATUSES[4:]


def test_predictions_round_trip_through_response_bodies(spark, folder, served):
    responses = collect_rows(format_responses(spark, folder).orderBy("request_id"))
    assert [row["status"] for row in responses] == EXPECTED_STATUSES
    assert all(
        row["body"] is None and row["n_predictions"] == 0 for row in responses[3:]
    )

    csv_body, json_body, single_loan_body = (row["body"] for row in responses[:3])
    entries = [
        *csv.DictReader(io.StringIO(csv_body)),
        *json.loads(json_body),
        *json.loads(single_loan_body),
    ]
    for entry, prediction in zip(entries, served[:7], strict=True):
        assert tuple(entry) == RESPONSE_FIELDS
        assert (
            datetime.fromisoformat(entry.pop("timestamp"))
            >= prediction["prediction_timestamp"]
        )
        assert {
            name: type(prediction[name])(value) for name, value in entry.items()
        }.items() <= prediction.items()


def test_weighted_traffic_split_routes_each_request_to_one_model(spark, awkward_dir):
    result_df = request_scoring.variant_score_stream(spark, awkward_dir)
    sql_by_model = {
        RANDOM_FOREST: FOREST_REQUEST_SCORES,
        GRADIENT_BOOSTING: BOOSTED_REQUEST_SCORES,
    }
    model_by_request = collect_as_map(result_df, "request_id", "model_name")
    expected = {
        (row["request_id"], row["pos"], model): row["default_probability"]
        for model, sql in sql_by_model.items()
        for row in run_sql(sql, awkward_dir).to_pylist()
        if model_by_request[row["request_id"]] == model
    }
    actual = {
        (row["request_id"], row["pos"], row["model_name"]): row["default_probability"]
        for row in collect_rows(result_df)
    }
    assert actual == pytest.approx(expected, rel=1e-9)
    forest_share = list(model_by_request.values()).count(RANDOM_FOREST) / len(
        model_by_request
    )
    assert forest_share == pytest.approx(
        0.25, abs=1.3 / math.sqrt(len(model_by_request))
    )
