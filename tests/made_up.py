"""Small test datasets. All loans, borrowers and requests are synthetic."""

import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hearthrisk.sources.csv_drops import LOAN_CSV_SCHEMA
from hearthrisk.sources.tables import (
    APPLICATIONS,
    CREDIT_EXTRACT,
    LOANS,
    MODEL_BUNDLES,
    Table,
)

NOON = datetime(2024, 3, 5, 12)

SAMPLE_LOAN = {
    "loan_id": "L1",
    "loan_amount": 180_000.0,
    "property_value": 240_000.0,
    "monthly_income": 5_000.0,
    "monthly_debt": 1_500.0,
    "credit_score": 690.0,
    "loan_term": 20.0,
    "interest_rate": 5.25,
    "down_payment": 60_000.0,
    "credit_used": 4_000.0,
    "credit_limit": 16_000.0,
    "monthly_payment": 1_200.0,
    "birth_year": 1978,
    "year_built": 1999,
    "primary_credit_score": 690.0,
    "secondary_credit_score": 655.0,
    "loan_purpose": "purchase",
    "property_type": "condo",
    "occupancy_type": "owner",
    "employment_type": "salaried",
    "state": "OH",
    "loan_type": "fha",
}
CSV_HEADER = ",".join(LOAN_CSV_SCHEMA.names)

EDGE_CASE_OVERRIDES = (
    {"monthly_income": 0.0},
    {"loan_amount": math.nan, "credit_limit": math.inf},
    {"credit_score": 9999.0, "birth_year": None},
    {"state": None, "loan_purpose": ""},
    {"state": "Île", "secondary_credit_score": None},
)


def generate_loans(count: int, seed: int = 1) -> list[dict]:
    """Generate loans where high debt-to-income and low credit scores drive defaults. Every 25th has edge-case values."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        debt_to_income = rng.uniform(0.1, 0.7)
        credit_score = float(rng.randrange(550, 820))
        income = float(rng.randrange(2_000, 12_000))
        default_probability = 1 / (
            1 + math.exp(1.6 - 9 * (debt_to_income - 0.4) + (credit_score - 685) / 70)
        )
        generated_fields = {
            "loan_id": f"L{seed}-{i}",
            "loan_amount": 1_000.0 * rng.randrange(80, 500),
            "monthly_income": income,
            "monthly_debt": debt_to_income * income,
            "credit_score": credit_score,
            "birth_year": rng.randrange(1950, 2003),
            "state": rng.choice(["OH", "OH", "TX", "WA"]),
            "default_flag": int(rng.random() < default_probability),
            "application_ts": datetime(2020 + i % 3, 6, 1),
        }
        rows.append(
            SAMPLE_LOAN
            | generated_fields
            | (rng.choice(EDGE_CASE_OVERRIDES) if i % 25 == 0 else {})
        )
    return rows


def applications(
    count: int, batches: tuple[str, ...] = ("first", "second"), seed: int = 2
) -> list[dict]:
    """Generate applications assigned to batches round-robin. Rows keep `default_flag`, which the table schema omits."""
    return [
        loan
        | {
            "application_id": 1_000 * seed + i,
            "batch_id": batches[i % len(batches)],
            "received_ts": NOON,
        }
        for i, loan in enumerate(generate_loans(count, seed))
    ]


def generate_extract_records(count: int) -> list[dict]:
    def build_record(record_id: int, loan: dict) -> dict:
        annual_amounts = {
            "income": 12 * loan["monthly_income"],
            "total_debt": 12 * loan["monthly_debt"],
        }
        housing = ("own", "own", "rent", None)[record_id % 4]
        return (
            loan
            | annual_amounts
            | {
                "record_id": record_id,
                "housing": housing,
                "defaulted": loan["default_flag"],
            }
        )

    return [
        build_record(record_id, loan)
        for record_id, loan in enumerate(generate_loans(count, seed=3))
    ]


def make_prediction(
    prediction_id: int,
    score: float | None,
    loan_id: str = "L1",
    day: int = 0,
    **overrides,
) -> dict:
    metadata = {
        "run_id": "run",
        "variant": "blue",
        "prediction_timestamp": NOON + timedelta(days=day),
    }
    return (
        metadata
        | {
            "prediction_id": prediction_id,
            "loan_id": loan_id,
            "default_probability": score,
        }
        | overrides
    )


def make_csv_line(**overrides: str) -> str:
    """Build a CSV line for the sample loan, writing any overridden fields verbatim."""
    return ",".join(
        str(value) for value in (SAMPLE_LOAN | {"default_flag": 0} | overrides).values()
    )


def write_rows(path: Path | str, table: Table, rows: list[dict]) -> str:
    """Write one Parquet file with the table's schema. Missing keys become null and extra keys are dropped."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)
    return str(path)


def write_table(folder: Path | str, table: Table, rows: list[dict]) -> str:
    return write_rows(table.path(str(folder)), table, rows)


def write_portfolio(folder: str, models_path: str) -> None:
    unlabeled_loans = [
        SAMPLE_LOAN | {"loan_id": "open", "default_flag": None},
        SAMPLE_LOAN | {"loan_id": "coded", "default_flag": 9},
    ]
    write_table(folder, LOANS, generate_loans(1_200) + unlabeled_loans)
    write_table(folder, APPLICATIONS, applications(400))
    write_table(folder, CREDIT_EXTRACT, generate_extract_records(800))
    shutil.copy(models_path, MODEL_BUNDLES.path(folder))
