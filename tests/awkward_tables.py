"""Copies of the sample tables with schema-valid edge cases injected.

All edge cases are synthetic: hot keys, heavily duplicated rows, ties, boundary values,
infinities, all-null columns, and strings that are invalid as file names.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 300.0, 850.0)
EDGE_CASE_SCORES = (
    *EDGE_CASE_NUMBERS,
    0.1,
    0.2,
    0.3,
    0.1 * 3,
    0.4,
    0.5,
    0.6,
    0.7,
    0.9,
    0.95,
    1.0,
)
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "Unknown",
    "unknown",
    "é",
    "é",
    "Ａ",
    "\U0001f3e0",
    'a,"b"',
    "two\nlines",
    "null",
)
EDGE_CASE_NAMES = (
    "",
    "007",
    "7",
    "a/b=c%d",
    "..",
    "_hidden",
    "größe",
    "x" * 300,
    "__HIVE_DEFAULT_PARTITION__",
)
# The second timestamp falls in the daylight saving time gap in America/New_York.
EDGE_CASE_TIMESTAMPS = (
    datetime(2024, 3, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 28, 23, 59, 59, 999999),
)
EDGE_CASE_CSV_FIELDS = (
    "",
    " ",
    " 12 ",
    "+7",
    "1e3",
    "1e999",
    ".5",
    "5.",
    "NaN",
    "1d",
    "0x10",
)
EDGE_CASE_CSV_QUOTING = ('"3"', '"a,b"', '""', '"open', "1,2")

NON_NULL_COLUMNS = {"batch_id", "run_id", "file_name", "metric_name", "log_group"}
LOG_TABLES = {
    "predictions",
    "outcomes",
    "requests",
    "invocations",
    "ci_events",
    "ci_metrics",
    "ci_logs",
}
SKEWED_COLUMNS = {"loan_id", "batch_id", "run_id", "state"}
ALL_NULL_COLUMNS = {
    ("applications", "down_payment"),
    ("loans", "loan_term"),
    ("credit_extract", "employment_length"),
}


def write_edge_case_tables(source_dir: str, target_dir: str, seed: int = 7) -> None:
    rng = random.Random(seed)
    for name in (
        *sorted(LOG_TABLES),
        "loans",
        "applications",
        "loan_csv_lines",
        "credit_extract",
        "model_bundles",
    ):
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        # Rows sharing an id must be exact duplicates, so add duplicates only after injecting the edge cases.
        rows = list(
            {row[table.column_names[0]]: row for row in table.to_pylist()}.values()
        )
        if name != "model_bundles":
            for field in list(table.schema)[1:]:
                _inject_edge_cases(rows, name, field, rng)
        if name in LOG_TABLES:
            rows += [rows[0]] * (len(rows) // 2) + rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            Path(target_dir, f"{name}.parquet"),
        )


def _inject_edge_cases(
    rows: list[dict], table_name: str, field: pa.Field, rng: random.Random
) -> None:
    for row in rows[1:]:
        if field.name in SKEWED_COLUMNS and rng.random() < 1 / 3:
            row[field.name] = rows[0][field.name]
        elif rng.random() < (0.3 if field.name == "line" else 0.1):
            row[field.name] = _pick_edge_case_value(field, row[field.name], rng)
    if (table_name, field.name) in ALL_NULL_COLUMNS:
        for row in rows:
            row[field.name] = None


def _pick_edge_case_value(field: pa.Field, value, rng: random.Random):
    if field.name == "line":
        fields = value.split(",")
        fields[rng.randrange(len(fields))] = rng.choice(
            EDGE_CASE_CSV_FIELDS + EDGE_CASE_CSV_QUOTING
        )
        return ",".join(fields)
    if field.name in ("body", "payload"):
        text = value or ""
        with_blank_lines = text.replace("\n", "\r\n\n")
        return rng.choice(
            (
                None,
                "",
                text[:-1],
                text + " x",
                text + text,
                f" {text}\n",
                with_blank_lines,
            )
        )
    if field.name == "line_no":
        return value
    if pa.types.is_timestamp(field.type):
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    if pa.types.is_floating(field.type):
        return rng.choice(
            EDGE_CASE_SCORES
            if field.name == "default_probability"
            else EDGE_CASE_NUMBERS
        )
    if pa.types.is_integer(field.type):
        return rng.choice((None, 0, 1, 9, 399, 400, 1924, 1964, 1979, 1994, 2024, 2025))
    return rng.choice(
        EDGE_CASE_NAMES if field.name in NON_NULL_COLUMNS else EDGE_CASE_STRINGS
    )
