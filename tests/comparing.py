"""Test helpers for comparing Spark results with DuckDB and reading job output."""

import csv
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as select * from read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir: str, tolerance: float = 1e-9) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)}; expected {_columns(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), tolerance)


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows; expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for name in expected_row:
            assert _values_match(
                actual_row[name], expected_row[name], tolerance
            ), f"{name} is {actual_row[name]!r}; expected {expected_row}"


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_map(df, key: str, column: str) -> dict:
    return {row[key]: row[column] for row in collect_rows(df.select(key, column))}


def pairwise_auc(
    rows: list[dict], score_column: str = "default_probability"
) -> float | None:
    """Compute AUC by brute force over all pairs of defaulted and non-defaulted rows."""
    positives, negatives = (
        [row[score_column] for row in rows if row["default_flag"] == label]
        for label in (1, 0)
    )
    return (
        float(np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)
        if positives and negatives
        else None
    )


def models_match(left, right) -> bool:
    """Return whether two models have the same type, inputs, splits and leaf values, up to rounding error."""
    pairs = [
        (left_tree[field], right_tree[field])
        for left_tree, right_tree in zip(left.trees, right.trees)
        for field in left_tree
    ]
    trees_match = all(
        a.shape == b.shape and np.allclose(a, b, rtol=0, atol=1e-12) for a, b in pairs
    )
    return trees_match and (left.name, left.inputs, len(left.trees)) == (
        right.name,
        right.inputs,
        len(right.trees),
    )


def read_json_lines(folder) -> list[dict]:
    parts = sorted(Path(folder).rglob("part-*.json"))
    return [
        json.loads(line)
        for part in parts
        for line in part.read_text(encoding="utf-8").split("\n")
        if line
    ]


def read_csv_rows(folder) -> list[dict]:
    rows = []
    for part in sorted(Path(folder).rglob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_file(path):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: dict) -> list:
    return [
        (0,) if value is None else (1, str(value) if isinstance(value, list) else value)
        for value in row.values()
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected
