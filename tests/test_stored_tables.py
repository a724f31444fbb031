"""Tests for keyed tables and the model registry."""

import pytest
from pyspark.sql import functions as F

from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.registry import APPROVED, PENDING, REJECTED, ModelRegistry
from hearthrisk.sources.schemas import create_local_df
from tests.comparing import collect_as_map

SCHEMA = "key string, value int"


@pytest.fixture(params=[1, 4], ids=["plain", "bucketed"])
def table(request, spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), ["key"], SCHEMA, snapshot_every=3, buckets=request.param
    )


def rows(spark, values: dict):
    return create_local_df(spark, list(values.items()), SCHEMA)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_upserts_keep_latest_value_per_key_across_snapshots(spark, table):
    expected: dict = {}
    assert collect_sorted_rows(table.read()) == []
    for changes in (
        {"a": 1, None: 1},
        {"a": None, "b": 2},
        {},
        {None: 4},
        {"b": 5, "c": 5},
    ):
        table.upsert(rows(spark, changes))
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items(), key=str)
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1), (None, 1)]
    assert collect_sorted_rows(
        KeyedTable.open(spark, table.path).read()
    ) == collect_sorted_rows(table.read())


def test_single_key_lookup_reads_only_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, buckets=8)
    table.replace(rows(spark, {str(i): 0 for i in range(100)}))
    table.upsert(rows(spark, {"7": 1}))
    (bucket_dir,) = tmp_path.glob("changes/*/key_bucket=*")
    other_files = [
        file
        for file in tmp_path.glob("snapshots/*/*/*.parquet")
        if file.parent.name != bucket_dir.name
    ]
    # Corrupt the other buckets so that reading any of them would fail.
    for file in other_files:
        file.write_bytes(b"?")
    assert len(other_files) == 7 and collect_sorted_rows(
        table.matching(rows(spark, {"7": None}))
    ) == [("7", 1)]


def test_upsert_with_existing_version_is_a_no_op(spark, table):
    table.upsert(rows(spark, {"a": 1}), version=0)
    table.upsert(rows(spark, {"a": 2}), version=0)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.upsert(rows(spark, {"0": 7}))
    changes_df = spark.range(0, 2, numPartitions=2).selectExpr(
        "string(id) as key", "int(id) as value"
    )
    with pytest.raises(Exception, match="power cut"):
        table.upsert(
            changes_df.filter(F.assert_true(F.col("value") == 0, "power cut").isNull())
        )
    assert collect_sorted_rows(table.read()) == [("0", 7)]
    table.upsert(changes_df)
    assert collect_sorted_rows(table.read()) == [("0", 0), ("1", 1)]


def test_registry_selects_latest_approved_version(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert [
        registry.register("random_forest", f"model-{n}", {"auc": None})
        for n in (1, 2, 3)
    ] == [1, 2, 3]
    with pytest.raises(ValueError, match="no approved model"):
        registry.approved_model_path()

    registry.decide(1, APPROVED)
    registry.decide(2, APPROVED)
    assert registry.approved_model_path() == "model-2"
    registry.decide(2, REJECTED)
    assert registry.approved_model_path() == "model-1"
    assert collect_as_map(registry.versions(), "version", "approval_status") == {
        1: APPROVED,
        2: REJECTED,
        3: PENDING,
    }


@pytest.mark.parametrize(
    ("decision", "complaint"), [(APPROVED, "no version 4"), ("Maybe", "must be")]
)
def test_registry_raises_on_unknown_version_or_invalid_status(
    spark, tmp_path, decision, complaint
):
    with pytest.raises(ValueError, match=complaint):
        ModelRegistry(spark, str(tmp_path)).decide(4, decision)
