"""Scalability tests covering key skew, broadcast size limits, scan efficiency and shared checkpoint storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hearthrisk.operators import joins
from hearthrisk.operators.running import SLICE, with_slice_id
from hearthrisk.plans import (
    monitoring,
    preparation,
    run_reports,
    scoring,
    variant_validation,
)
from hearthrisk.sources import storage
from hearthrisk.sources.tables import Table


@pytest.fixture
def shuffled_joins(spark):
    """Return a session that mimics large inputs by disabling automatic broadcasts and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    return session


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_share(df, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salted_join_spreads_hot_key_across_partitions(shuffled_joins, hot_key):
    skewed_df = shuffled_joins.range(0, 6_000, numPartitions=40).selectExpr(
        f"if(id % 4 = 0, id, {hot_key}) as key"
    )
    lookup_df = shuffled_joins.range(3_000).selectExpr("id as key", "id + 1 as value")
    unsalted_df = skewed_df.join(lookup_df, "key", "left")
    salted_df = joins.salted_join(
        skewed_df, lookup_df, "key", joins.find_hot_keys(skewed_df, "key"), how="left"
    )

    assert sorted(salted_df.collect(), key=str) == sorted(
        unsalted_df.collect(), key=str
    )
    assert get_max_partition_share(unsalted_df, F.spark_partition_id()) > 0.75
    assert get_max_partition_share(salted_df, F.spark_partition_id()) < 0.3


@pytest.mark.parametrize(
    ("size", "join"),
    [(10, "BroadcastHashJoin"), (joins.MAX_BROADCAST_ROWS + 1, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_row_limit(shuffled_joins, capsys, size, join):
    lookup = joins.LookupTable(shuffled_joins.range(size), "id", size)
    assert join in get_query_plan(
        joins.join_lookup(shuffled_joins.range(100), lookup), capsys
    )


def test_skewed_group_is_split_into_balanced_sort_slices(shuffled_joins):
    skewed_df = shuffled_joins.range(8_000).selectExpr(
        "if(id < 7900, 0, id) as key", "pow(0.999, id) as score"
    )
    assert (
        get_max_partition_share(
            with_slice_id(skewed_df, ["key"], ["score"]), F.col(SLICE)
        )
        < 0.2
    )


@pytest.mark.usefixtures("low_limits")
def test_salted_join_preserves_column_pruning_and_predicate_pushdown(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(
        variant_validation.confusion_matrix(spark, awkward_dir), capsys
    )
    assert "_salt" in plan
    assert "ReadSchema: struct<loan_id:string,default_flag:int>" in plan
    assert (
        "ReadSchema: struct<prediction_id:bigint,loan_id:string,variant:string,default_probability:double>"
        in plan
    )
    assert "In(default_flag, [0,1])" in plan
    assert "GreaterThanOrEqual(default_probability,0.0)" in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (preparation.loan_features, 0),
        (preparation.class_weights, 0),
        (preparation.quantile_segments, 0),
        (scoring.assign_variants, 0),
        (scoring.parse_requests, 1),
        (scoring.format_responses, 2),
        (run_reports.category_breakdown, 1),
        (run_reports.probability_stats_approx, 1),
        (monitoring.daily_volume, 2),
    ],
)
def test_job_plan_has_expected_shuffle_count(spark, small_dir, capsys, job, shuffles):
    assert get_query_plan(job(spark, small_dir), capsys).count(") Exchange") == shuffles


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize(
    "job", [variant_validation.roc_curve, variant_validation.model_status]
)
def test_result_is_recomputed_identically_after_shuffle_output_loss(
    shuffled_joins, awkward_dir, job
):
    result_df = job(shuffled_joins, awkward_dir)
    expected = result_df.collect()
    spark_env = shuffled_joins._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect(), key=str) == sorted(expected, key=str)


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize(
    ("job", "source", "scans"),
    [
        (scoring.score_batch, "applications", 2),
        (run_reports.batch_report, "predictions", 1),
    ],
)
def test_exact_quantiles_of_large_groups_do_not_rescan_the_source(
    spark, awkward_dir, monkeypatch, job, source, scans
):
    original_read = Table.read
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(table, session, path):
        df = original_read(table, session, path)
        return df.mapInArrow(count_rows, df.schema) if table.name == source else df

    monkeypatch.setattr(Table, "read", read_and_count)
    job(spark, awkward_dir).collect()
    assert (
        rows_read.value
        == scans * spark.read.parquet(f"{awkward_dir}/{source}.parquet").count()
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(storage.CHECKPOINT_SETTING) in storage.new_scratch_path(
        spark, "trial"
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_dir(cluster_session)
