"""Test recovery from executor data loss and the lifecycle of scratch tables in shared storage."""

from pathlib import Path

import pytest

from hearthrisk.llm import queries, scratch
from hearthrisk.sources import storage
from tests.comparing import assert_same_rows, collect_rows


def lose_shuffle_outputs(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.token_counts,
        queries.repeat_removal,
        queries.language_model_scores,
    ],
)
def test_result_is_recomputed_from_shared_storage_after_shuffle_loss(
    spark, small_dir, query
):
    result_df = query(spark, small_dir)
    expected = collect_rows(result_df)
    lose_shuffle_outputs(spark)
    spark._jvm.System.gc()
    assert_same_rows(collect_rows(result_df), expected)


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    materialized_df = scratch.materialize(spark.range(3), "trial")
    with pytest.raises(OSError, match="power cut"), scratch.temp_workspace(
        spark, "trial"
    ) as materialize_temp:
        assert materialize_temp(spark.range(5)).count() == 5
        raise OSError("power cut")
    assert (
        len(
            list(
                Path(storage.get_shared_dir(spark).removeprefix("file:")).glob(
                    "trial-*"
                )
            )
        )
        == 1
    )
    assert materialized_df.count() == 3
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
