"""Materialize intermediate results in the cluster's shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hearthrisk.operators.joins import LookupTable, join_lookup
from hearthrisk.sources.storage import checkpoint, new_scratch_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so the writer must check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Evaluates a DataFrame once and returns a DataFrame backed by the written table.
MaterializeFn = Callable[[DataFrame], DataFrame]


def write_table(rows: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write or append to a Parquet table and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        rows.write.options(**_WRITE_OPTIONS).parquet(path, mode=mode)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Evaluate ``rows`` once and persist the result as a table in shared storage."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def temp_workspace(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames in a new temporary directory, which is deleted on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    table_ids = count()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    try:
        yield lambda rows: write_table(rows, f"{temp_dir}/{next(table_ids)}")
    finally:
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def skew_aware_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a narrow ``lookup_df`` with one row per key. Broadcast it if small; otherwise salt hot keys."""
    lookup_df = checkpoint(lookup_df)
    return join_lookup(rows, LookupTable(lookup_df, key, lookup_df.count()))
