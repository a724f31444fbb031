"""Incremental aggregation: store partial aggregates per file so that reruns read only new and changed files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.tables import Table, file_format


def summarize_files(
    spark: SparkSession,
    table: Table,
    path: str,
    summarize: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    store_path: str,
) -> DataFrame:
    """Return up-to-date per-file summaries of the table. ``summarize`` must group by ``file`` and ``keys``.

    Files are identified by path, size and modification time. Summaries of deleted files are dropped, and the scan
    skips files older than the oldest unsummarized file. Summaries are only persisted for plain Parquet tables.
    """
    df = table.read(spark, path)
    if KeyedTable.is_at(spark, path) or file_format(spark, path) != "parquet":
        return summarize(df.withColumn("file", F.lit(path)))
    mtime = F.unix_micros("_metadata.file_modification_time")
    file_key = F.struct(
        "_metadata.file_path", "_metadata.file_size", mtime.alias("modified")
    ).alias("file")
    summaries_df = summarize(df.select("*", file_key))
    store = KeyedTable(spark, store_path, ["file", *keys], summaries_df.schema)
    if store.last_version() is not None:
        files_df = spark.read.format("binaryFile").load(path).select(file_key)
        existing_df = store.read().join(files_df, "file", "semi")
        (min_new_mtime,) = (
            files_df.join(existing_df, "file", "anti")
            .agg(F.min("file.modified"))
            .first()
        )
        if min_new_mtime is None:
            return existing_df
        needs_scan = F.col("file.modified") >= min_new_mtime
        incremental_df = df.filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_micros(F.lit(min_new_mtime))
        )
        # The left join keeps a placeholder row for each empty file, which would otherwise look new on every run.
        refreshed_df = files_df.filter(needs_scan).join(
            summarize(incremental_df.select("*", file_key)), "file", "left"
        )
        summaries_df = existing_df.filter(~needs_scan).unionByName(refreshed_df)
    store.replace(summaries_df)
    return store.read()
