"""Distributed writers. Each writes to a named directory under a job's output path and overwrites it on rerun."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthrisk.session import shuffle_partitions
from hearthrisk.sources.schemas import CSV_OPTIONS, create_local_df
from hearthrisk.sources.storage import hadoop_setting, glob_paths

_TIMESTAMP_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_OPTIONS, **_TIMESTAMP_FORMAT},
    "json": {"ignoreNullFields": False, **_TIMESTAMP_FORMAT},
}
# On local paths Hadoop writes a hidden checksum file per data file, which doubles the cost of writing small files.
_LOCAL_FILES = "fs.file.impl"
_WITHOUT_CHECKSUMS = {
    _LOCAL_FILES: "org.apache.hadoop.fs.RawLocalFileSystem",
    f"{_LOCAL_FILES}.disable.cache": True,
}
_PLAIN_NAME = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"


def write(
    rows: DataFrame, output_path: str, name: str, file_format: str = "parquet"
) -> str:
    """Write the dataset ``name`` and return its path."""
    path = f"{output_path}/{name}"
    _writer(rows, file_format).save(path)
    return path


def write_table(rows: DataFrame, output_path: str, name: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write(rows, output_path, name)
    )


def publish_report(report: DataFrame, output_path: str, name: str) -> DataFrame:
    """Write a report table as JSON Lines and read it back."""
    return report.sparkSession.read.schema(report.schema).json(
        write(report, output_path, name, "json")
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset has a ``_SUCCESS`` marker, meaning its write has finished."""
    return bool(glob_paths(spark, f"{path}/_SUCCESS"))


def read_complete(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Read the Parquet directories matching the glob pattern, skipping any without a ``_SUCCESS`` marker."""
    complete_dirs = [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]
    return (
        spark.read.schema(schema).parquet(*complete_dirs)
        if complete_dirs
        else create_local_df(spark, [], schema)
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    file_format: str,
    *,
    key: str,
    folder: str,
    order: Sequence[str],
    columns: Sequence[str],
) -> None:
    """Write ``columns`` to one ``<folder>=<key>`` partition per value of ``key``, sorted by ``order``.

    Range partitioning balances the rows across tasks. A small group produces one or two files, while a
    large group is written by many tasks, and its part files preserve the sort order when read in name order.
    """
    partitioned_df = rows.withColumn(folder, folder_name(key)).repartitionByRange(
        _num_write_tasks(rows), folder, *order
    )
    _overwrite_partitions(
        partitioned_df.sortWithinPartitions(folder, *order).select(*columns, folder),
        path,
        file_format,
        folder,
    )


def write_reports(reports: DataFrame, path: str, *, key: str, folder: str) -> None:
    """Write each row as a JSON document in a ``<folder>=<key>`` partition.

    There are few rows, but each produces a file, so they are repartitioned to parallelize the writes.
    """
    partitioned_df = reports.withColumn(folder, folder_name(key)).repartition(
        _num_write_tasks(reports), folder
    )
    _overwrite_partitions(partitioned_df, path, "json", folder)


def folder_name(key: str) -> Column:
    """Return the key value if it is a portable directory name, otherwise its SHA-256 hash prefixed with ``~``."""
    key_str = F.col(key).cast("string")
    return F.when(key_str.rlike(_PLAIN_NAME), key_str).otherwise(
        F.concat(F.lit("~"), F.sha2(key_str, 256))
    )


def _num_write_tasks(rows: DataFrame) -> int:
    return shuffle_partitions(rows.sparkSession)


def _writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        rows.write.mode("overwrite")
        .format(file_format)
        .options(**_FORMAT_OPTIONS[file_format])
    )


def _overwrite_partitions(
    rows: DataFrame, path: str, file_format: str, folder: str
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Local checksum files are disabled unless the session configures its own local file system implementation.
    """
    options = (
        {} if hadoop_setting(rows.sparkSession, _LOCAL_FILES) else _WITHOUT_CHECKSUMS
    )
    _writer(rows, file_format).partitionBy(folder).options(
        partitionOverwriteMode="dynamic", **options
    ).save(path)
