"""Helpers for Hadoop-compatible file systems and the cluster's shared scratch directory."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from hearthrisk.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hearthrisk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def rolling_checkpoints(spark: SparkSession) -> Iterator[Callable[[RDD], None]]:
    """Yield a function that checkpoints the cached RDDs of an iterative job.

    Each checkpoint it creates is deleted once the next one is written, or when the context exits.
    """
    get_shared_dir(spark)
    checkpoint_paths = []

    def prune_checkpoints(num_to_keep: int) -> None:
        while len(checkpoint_paths) > num_to_keep:
            file_system, hadoop_path = _resolve(spark, checkpoint_paths.pop(0))
            file_system.delete(hadoop_path, True)

    def checkpoint_rdd(rdd: RDD) -> None:
        if not rdd.isCheckpointed():
            rdd.checkpoint()
            rdd.count()
            checkpoint_paths.append(rdd.getCheckpointFile())
            prune_checkpoints(1)

    try:
        yield checkpoint_rdd
    finally:
        prune_checkpoints(0)


def hadoop_setting(spark: SparkSession, name: str) -> str | None:
    return spark._jsc.hadoopConfiguration().get(name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def as_stream_source(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an exact-match glob, since file streams accept only directories and globs."""
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def holds(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether the path is a directory containing an entry that matches the glob pattern."""
    return not is_file(spark, path) and bool(glob_paths(spark, f"{path}/{pattern}"))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text document as a single file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: object) -> None:
    """Write a report or artifact of bounded size as a single JSON file."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))
