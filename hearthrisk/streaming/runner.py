"""Helpers for streaming queries that can stop at any point and resume without data loss or duplicates.

Late data is never dropped, so no job sets an event-time watermark. State is therefore stored on
disk in RocksDB rather than on the executor heap. Each job's checkpoint is stored inside its output
directory, because neither is usable without the other.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthrisk.policy import METRIC_WINDOW
from hearthrisk.sources.keyed_table import KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and deduplication options for a streaming job.

    By default the job processes the available files and stops; with a trigger ``interval`` it keeps running.
    Deduplication state never expires unless ``redelivery_horizon`` bounds the delay between a row and its duplicates.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    redelivery_horizon: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def deduplicate(
    stream_df: DataFrame, id_column: str, options: StreamOptions
) -> DataFrame:
    """Deduplicate a stream by ``id_column``.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a burst of redeliveries would skew a single
    task. To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    locally_deduped_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    if options.redelivery_horizon is None:
        return locally_deduped_df.dropDuplicates([id_column])
    # Watermark on processing time so that old ids are evicted from state without dropping late rows.
    watermarked_df = locally_deduped_df.withColumn(
        "_arrival", F.current_timestamp()
    ).withWatermark("_arrival", options.redelivery_horizon)
    return watermarked_df.dropDuplicatesWithinWatermark([id_column]).drop("_arrival")


def run_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    options: StreamOptions,
) -> None:
    """Start or resume the query, and block until it has caught up or is stopped."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", f"{output_path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_micro_batch(
    stream_df: DataFrame,
    mode: str,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    options: StreamOptions,
) -> None:
    """Call ``process_batch`` with each micro-batch and its id. The callback must be idempotent for a given id."""
    run_writer(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        output_path,
        options,
    )


def upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_path: str,
    options: StreamOptions,
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregation into a stored table, and return that table."""
    table = KeyedTable(
        aggregated_df.sparkSession, output_path, keys, aggregated_df.schema
    )
    for_each_micro_batch(aggregated_df, "update", table.upsert, output_path, options)
    return table.read()


def with_window_start(
    df: DataFrame, time_column: str, window_duration: str = METRIC_WINDOW
) -> DataFrame:
    return df.withColumn(
        "window_start", F.window(time_column, window_duration)["start"]
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store configs not already set on the session; a query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
