"""Merge-on-read upserts into plain Parquet directories, writing only the changed rows."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthrisk.sources import sinks, storage
from hearthrisk.sources.schemas import as_struct, create_local_df

_METADATA_FILE = "_table.json"
_VERSION = "table_version"
_BUCKET = "key_bucket"
_SUCCESS_MARKER_PATTERN = re.compile(rf"{_VERSION}=(\d+)/_SUCCESS$")


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as its latest snapshot plus subsequent change sets.

    Each write creates a version directory that is committed by Spark's ``_SUCCESS`` marker, so an
    interrupted write leaves the table unchanged and replaying a version is idempotent. Concurrent
    writers are not supported. Directories older than the latest snapshot are history and may be expired
    by a retention policy. With multiple ``buckets``, each directory is hash-partitioned on the first key
    and sorted by key, so that ``matching`` can prune the buckets it does not need.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str
    snapshot_every: int = 20
    buckets: int = 1

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the keys and schema stored in its metadata."""
        meta = storage.read_json(spark, f"{path}/{_METADATA_FILE}")
        return cls(
            spark,
            path,
            meta["keys"],
            StructType.fromJson(meta["schema"]),
            buckets=meta.get("buckets", 1),
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return storage.holds(spark, path, _METADATA_FILE)

    def last_version(self) -> int | None:
        return max(
            self._versions("snapshots") + self._versions("changes"), default=None
        )

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Update or insert rows. ``changes_df`` must have at most one row per key."""
        version = self._write(changes_df, "changes", version)
        if len(self._live_versions()[1]) >= self.snapshot_every:
            self.replace(self.read(), version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        self._write(df, "snapshots", version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given version."""
        return self._current(before, lambda df: df)

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the rows whose first key appears in ``keys_df``, which is evaluated multiple times."""
        bucket_ids = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            pruned_df = (
                df.filter(F.col(_BUCKET).isin(bucket_ids))
                if _BUCKET in df.columns
                else df
            )
            return pruned_df.join(keys_df, self.keys[0], "semi").select(*df.columns)

        return self._current(before, filter_by_keys)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int")

    def _current(
        self, before: int | None, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot_versions, change_versions = self._live_versions(before)
        scans = self._scan("snapshots", snapshot_versions), self._scan(
            "changes", change_versions
        )
        base_df, delta_df = (filter_rows(df).drop(_BUCKET) for df in scans)
        if not change_versions:
            return base_df.drop(_VERSION)
        latest_df = delta_df
        if len(change_versions) > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
            latest_df = (
                delta_df.withColumn("_age", F.row_number().over(newest_first))
                .filter("_age = 1")
                .drop("_age")
            )
        unchanged_df = base_df.join(
            delta_df,
            [base_df[key].eqNullSafe(delta_df[key]) for key in self.keys],
            "left_anti",
        )
        return latest_df.drop(_VERSION).unionByName(unchanged_df.drop(_VERSION))

    def _write(self, df: DataFrame, subdir: str, version: int | None) -> int:
        latest_version = self.last_version()
        if latest_version is None:
            meta = {
                "keys": self.keys,
                "schema": as_struct(self.schema).jsonValue(),
                "buckets": self.buckets,
            }
            storage.write_document(self.spark, f"{self.path}/{_METADATA_FILE}", meta)
        elif (
            stored_buckets := self.open(self.spark, self.path).buckets
        ) != self.buckets:
            raise ValueError(
                f"The table at {self.path} has {stored_buckets} buckets, not {self.buckets}"
            )
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        if version in self._versions(subdir):
            # A replayed micro-batch must still be evaluated, or the streaming query would not commit its state.
            df.write.format("noop").mode("append").save()
        elif self.buckets == 1:
            sinks.write(df, f"{self.path}/{subdir}", f"{_VERSION}={version}")
        else:
            bucketed_df = df.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            writer = bucketed_df.sortWithinPartitions(
                _BUCKET, *self.keys
            ).write.partitionBy(_BUCKET)
            writer.parquet(
                f"{self.path}/{subdir}/{_VERSION}={version}", mode="overwrite"
            )
        return version

    def _versions(self, subdir: str, before: int | None = None) -> list[int]:
        markers = storage.glob_paths(
            self.spark, f"{self.path}/{subdir}/{_VERSION}=*/_SUCCESS"
        )
        versions = (
            int(_SUCCESS_MARKER_PATTERN.search(marker).group(1)) for marker in markers
        )
        return sorted(
            version for version in versions if before is None or version < before
        )

    def _live_versions(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the versions of the latest snapshot, if any, and of the change sets after it."""
        snapshot_versions = self._versions("snapshots", before)[-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version
            for version in self._versions("changes", before)
            if version > base_version
        ]

    def _scan(self, subdir: str, versions: list[int]) -> DataFrame:
        if not versions:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/{subdir}"
        )
        return reader.parquet(
            *(f"{self.path}/{subdir}/{_VERSION}={version}" for version in versions)
        )
