"""Model registry that tracks each released model with its metrics and approval status."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.times import utc_now
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.schemas import create_local_df

PENDING = "PendingManualApproval"
APPROVED = "Approved"
REJECTED = "Rejected"

_SCHEMA = (
    "version int, model_name string, model_path string, metrics map<string, double>, "
    "approval_status string, registered_ts timestamp_ntz, reports map<string, string>"
)


def check_status(approval_status: str) -> None:
    if approval_status not in (PENDING, APPROVED, REJECTED):
        raise ValueError(
            f"The status must be {PENDING}, {APPROVED} or {REJECTED}, not {approval_status}"
        )


class ModelRegistry:
    """A table with one row per model version, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(spark, path, ["version"], _SCHEMA)

    def exists(self) -> bool:
        return KeyedTable.is_at(self._spark, self._table.path)

    def versions(self) -> DataFrame:
        return self._table.read()

    def register(
        self,
        model_name: str,
        model_path: str,
        metrics: Mapping[str, float | None],
        report_paths: Mapping[str, str] | None = None,
        approval_status: str = PENDING,
    ) -> int:
        """Register a new model version and return its number. ``report_paths`` is keyed by report type."""
        check_status(approval_status)
        version = (self.versions().agg(F.max("version")).first()[0] or 0) + 1
        entry = (
            version,
            model_name,
            model_path,
            dict(metrics),
            approval_status,
            utc_now(),
            dict(report_paths or {}),
        )
        self._table.upsert(create_local_df(self._spark, [entry], _SCHEMA))
        return version

    def decide(self, version: int, approval_status: str) -> None:
        """Mark a model version as approved or rejected."""
        if approval_status not in (APPROVED, REJECTED):
            raise ValueError(
                f"The decision must be {APPROVED} or {REJECTED}, not {approval_status}"
            )
        entry_df = self.versions().filter(F.col("version") == version)
        if entry_df.isEmpty():
            raise ValueError(f"The registry has no version {version}")
        self._table.upsert(
            entry_df.withColumn("approval_status", F.lit(approval_status))
        )

    def approved_model_path(self, version: int | None = None) -> str:
        """Return the path of an approved version. Defaults to the latest, which is the one used for scoring."""
        approved_df = self.versions().filter(F.col("approval_status") == APPROVED)
        candidates_df = (
            approved_df
            if version is None
            else approved_df.filter(F.col("version") == version)
        )
        latest_entry = candidates_df.orderBy(F.desc("version")).first()
        if latest_entry is None:
            version_suffix = "" if version is None else f" of version {version}"
            raise ValueError(
                f"The registry at {self._table.path} has no approved model{version_suffix}"
            )
        return latest_entry.model_path
