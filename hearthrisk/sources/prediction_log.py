"""The prediction log: a single table of scores from all scoring jobs, read by checks, reports and monitoring.

Prediction IDs are derived deterministically from the input and only new IDs are appended, so reruns are idempotent.
Applications use IDs below 2 ** 62 and loans from requests use IDs from 2 ** 62 up. If an ID does not fit its range,
or the input has no source IDs, a negative hash is used instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.functions.risk import SCORE
from hearthrisk.sources import storage
from hearthrisk.sources.tables import PREDICTIONS

_FIRST_REQUEST_ID = 1 << 62
_MAX_REQUEST_LOANS = 1 << 20


def from_batch_scores(scores_df: DataFrame, variant: str) -> DataFrame:
    """Convert batch scores to log rows, with one run per batch, timestamped by received time when available."""
    application_id = F.col("application_id")
    received_ts = F.col("original_data.received_ts")
    natural_id = F.when(
        received_ts.isNotNull() & application_id.between(0, _FIRST_REQUEST_ID - 1),
        application_id,
    )
    return scores_df.select(
        F.coalesce(
            natural_id, _hashed_id("batch_id", "application_id", "loan_id")
        ).alias("prediction_id"),
        F.col("batch_id").alias("run_id"),
        "loan_id",
        F.lit(variant).alias("variant"),
        SCORE,
        F.coalesce(received_ts, "prediction_timestamp").alias("prediction_timestamp"),
    )


def from_request_scores(scores_df: DataFrame) -> DataFrame:
    """Convert endpoint scores to log rows, with one run per day, timestamped by the request's received time."""
    request_id = F.col("request_id")
    pos = F.col("pos")
    in_range = request_id.between(0, _FIRST_REQUEST_ID // _MAX_REQUEST_LOANS - 1) & (
        pos < _MAX_REQUEST_LOANS
    )
    natural_id = F.when(
        in_range, _FIRST_REQUEST_ID + request_id * _MAX_REQUEST_LOANS + pos
    )
    run_date = F.replace(F.col("received_ts").cast("date").cast("string"), F.lit("-"))
    return scores_df.select(
        F.coalesce(natural_id, _hashed_id("request_id", "pos")).alias("prediction_id"),
        F.concat(F.lit("endpoint-"), run_date).alias("run_id"),
        "loan_id",
        F.col("model_name").alias("variant"),
        SCORE,
        F.col("received_ts").alias("prediction_timestamp"),
    )


def append(df: DataFrame, log_path: str) -> None:
    """Append rows that are not already in the log. Assumes a single writer and evaluates ``df`` twice.

    Files are sorted by run ID, so the lookup of existing predictions can skip data from other runs.
    """
    spark = df.sparkSession
    if storage.holds(spark, log_path, "*.parquet"):
        min_run_id, max_run_id = df.agg(F.min("run_id"), F.max("run_id")).first()
        existing_df = PREDICTIONS.read(spark, log_path).filter(
            F.col("run_id").between(min_run_id, max_run_id)
        )
        df = df.join(existing_df, "prediction_id", "anti")
    df.sortWithinPartitions("run_id", "prediction_id").write.parquet(
        log_path, mode="append"
    )


def _hashed_id(*columns: str) -> Column:
    return -1 - F.shiftrightunsigned(F.xxhash64(*columns), 1)
