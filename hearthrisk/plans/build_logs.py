"""Queries over the build logs of model releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthrisk.functions.times import timestamp_literal
from hearthrisk.policy import RELEASE_WORKFLOW
from hearthrisk.sources.tables import BUILD_LOGS


def get_latest_log_lines(logs_df: DataFrame, lines: int) -> DataFrame:
    """Return the latest distinct log lines with their ``log_rank``, without shuffling the whole log.

    Duplicates hash to the same bucket, so the latest lines of the buckets are all distinct. The Nth latest of
    their timestamps (N = ``lines``) is therefore a safe cutoff, and only rows at or after it are deduplicated.
    """
    bucket = F.shiftright(F.xxhash64("log_id"), 64 - (8 * lines).bit_length())
    bucket_max_df = logs_df.groupBy(bucket).agg(F.max("log_ts").alias("log_ts"))
    cutoff = bucket_max_df.orderBy(F.desc("log_ts")).offset(lines - 1).first()
    recent_df = (
        logs_df.filter(F.col("log_ts") >= timestamp_literal(cutoff.log_ts))
        if cutoff
        else logs_df
    )
    newest_first = (F.desc("log_ts"), F.desc("log_id"))
    rank = F.row_number().over(Window.orderBy(*newest_first)).alias("log_rank")
    return (
        recent_df.distinct()
        .orderBy(*newest_first)
        .limit(lines)
        .select("log_id", rank, "log_ts", "message")
    )


def latest_logs(
    spark: SparkSession,
    data_dir: str,
    log_group: str = f"{RELEASE_WORKFLOW}-training",
    lines: int = 100,
) -> DataFrame:
    """Return the latest build log lines for a log group."""
    return get_latest_log_lines(
        BUILD_LOGS.load(spark, data_dir).filter(F.col("log_group") == log_group), lines
    )
