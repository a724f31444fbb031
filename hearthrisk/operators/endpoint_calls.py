"""Volume, latency and error metrics for the scoring endpoint, computed from its access log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import finite_or_null, sum_where
from hearthrisk.functions.times import day_column

MIN_ERROR_STATUS = 400
MINUTES_PER_DAY = 1440
LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Approximate percentiles have a rank error of at most 0.02%.
SKETCH_ACCURACY = 5_000


def is_error() -> Column:
    """Return whether the call failed, or null if its status is unknown."""
    return F.col("status_code") >= MIN_ERROR_STATUS


def latency() -> Column:
    """Return the call's latency, or null if it has no valid measurement."""
    return F.when(F.col("latency_ms") >= 0, finite_or_null("latency_ms"))


def error_rate() -> Column:
    """Return an aggregate expression for the error rate among calls with a status code."""
    return F.try_divide(F.count_if(is_error()), F.count("status_code"))


def deduplicate_calls(invocations: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``invocation_id`` and the given columns, and drop duplicate rows."""
    return invocations.select("invocation_id", *columns).distinct()


def compute_daily_volume(invocations: DataFrame) -> DataFrame:
    """Compute the daily call count, prediction count, mean latency, error rate and calls per minute."""
    calls_df = deduplicate_calls(
        invocations,
        day_column("invoked_ts"),
        "record_count",
        "latency_ms",
        "status_code",
    )
    return calls_df.groupBy("day").agg(
        F.count("*").alias("calls"),
        sum_where(~is_error(), "record_count").alias("total_predictions"),
        F.avg(latency()).alias("avg_processing_ms"),
        error_rate().alias("error_rate"),
        (F.count("*") / MINUTES_PER_DAY).alias("throughput"),
    )


def compute_variant_service_metrics(invocations: DataFrame) -> DataFrame:
    """Compute the call count, mean latency and error rate per variant."""
    calls_df = deduplicate_calls(
        invocations.filter(F.isnotnull("variant")),
        "variant",
        "latency_ms",
        "status_code",
    )
    return calls_df.groupBy("variant").agg(
        F.count("*").alias("calls"),
        F.avg(latency()).alias("avg_latency_ms"),
        error_rate().alias("error_rate"),
    )


def compute_daily_latency(invocations: DataFrame) -> DataFrame:
    """Compute approximate median and tail latencies per day and variant, including failed calls."""
    measured_df = invocations.filter(F.isnotnull("variant") & latency().isNotNull())
    percentiles = F.percentile_approx(
        "latency_ms", list(LATENCY_PERCENTILES.values()), SKETCH_ACCURACY
    )
    return (
        deduplicate_calls(
            measured_df, day_column("invoked_ts"), "variant", "latency_ms"
        )
        .groupBy("day", "variant")
        .agg(
            F.count("*").alias("n"),
            F.max("latency_ms").alias("max_ms"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LATENCY_PERCENTILES)
            ),
        )
    )
