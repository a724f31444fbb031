"""Date and time helpers. Timestamps are timezone-naive UTC, regardless of the session or system time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import as_column


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def now_literal() -> Column:
    """Return the current UTC time as a literal, so it is consistent across a run's outputs and task retries."""
    return timestamp_literal(utc_now())


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "microsecond", F.unix_micros(timestamp), timestamp_literal(datetime(1970, 1, 1))
    )


def to_iso_string(timestamp: Column | str) -> Column:
    return F.translate(as_column(timestamp).cast("string"), " ", "T")


def day_column(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date").alias("day")


def in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp is in the inclusive date range, in a form that allows Parquet predicate pushdown."""
    start = timestamp_literal(datetime.combine(start_date, time.min))
    end = timestamp_literal(datetime.combine(end_date + timedelta(days=1), time.min))
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)
