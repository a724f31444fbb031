"""Safe arithmetic expressions that use null as the only missing value and never raise on bad data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if an operand is missing or the denominator is 0."""
    return finite_or_null(F.try_divide(numerator, finite_or_null(denominator)))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return zero_if_null(F.try_divide(numerator, denominator))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(100.0 * as_column(numerator), denominator)


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, as_column(amount))))


def bucketize(
    value: Column | str,
    edges: Sequence[float],
    labels: Sequence,
    *,
    right_closed: bool = False
) -> Column:
    """Map the value to its bucket label; ``edges`` are the boundaries between buckets.

    A value on an edge falls in the upper bucket, or in the lower one if ``right_closed``.
    """
    value = as_column(value)
    bucket_expr = F.when(value.isNull(), None)
    for edge, label in zip(edges, labels[:-1], strict=True):
        bucket_expr = bucket_expr.when(
            value <= edge if right_closed else value < edge, label
        )
    return bucket_expr.otherwise(labels[-1])


def trend_columns(value: Column | str, previous: Column | str) -> list[Column]:
    """Return ``change_pct`` and ``trend`` columns relative to the previous value; zero change counts as up."""
    change_pct = percentage(as_column(value) - as_column(previous), previous)
    return [
        change_pct.alias("change_pct"),
        bucketize(change_pct, [0], ["down", "up"]).alias("trend"),
    ]
