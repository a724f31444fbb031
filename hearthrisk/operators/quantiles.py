"""Exact quantiles of multiple columns, for groups of any size.

Spark's ``percentile`` collects each group in a single task. Here only groups with a small row count
are sorted in memory; larger groups use distributed selection. This takes several passes, so input
that is expensive to read should be checkpointed first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthrisk.operators.joins import LookupTable, join_lookup
from hearthrisk.operators.running import with_running_totals
from hearthrisk.session import coalesce_for_sketches
from hearthrisk.sources.storage import checkpoint

# Maximum group size that a single task may sort in memory.
MAX_IN_MEMORY_ROWS = 100_000
SKETCH_ACCURACY = 1_000


@dataclass(frozen=True)
class QuantileLevels:
    """The quantile levels to compute, in ascending order.

    For n non-null values, quantile q lies at sorted position q(n-1). A position between two values is
    interpolated linearly, or takes the lower value if ``interpolate`` is False.
    """

    fractions: Sequence[Fraction]
    interpolate: bool = True

    def sql(self, value_template: str, n: str) -> str:
        """Build SQL for the quantile array from a count expression ``n`` and a template for the value at a position."""

        def build_quantile_sql(fraction: Fraction) -> str:
            numerator = f"(bigint({n}) - 1) * {fraction.numerator}"
            denominator = fraction.denominator
            lower, upper = (
                value_template.format(f"({numerator} + {offset}) div {denominator}")
                for offset in (0, denominator - 1)
            )
            weight = f"({numerator} % {denominator} / {denominator})"
            interpolated = f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
            return interpolated if self.interpolate else lower

        return f"array({', '.join(map(build_quantile_sql, self.fractions))})"


MEDIAN = QuantileLevels([Fraction(1, 2)])
QUARTILES = QuantileLevels([Fraction(1, 4), Fraction(1, 2), Fraction(3, 4)])


def compute_quantiles_by_key(
    df: DataFrame, key: str, columns: Sequence[str], levels: QuantileLevels
) -> LookupTable:
    """Return one row per ``key``, which must be non-null. ``quantiles`` holds an array for each of the double ``columns``."""
    df = df.select(key, *columns)
    size_flags_df = df.groupBy(key).agg(
        (F.count("*") > MAX_IN_MEMORY_ROWS).alias("_large")
    )
    n_groups, n_large_groups = size_flags_df.agg(
        F.count("*"), F.count_if("_large")
    ).first()

    def aggregate_small_groups(subset_df: DataFrame) -> DataFrame:
        # Repartition first: partially aggregated lists would be no smaller than the rows, and cost more to shuffle.
        return _compute_quantiles_in_memory(
            subset_df.repartition(key), [key], columns, levels
        )

    def aggregate_large_groups(subset_df: DataFrame) -> DataFrame:
        brackets = LookupTable(
            _brackets(subset_df, [key], columns, levels), key, n_large_groups
        )
        return _compute_bracketed_quantiles(
            join_lookup(subset_df, brackets), [key], columns, levels
        )

    if n_large_groups in (0, n_groups):
        return LookupTable(
            (
                aggregate_large_groups(df)
                if n_large_groups
                else aggregate_small_groups(df)
            ),
            key,
            n_groups,
        )
    flagged_df = join_lookup(
        df, LookupTable(checkpoint(size_flags_df.filter("_large")), key, n_large_groups)
    )
    return LookupTable(
        aggregate_small_groups(flagged_df.filter(F.isnull("_large"))).union(
            aggregate_large_groups(flagged_df.filter("_large"))
        ),
        key,
        n_groups,
    )


def collect_quantiles(
    df: DataFrame, columns: Sequence[str], levels: QuantileLevels
) -> dict[str, list[float | None]]:
    """Collect each double column's quantiles over all rows. They are None if the column has no non-null values."""
    if not columns:
        return {}
    if df.count() <= MAX_IN_MEMORY_ROWS:
        quantiles_df = _compute_quantiles_in_memory(df, [], columns, levels)
    else:
        brackets = F.lit(_brackets(df, [], columns, levels).first()[0]).cast(
            "array<array<double>>"
        )
        quantiles_df = _compute_bracketed_quantiles(
            df.withColumn("_brackets", brackets), [], columns, levels
        )
    return dict(zip(columns, quantiles_df.first()["quantiles"], strict=True))


def _compute_quantiles_in_memory(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    levels: QuantileLevels,
) -> DataFrame:
    sorted_arrays_sql = ", ".join(
        f"sort_array(collect_list(`{name}`))" for name in columns
    )
    quantiles_sql = levels.sql("get(list, int({}))", "size(list)")
    return df.groupBy(*group_by).agg(
        F.expr(
            f"transform(array({sorted_arrays_sql}), list -> {quantiles_sql}) as quantiles"
        )
    )


def _brackets(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    levels: QuantileLevels,
) -> DataFrame:
    """Compute lower and upper bounds for each quantile of each column, or null for a column with too few values.

    The margin covers the sketch's guaranteed rank error and, given at least ``SKETCH_ACCURACY`` values, the
    adjacent values used to interpolate a quantile.
    """
    margin = 5 / SKETCH_ACCURACY
    bound_levels = F.lit(
        [
            min(max(level + offset, 0.0), 1.0)
            for level in levels.fractions
            for offset in (-margin, margin)
        ]
    )
    bounds = (
        F.when(
            F.count(name) >= SKETCH_ACCURACY,
            F.percentile_approx(name, bound_levels, SKETCH_ACCURACY),
        )
        for name in columns
    )
    return (
        coalesce_for_sketches(df)
        .groupBy(*group_by)
        .agg(F.array(*bounds).alias("_brackets"))
    )


def _compute_bracketed_quantiles(
    bracketed_df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    levels: QuantileLevels,
) -> DataFrame:
    """Compute exact quantiles by sorting only the values inside the brackets, about 1% per quantile.

    Other values are clamped to a bracket boundary. This preserves the order, and therefore the quantiles,
    and lets the partial aggregation count nearly all rows before the shuffle.
    """
    stack_args = ", ".join(
        f"{index}, `{name}`, _brackets[{index}]" for index, name in enumerate(columns)
    )
    long_df = bracketed_df.select(
        *group_by,
        F.expr(f"stack({len(columns)}, {stack_args})").alias(
            "_column", "_value", "_bounds"
        ),
    )
    value, bounds = F.col("_value"), F.col("_bounds")
    clamped = F.when(value.isNull() | bounds.isNull(), value)
    for lower_index in range(0, 2 * len(levels.fractions), 2):
        clamped = clamped.when(
            value <= bounds[lower_index + 1], F.greatest(value, bounds[lower_index])
        )
    clamped = clamped.otherwise(F.element_at(bounds, -1))

    counts_df = (
        long_df.withColumn("_value", clamped)
        .groupBy(*group_by, "_column", "_value")
        .agg(F.count("_value").alias("n"))
    )
    quantiles_sql = levels.sql(
        "min(if(running_n > {} and n > 0, _value, null))", "total_n"
    )
    return (
        with_running_totals(counts_df, [*group_by, "_column"], ["_value"], ["n"])
        .groupBy(*group_by, "_column", "total_n")
        .agg(F.expr(f"{quantiles_sql} as _found"))
        .groupBy(*group_by)
        .agg(
            F.sort_array(F.collect_list(F.struct("_column", "_found")))["_found"].alias(
                "quantiles"
            )
        )
    )
