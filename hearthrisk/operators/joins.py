"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthrisk.policy import SEED
from hearthrisk.session import shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 50
_SALTS_PER_PARTITION = 4


class LookupTable(NamedTuple):
    """A table with one row per join key and a precomputed row count, ``size``."""

    rows: DataFrame
    key: str
    size: int


def join_lookup(
    df: DataFrame, lookup: LookupTable, keys: DataFrame | None = None
) -> DataFrame:
    """Left join to a lookup table, using a broadcast join if it is small and a salted join otherwise.

    Pass ``keys`` to detect hot keys from a copy of the join keys that is cheaper to read than ``df``.
    """
    if lookup.size <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup.rows), lookup.key, "left")
    return salted_join(
        df,
        lookup.rows,
        lookup.key,
        find_hot_keys(df if keys is None else keys, lookup.key),
        how="left",
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, to avoid shuffling a large table. Runs a count, so cache ``df`` first."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent keys, including null, with about ``HOT_KEY_ROWS`` rows or more, based on a sample.

    Hot keys only affect how a join is partitioned, never its result.
    """
    sample_df = df.select(key).sample(
        min(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, 1.0), SEED
    )
    hot_keys_df = (
        sample_df.groupBy(key)
        .count()
        .filter(F.col("count") >= min(_SAMPLES_PER_HOT_KEY, HOT_KEY_ROWS))
    )
    return [
        row[key]
        for row in hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence,
    salt_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join to a table with one row per key, salting the ``hot`` keys to distribute their rows across all tasks.

    The salt is a hash of the ``salt_by`` columns and the input partition ID. This can separate even exact
    duplicates, and does not depend on row order, so a retried task partitions its rows the same way.
    """
    if not hot:
        return df.join(lookup_df, key, how)
    salts_per_hot_key = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salt_count = (
        F.when(F.isnull(key) | F.col(key).isin(*hot), salts_per_hot_key)
        .otherwise(1)
        .cast("bigint")
    )
    salt_column = "_salt"
    existing_columns = {name.lower() for name in df.columns}
    while salt_column in existing_columns:
        salt_column += "_"
    salted_df = df.withColumn(
        salt_column, F.pmod(F.xxhash64(F.spark_partition_id(), *salt_by), salt_count)
    )
    replicated_df = lookup_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, salt_column], how).drop(salt_column)
