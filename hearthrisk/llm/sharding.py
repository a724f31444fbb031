"""Balanced, stable assignment of documents to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name determines its preference order over the slots of a prime-sized lookup table, and the shards
claim their next preferred free slot in round-robin order. Slot counts differ by at most one, and adding or
removing a shard reassigns little more than that shard's own slots.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
# Size limits for the broadcast lookup table.
MAX_TABLE_SIZE = 1 << 22
MAX_NAME_LENGTH = 64

_OFFSET_SEED, _STRIDE_SEED = 1, 2


def shard_names(num_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard for each slot. A name listed twice gets double weight; input order does not matter."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table's size must be a prime up to {MAX_TABLE_SIZE}")
    if not 1 <= len(shards) <= size or not all(
        1 <= len(name) <= MAX_NAME_LENGTH for name in shards
    ):
        raise ValueError(
            f"Give 1 to {size} shards, with names of 1 to {MAX_NAME_LENGTH} characters"
        )
    preferences = {name: _slot_permutation(name, size) for name in shards}
    shard_by_slot = {}
    for name in islice(cycle(sorted(shards)), size):
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` (the hash of ``key`` modulo the table size) and that slot's ``shard``, without a shuffle.

    All rows are preserved. Equal keys map to the same shard, as do null keys; the text is not read. Existing
    slot or shard columns are replaced. Empty input gives an empty result.
    """
    lookup_df = docs.sparkSession.createDataFrame(
        pa.table({"slot": range(size), "shard": build_lookup_table(shards, size)})
    )
    docs_with_slot = docs.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size))).drop(
        "shard"
    )
    return docs_with_slot.join(F.broadcast(lookup_df), "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new Parquet table partitioned by shard, and read it back.

    Large shards are split across multiple write tasks, even when the skew comes from a single key.
    """
    sharded_docs = assign_shards(docs, shards, key, size)
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Return a permutation of all slots. The table size is prime, so any stride visits each slot exactly once."""
    offset = xxhash.xxh64_intdigest(name.encode(), _OFFSET_SEED) % size
    stride = xxhash.xxh64_intdigest(name.encode(), _STRIDE_SEED) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
