"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints that differ in k bits differ in at most k of their bit blocks. Distinct fingerprints
are therefore bucketed once per combination of blocks and compared only within a bucket. Oversized
buckets are split recursively in the same way, so no near-duplicate pair is missed.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.llm.arrays import bounded_slices
from hearthrisk.llm.components import find_connected_components
from hearthrisk.llm.corpus import (
    document_hash_key,
    limit_arrow_batches,
    text_bytes,
    unique_column_name,
)
from hearthrisk.llm.scratch import skew_aware_left_join
from hearthrisk.operators.joins import LookupTable, join_lookup
from hearthrisk.sources.storage import checkpoint

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# With three shared blocks out of six, a bucket key has about 32 bits, so collisions are rare even for billions of texts.
SHARED_BLOCKS = 3
MAX_BUCKET_SIZE = 1_024

_MEMBER_BATCH_SIZE = 1 << 15
_WORD_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (64 bits as a bigint), component_id and component_size for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and component_id is the smallest
    doc_id in the connected component. Null texts and texts without words get fingerprint 0 and are matched
    as usual. Texts are never truncated. Repeated rows count as duplicates, and component_id is null only if
    every doc_id in the component is null. Extra columns are ignored, and empty input gives an empty result.
    """
    docs_with_roots = _with_component_roots(docs, shingle_words, max_distance)
    components = docs_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    return skew_aware_left_join(
        docs_with_roots, components.filter("size > 1"), "root"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`group_near_duplicates` component, preserving all columns.

    Keeps the row with the smallest doc_id, nulls last. Ties on both id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    first_key = F.min_by("key", F.struct(F.isnull("doc_id"), "doc_id", "key"))
    retained_keys = (
        _with_component_roots(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(first_key.alias(key_col))
        .select(key_col)
    )
    return (
        docs.withColumn(key_col, document_hash_key())
        .dropDuplicates([key_col])
        .join(retained_keys, key_col)
        .drop(key_col)
    )


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 bytes, setting each bit that is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (left, right) edges that connect near-duplicate ``fingerprint`` values.

    Each bucket emits a spanning forest instead of all matching pairs, which gives the same connected components.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "A bucket must have room for 2 ** max_distance fingerprints, and a distance is not negative"
        )
    num_blocks = max_distance + SHARED_BLOCKS
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    bucket_masks = np.array(
        [sum(combination) for combination in combinations(block_masks, SHARED_BLOCKS)],
        np.uint64,
    ).view(np.int64)
    members = checkpoint(fingerprints.select("fingerprint").distinct())
    members = members.withColumns({"bucket": F.lit(0), "masks": F.lit(bucket_masks)})
    finalized_members = []
    while True:
        members = _assign_buckets(members)
        oversized_buckets = checkpoint(
            _find_oversized_buckets(members, max_distance + 1, max_bucket_size)
        )
        num_oversized = oversized_buckets.count()
        if num_oversized == 0:
            break
        members_with_masks = join_lookup(
            members, LookupTable(oversized_buckets, "bucket", num_oversized)
        )
        finalized_members.append(
            members_with_masks.filter(F.isnull("masks")).drop("masks")
        )
        members = checkpoint(members_with_masks.filter(F.isnotnull("masks")))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["members"].value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
            ):
                left, right = _spanning_forest(
                    *_find_near_duplicate_pairs(
                        batch["members"][row_slice], max_distance
                    )
                )
                yield pa.record_batch({"left": left, "right": right})

    buckets = reduce(DataFrame.unionByName, finalized_members, members).groupBy(
        "bucket"
    )
    buckets = buckets.agg(F.collect_list("fingerprint").alias("members")).filter(
        F.size("members") > 1
    )
    return buckets.select("members").mapInArrow(
        build_edges, "left bigint, right bigint"
    )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's doc_id, key, fingerprint and ``root``, the representative fingerprint of its component."""
    limit_arrow_batches(docs.sparkSession)
    fingerprint = simhash_fingerprint(text_bytes(), shingle_words)
    fingerprints = checkpoint(
        docs.select(
            "doc_id", document_hash_key().alias("key"), fingerprint.alias("fingerprint")
        )
    )
    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return skew_aware_left_join(fingerprints, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _assign_buckets(members: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per mask."""
    exploded = members.select("fingerprint", "bucket", F.explode("masks").alias("mask"))
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded.select("fingerprint", bucket.alias("bucket"))


def _find_oversized_buckets(
    members: DataFrame, num_blocks: int, max_bucket_size: int
) -> DataFrame:
    """Return oversized buckets, each with masks that assign its varying bits to blocks in round-robin order."""
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), varying_mask.alias("varying")
    )
    varying_bits = F.filter(
        F.lit(1 << np.arange(FINGERPRINT_BITS)),
        lambda bit: bit.bitwiseAND(F.col("varying")) != 0,
    )

    def build_block_mask(block: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % num_blocks == block
        )
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = F.transform(F.lit(list(range(num_blocks))), build_block_mask)
    return bucket_stats.filter(F.col("size") > max_bucket_size).select(
        "bucket", masks.alias("masks")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for chunk in _WORD_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.uint64)[0])


def _find_near_duplicate_pairs(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all pairs within ``max_distance`` in each bucket by comparing members at increasing offsets."""
    fingerprints = buckets.flatten().to_numpy()
    bucket_sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    indices = np.arange(len(fingerprints))
    left_matches = []
    right_matches = []
    for offset in range(1, bucket_sizes.max()):
        indices = indices[indices + offset < bucket_end[indices]]
        left = fingerprints[indices]
        right = fingerprints[indices + offset]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        left_matches.append(left[is_match])
        right_matches.append(right[is_match])
    return np.concatenate(left_matches), np.concatenate(right_matches)


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_root_indices], nodes[roots[non_root_indices]]
