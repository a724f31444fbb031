"""Find passages of a given word count that are duplicated across documents.

Each word window is identified by a 64-bit hash. As in ``segments``, consecutive windows with the same anchor are
packed into one row and shuffled by anchor, which co-locates identical windows. Hot anchors are salted into several
buckets, and matches that a bucket cannot resolve locally are aggregated per window. This keeps heavily duplicated
passages from overloading a single task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthrisk.llm.arrays import (
    bounded_slices,
    run_start_indices,
    run_start_mask,
    split_words,
)
from hearthrisk.llm.scratch import MaterializeFn, skew_aware_left_join
from hearthrisk.llm.segments import sliding_minimum
from hearthrisk.policy import SEED

# Approximate amount of text whose windows are compared in one group.
GROUP_BYTES = 1 << 20
# Anchors with more segments than this are treated as hot keys.
MAX_ANCHOR_SEGMENTS = 1_024

_BATCH_BYTES = 1 << 20
_HASH_BYTES = 8
_HASH_MULTIPLIER = 0xBF58476D1CE4E5B9
_HITS_PER_HOT_ANCHOR = 16


def find_shared_spans(
    texts: DataFrame, n_words: int, materialize: MaterializeFn
) -> DataFrame:
    """Return word spans (key, start, end) covering the windows that also occur under another key.

    ``texts`` has the columns (key, text). The returned spans may overlap.
    """

    def match_group(group: pa.Table) -> pa.Table:
        return _match_windows(group, n_words)

    segments = skew_aware_left_join(
        _segment_texts(texts, n_words), _find_hot_anchors(texts, n_words), "anchor"
    )
    n_groups = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    salt = F.pmod(F.xxhash64("key", "start", F.spark_partition_id()), "parts")
    grouped = segments.withColumn(
        "group", F.pmod(F.xxhash64("anchor", salt), F.lit(n_groups))
    ).groupBy("group")
    matches = materialize(
        grouped.applyInArrow(
            match_group, "key binary, start bigint, end bigint, window bigint"
        )
    )
    hot_windows = matches.filter(F.isnotnull("window"))
    key_hash = F.xxhash64("key")
    window_flags = hot_windows.groupBy("window").agg(
        (F.min(key_hash) < F.max(key_hash)).alias("shared")
    )
    shared_hot_windows = skew_aware_left_join(
        hot_windows, window_flags.filter("shared"), "window"
    ).filter("shared")
    return (
        matches.filter(F.isnull("window"))
        .drop("window")
        .union(shared_hot_windows.select("key", "start", "end"))
    )


def _find_hot_anchors(texts: DataFrame, n_words: int) -> DataFrame:
    """Estimate the number of salt buckets (``parts``) for each hot anchor from a sample plus all long texts.

    The estimate affects only partitioning, not the result.
    """
    fraction = min(_HITS_PER_HOT_ANCHOR / MAX_ANCHOR_SEGMENTS, 1.0)
    sample = texts.filter((F.rand(SEED) < fraction) | (F.length("text") > GROUP_BYTES))
    n_buckets = F.ceil(F.count("*") / (fraction * MAX_ANCHOR_SEGMENTS)).alias("parts")
    return (
        _segment_texts(sample, n_words)
        .groupBy("anchor")
        .agg(n_buckets)
        .filter("parts > 1")
    )


def _segment_texts(texts: DataFrame, n_words: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
            ):
                yield _build_segment_batch(batch[batch_slice], n_words)

    return texts.mapInArrow(
        segment_batches, "key binary, start bigint, anchor bigint, windows binary"
    )


def _build_segment_batch(texts: pa.RecordBatch, n_words: int) -> pa.RecordBatch:
    """Build one row per segment with its key, starting word offset, anchor and packed window hashes.

    A segment's windows overlap, so its shared windows always form a single span.
    """
    words, text_indices = split_words(texts["text"].cast(pa.large_string(), safe=False))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    anchor_words = math.ceil(n_words / 4)
    n_candidates = n_words - anchor_words + 1
    anchor_hashes = _extend_hashes(
        vocab_hashes[encoded.indices.to_numpy()], 1, anchor_words
    )
    windows = _extend_hashes(anchor_hashes, anchor_words, n_words)

    positions = np.flatnonzero(
        text_indices[: len(windows)] == text_indices[n_words - 1 :]
    )
    anchors = sliding_minimum(anchor_hashes.view(np.int64), n_candidates)[positions]
    run_offsets = np.arange(len(positions)) - run_start_indices(
        run_start_mask(anchors) | run_start_mask(text_indices[positions])
    )
    segment_starts = np.flatnonzero(run_offsets % n_candidates == 0)
    rows = text_indices[positions[segment_starts]]
    offsets = (np.append(segment_starts, len(positions)) * _HASH_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(windows[positions])]
    return pa.record_batch(
        {
            "key": texts["key"].take(rows),
            "start": positions[segment_starts] - np.searchsorted(text_indices, rows),
            "anchor": anchors[segment_starts],
            "windows": pa.Array.from_buffers(pa.binary(), len(segment_starts), buffers),
        }
    )


def _extend_hashes(hashes: np.ndarray, current_width: int, width: int) -> np.ndarray:
    """Combine hashes of ``current_width``-word windows into hashes of ``width``-word windows at each position."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> 29
        current_width += step
    return hashes


def _match_windows(segments: pa.Table, n_words: int) -> pa.Table:
    """Return each segment's span of shared windows, plus individual hot-anchor windows with their hashes.

    A hot-anchor window is emitted only for the first two documents that contain it: with one document it is still
    unresolved, and two are enough to mark it as shared for the other salt buckets.
    """
    anchor_codes = _codes(segments["anchor"])
    segments = segments.filter(
        (np.bincount(anchor_codes)[anchor_codes] > 1)
        | pc.is_valid(segments["parts"]).to_numpy()
    )
    keys = segments["key"]
    sizes = pc.binary_length(segments["windows"]).to_numpy() // _HASH_BYTES
    windows = np.frombuffer(b"".join(segments["windows"].to_numpy()), np.int64)
    rows = np.arange(len(segments)).repeat(sizes)
    order = windows.argsort()
    positions = (
        np.arange(len(rows))
        + (segments["start"].to_numpy() - np.cumsum(sizes) + sizes)[rows]
    )
    is_run_start = run_start_mask(windows[order])
    run_ids = np.cumsum(is_run_start)
    doc_ranks = np.cumsum(run_start_mask(_codes(keys)[rows[order]]))
    doc_ranks -= doc_ranks[run_start_indices(is_run_start)]

    shared_indices = np.sort(order[np.bincount(run_ids, doc_ranks)[run_ids] > 0])
    is_first = run_start_mask(rows[shared_indices])
    first_indices = shared_indices[is_first]
    last_indices = shared_indices[np.roll(is_first, -1)]
    hot_indices = order[
        (doc_ranks < 2) & pc.is_valid(segments["parts"]).to_numpy()[rows[order]]
    ]
    starts = np.concatenate([first_indices, hot_indices])
    ends = positions[np.concatenate([last_indices, hot_indices])] + n_words
    hashes = pa.array(windows[starts], mask=np.arange(len(starts)) < len(first_indices))
    return pa.table(
        {
            "key": keys.take(rows[starts]),
            "start": positions[starts],
            "end": ends,
            "window": hashes,
        }
    )


def _codes(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().dictionary_encode().indices.to_numpy()
