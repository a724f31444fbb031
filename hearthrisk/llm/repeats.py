"""Exact substring deduplication across a corpus by merging Burrows-Wheeler transforms (BWTs).

A single corpus-wide merge would need one shuffle per byte of the window. Instead, suffixes are partitioned by
content, so identical windows are always co-located and each merge fits in one task:

1. Split texts into segments by anchor (minimizer). An anchor that occurs once cannot produce a repeat, and
   identical segments are deduplicated and counted.
2. Re-split the segments of a hot anchor with a longer anchor, and finally with the full window.
3. Hash-partition anchors into groups, and each group's segments into shards. Compute each shard's BWT independently.
4. Merge each group's BWTs by interleave refinement, whose common prefixes give the repeated intervals.

Hashes only determine where a window is processed; the merge determines whether it is a duplicate.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthrisk.llm import bwt
from hearthrisk.llm.corpus import document_hash_key, limit_arrow_batches, text_bytes
from hearthrisk.llm.passages import find_shared_spans
from hearthrisk.llm.scratch import (
    MaterializeFn,
    skew_aware_left_join,
    materialize,
    temp_workspace,
)
from hearthrisk.llm.segments import Segment, Segmenter
from hearthrisk.sources.storage import checkpoint

WINDOW_BYTES = 400
# Approximate input size of one merge, which needs about 100 times as much memory.
GROUP_BYTES = 1 << 18
# An anchor is a hot key ("crowded") if its segments would fill more than this many groups.
MAX_ANCHOR_GROUPS = 4
SHARDS_PER_GROUP = 4

_BATCH_ROWS = 10_000
_MEMBER_TYPE = pa.struct(
    {"key": pa.binary(), "length": pa.int64(), "copies": pa.int64()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    group_bytes: int = GROUP_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return doc_id, n_bytes, spans (maximal removed ranges, end exclusive) and kept (remaining bytes) per input row.

    A UTF-8 byte is removed if it is part of a ``window``-byte substring that also starts elsewhere in the input,
    including overlapping occurrences in the same text. All occurrences are removed, and matches never cross text
    boundaries. A span may split a character, so ``kept`` is binary. Null texts are treated as empty, long texts are
    not truncated, duplicate rows count as repeats, and null ids are preserved. Extra columns are ignored, and empty
    input gives an empty result.

    A passage of many short words may be shorter than the window and is then not removed. If ``passage_words`` is set,
    an extra ``passages`` column marks where that many consecutive words also occur in a row with a different id or
    text, ignoring differences in ASCII whitespace. It holds maximal ranges of zero-based word indices into the input
    and does not affect what is removed.
    """
    if window < 1 or group_bytes < 1:
        raise ValueError("The window and the groups need at least one byte")
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage needs at least one word")
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        document_hash_key().alias("key"),
        text_bytes().alias("text"),
    )
    with temp_workspace(docs.sparkSession, "repeats") as materialize_temp:
        repeated_spans = _find_repeated_spans(
            texts.select("key", "text", F.lit(1).alias("copies")),
            window,
            group_bytes,
            materialize_temp,
        )
        texts_with_spans = texts.join(
            _materialize_spans_by_key(repeated_spans, "spans"), "key", "left"
        )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    if passage_words:
        with temp_workspace(docs.sparkSession, "shared-words") as materialize_temp:
            shared_spans = find_shared_spans(
                texts.select("key", "text"), passage_words, materialize_temp
            )
            texts_with_spans = texts_with_spans.join(
                _materialize_spans_by_key(shared_spans, "passages"), "key", "left"
            )
        schema += ", passages array<struct<start bigint, end bigint>>"
    return texts_with_spans.mapInArrow(_remove_spans, schema)


def _materialize_spans_by_key(spans: DataFrame, col_name: str) -> DataFrame:
    return materialize(
        spans.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias(col_name)
        ),
        col_name,
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, group_bytes: int, materialize_temp: MaterializeFn
) -> DataFrame:
    """Return overlapping spans (key, start, end) covering the repeated windows in ``texts`` (key, text, copies)."""
    segments_by_level, mergeable_dfs = [], []
    for anchor_bytes in sorted(
        {math.ceil(window / 4), math.ceil(window * 7 / 8), window}
    ):
        segments = materialize_temp(
            _filter_shared_anchors(
                materialize_temp(_segment_texts(texts, window, anchor_bytes))
            )
        )
        max_bytes_per_anchor = (
            MAX_ANCHOR_GROUPS * group_bytes if anchor_bytes < window else math.inf
        )
        distinct_segments = materialize_temp(
            _deduplicate_segments(segments, texts, max_bytes_per_anchor)
        )
        segments_by_level.append(segments)
        mergeable_dfs.append(distinct_segments.filter("not crowded"))
        texts = distinct_segments.filter("crowded").select("key", "text", "copies")
        if texts.count() == 0:
            break

    spans = segment_spans = materialize_temp(
        _find_segment_repeats(
            reduce(DataFrame.union, mergeable_dfs), window, group_bytes
        )
    )
    for segments in reversed(segments_by_level[1:]):
        spans = segment_spans.union(_map_spans_to_texts(spans, segments))
    return _map_spans_to_texts(spans, segments_by_level[0])


def _map_spans_to_texts(spans: DataFrame, segments: DataFrame) -> DataFrame:
    """Map segment-relative spans to all source texts. A segment's windows overlap, so it has at most one span."""
    segment_spans = (
        spans.groupBy("key")
        .agg(F.min("start"), F.max("end"))
        .toDF("digest", "inner_start", "inner_end")
    )
    matched_segments = skew_aware_left_join(segments, segment_spans, "digest").filter(
        F.isnotnull("inner_start")
    )
    return matched_segments.selectExpr(
        "key", "start + inner_start as start", "start + inner_end as end"
    )


def _segment_texts(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split texts into segments, returning each one's source key, position and 128-bit digest instead of its bytes."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window, anchor_bytes)
        rows = (
            (
                key,
                copies,
                _digest(text[segment.start : segment.start + segment.length]),
                *segment,
            )
            for key, text, copies in _iter_rows(batches)
            for segment in segmenter(text)
        )
        return _to_record_batches(rows, ["key", "copies", "digest", *Segment._fields])

    schema = "key binary, copies bigint, digest binary, start bigint, length bigint, anchor bigint, recurs boolean"
    return texts.mapInArrow(segment_batches, schema)


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("seen")
    )
    return (
        skew_aware_left_join(segments, anchor_counts.filter("seen > 1"), "anchor")
        .filter(F.isnotnull("seen"))
        .drop("seen", "recurs")
    )


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, max_bytes_per_anchor: float
) -> DataFrame:
    """Return one text row per distinct segment, keyed by digest, with its anchor and a hot-anchor flag."""
    first_location = F.min(F.struct("key", "start")).alias("place")
    distinct_segments = checkpoint(
        segments.groupBy("digest", "anchor", "length").agg(
            F.sum("copies").alias("copies"), first_location
        )
    )
    hot_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(F.sum("length").alias("size"))
        .filter(F.col("size") > max_bytes_per_anchor)
    )
    segment_ref = F.struct(
        "digest",
        "place.start",
        "length",
        "copies",
        "anchor",
        F.isnotnull("size").alias("crowded"),
    )
    refs_by_text = (
        skew_aware_left_join(distinct_segments, hot_anchors, "anchor")
        .groupBy("place.key")
        .agg(F.collect_list(segment_ref).alias("wanted"))
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (digest, text[start : start + length], length, *rest)
            for text, segment_refs in _iter_rows(batches)
            for digest, start, length, *rest in map(dict.values, segment_refs)
        )
        return _to_record_batches(
            rows, ["key", "text", "length", "copies", "anchor", "crowded"]
        )

    source_texts = (
        texts.dropDuplicates(["key"]).join(refs_by_text, "key").select("text", "wanted")
    )
    schema = "key binary, text binary, length bigint, copies bigint, anchor bigint, crowded boolean"
    return source_texts.mapInArrow(extract_segments, schema)


def _find_segment_repeats(
    segments: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    """Return the span (key, start, end) covered by repeated windows in each segment that has any."""

    def transform_shard(shard: pa.Table) -> pa.Table:
        members = pa.scalar(
            shard.select(_MEMBER_TYPE.names).to_pylist(), pa.list_(_MEMBER_TYPE)
        )
        symbols = bwt.transform(shard["text"].to_pylist())
        return pa.table(
            {
                "group": shard["group"][:1],
                "transform": [symbols.tobytes()],
                "members": [members],
            }
        )

    def merge_group(shards: pa.Table) -> pa.Table:
        members = shards["members"].combine_chunks().flatten()
        merged_bwt = bwt.ShardedBwt(
            [
                np.frombuffer(symbols, bwt.SYMBOL)
                for symbols in shards["transform"].to_pylist()
            ]
        )
        member_indices, suffix_lengths = merged_bwt.repeated_suffixes(
            members.field("copies").to_numpy(), window
        )
        longest = np.zeros(len(members), np.int32)
        shortest = np.full(len(members), 2 * window, np.int32)
        np.maximum.at(longest, member_indices, suffix_lengths)
        np.minimum.at(shortest, member_indices, suffix_lengths)
        lengths = members.field("length").to_numpy()
        spans = {
            "key": members.field("key"),
            "start": lengths - longest,
            "end": lengths - shortest + window,
        }
        return pa.table(spans).filter(longest > 0)

    num_groups = (segments.agg(F.sum("length")).first()[0] or 0) // group_bytes + 1
    sharded_segments = segments.withColumns(
        {
            "group": F.pmod(F.xxhash64("anchor"), F.lit(num_groups)),
            "shard": F.pmod(F.xxhash64("key"), SHARDS_PER_GROUP),
        }
    )
    schema = "group bigint, transform binary, members array<struct<key binary, length bigint, copies bigint>>"
    transforms = sharded_segments.groupBy("group", "shard").applyInArrow(
        transform_shard, schema
    )
    return transforms.groupBy("group").applyInArrow(
        merge_group, "key binary, start bigint, end bigint"
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        merged_spans = [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.array(merged_spans, pa.list_(_SPAN_TYPE)),
            "kept": pa.array(
                map(_bytes_outside_spans, texts, merged_spans), pa.binary()
            ),
        }
        if "passages" in batch.column_names:
            passages = [
                _merge_spans(spans or []) for spans in batch["passages"].to_pylist()
            ]
            columns["passages"] = pa.array(passages, pa.list_(_SPAN_TYPE))
        yield pa.record_batch(columns)


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for run in runs for offset in run), len(text)]
    return b"".join(text[start:end] for start, end in batched(boundaries, 2))


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], column_names
        )
