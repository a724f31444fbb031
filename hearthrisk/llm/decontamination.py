"""Detect and remove documents that contain exact or fuzzy matches of benchmark test items."""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hearthrisk.llm.corpus import (
    document_hash_key,
    limit_arrow_batches,
    text_or_empty,
    unique_column_name,
)
from hearthrisk.llm.edit_search import ItemIndex, find_items, index_items
from hearthrisk.llm.phrase_search import find_phrases, index_phrases
from hearthrisk.llm.scratch import skew_aware_left_join
from hearthrisk.sources.storage import checkpoint

_MATCHES_SCHEMA = "key binary, item_id bigint, distance int"
_WORD_CHUNK_PATTERN = re.compile(r"\S.{0,65535}\S*", re.DOTALL)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Both are compared after NFKC normalization, case folding and whitespace collapsing. An item may differ from a
    document substring by ``error_rate`` edits per character, rounded down. Items shorter than ``min_chars`` would
    produce false positives, so they must match exactly and on word boundaries. The corpus is scanned once per
    ``block_chars`` characters of distinct items, which bounds the broadcast index size without affecting results.
    """

    error_rate: float = 0.1
    min_chars: int = 20
    block_chars: int = 2_000_000

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_chars < 1 or self.block_chars < 1:
            raise ValueError(
                "The error rate must be in [0, 1), and lengths must be positive"
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, item_ids (ascending) and distance (minimum over items) for each input row.

    ``benchmark`` has item_id and text; items are deduplicated by text, keeping the smallest id. Texts are never
    truncated. Null or empty texts and items match nothing; a clean document has empty item_ids and a null
    distance. Duplicate rows and null ids are preserved, extra columns are ignored, and either table may
    be empty.
    """
    matches = _find_matches(docs, benchmark, config).groupBy("key")
    matches = matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
    )
    return (
        docs.select("doc_id", document_hash_key().alias("key"))
        .join(matches, "key", "left")
        .select(
            "doc_id",
            F.isnotnull("distance").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "distance",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags, preserving all input columns."""
    key_col = unique_column_name(docs, "key")
    count_col = unique_column_name(docs, "leaks")
    match_counts = (
        _find_matches(docs, benchmark, config)
        .groupBy("key")
        .count()
        .toDF(key_col, count_col)
    )
    return (
        skew_aware_left_join(
            docs.withColumn(key_col, document_hash_key()), match_counts, key_col
        )
        .filter(F.isnull(count_col))
        .drop(key_col, count_col)
    )


def normalize(text: str) -> str:
    """Apply NFKC, case-fold and collapse whitespace. Splits in chunks, as a word list takes 10x the text's memory."""
    chunks = _WORD_CHUNK_PATTERN.finditer(unicodedata.normalize("NFKC", text))
    return " ".join(" ".join(chunk[0].casefold().split()) for chunk in chunks)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the document key, item id and edit distance of each match."""
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    texts = docs.select(document_hash_key().alias("key"), text_or_empty().alias("text"))
    items = checkpoint(
        benchmark.groupBy(text_or_empty().alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / config.block_chars
    )
    block_matches = (
        _search_benchmark_block(
            texts,
            items.filter(
                F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block_idx
            ).collect(),
            config,
        )
        for block_idx in range(n_blocks)
    )
    return reduce(
        DataFrame.union, block_matches, spark.createDataFrame([], _MATCHES_SCHEMA)
    )


def _search_benchmark_block(
    texts: DataFrame, block: list[Row], config: MatchConfig
) -> DataFrame:
    spark = texts.sparkSession
    items = [(row.item_id, text) for row in block if (text := normalize(row.text))]
    if not items:
        return spark.createDataFrame([], _MATCHES_SCHEMA)
    ids, item_texts = zip(
        *sorted(items, key=lambda item: len(item[1]) < config.min_chars)
    )
    n_long = sum(len(text) >= config.min_chars for text in item_texts)
    long_index = (
        tuple(index_items(item_texts[:n_long], config.error_rate)) if n_long else None
    )
    short_index = (
        index_phrases(enumerate(item_texts[n_long:], n_long))
        if n_long < len(items)
        else None
    )
    broadcast_indexes = spark.sparkContext.broadcast((ids, long_index, short_index))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, long_items, short_items = broadcast_indexes.value
        for batch in batches:
            normalized = [normalize(text) for text in batch["text"].to_pylist()]
            distances = (
                find_items(normalized, ItemIndex(*long_items)) if long_items else {}
            )
            if short_items:
                distances |= dict.fromkeys(find_phrases(normalized, short_items), 0)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(
                        pa.array([text_idx for text_idx, _ in distances], pa.int64())
                    ),
                    "item_id": pa.array(
                        [item_ids[item_idx] for _, item_idx in distances], pa.int64()
                    ),
                    "distance": pa.array(distances.values(), pa.int32()),
                }
            )

    matches = checkpoint(texts.mapInArrow(search_batches, _MATCHES_SCHEMA))
    broadcast_indexes.unpersist()
    return matches
