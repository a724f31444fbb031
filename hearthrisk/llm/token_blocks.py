"""Encode texts as blocks of word ids.

Each text is tokenized into words, with A-Z lowercased, followed by an end token that also marks the start
of the next text. A block holds the tokens of many short texts, or part of a very long one.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.llm.arrays import bounded_slices, run_start_mask, split_words
from hearthrisk.llm.corpus import (
    most_frequent_filter,
    limit_arrow_batches,
    text_or_empty,
)
from hearthrisk.llm.ngram_arrays import pack_rows, unpack_rows
from hearthrisk.llm.scratch import MaterializeFn
from hearthrisk.operators.running import with_running_totals

END, UNKNOWN = 0, 1
# Words with an id below this limit are broadcast.
COMMON_IDS = 1 << 20

_BATCHES_PER_AGGREGATION = 4
_BYTES_PER_ROW = 16
# Matches the per-partition id range of monotonically_increasing_id.
_IDS_PER_TASK = 1 << 33
_BLOCKS_SCHEMA = (
    "source bigint, row_ids array<bigint>, doc_ids array<bigint>, marks array<boolean>, lengths array<bigint>,"
    " n_tokens bigint, n_marked bigint, tokens binary, rare_words array<string>"
)


def build_vocabulary(docs: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Assign a word_id to each distinct word. Common words are numbered by frequency so that ids compress well."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (split_words(pc.ascii_lower(batch["text"]))[0] for batch in batches)
        for chunks in batched(words, _BATCHES_PER_AGGREGATION):
            yield pa.record_batch(
                pa.chunked_array(chunks).value_counts().flatten(), ["word", "count"]
            )

    counts = (
        _select_texts(docs)
        .select("text")
        .mapInArrow(count_words, "word string, count bigint")
    )
    # The counts are already partial aggregates, so skip Spark's hash aggregation before the shuffle.
    counts = (
        counts.repartition("word").groupBy("word").agg(F.sum("count").alias("count"))
    )
    counts = materialize(
        counts.withColumns(
            {"task": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    is_common = most_frequent_filter(counts, "word", "count", COMMON_IDS - UNKNOWN - 1)
    common_vocab = counts.filter(is_common).select(
        "word", "count", F.lit(1).cast("bigint").alias("words")
    )
    common_vocab = with_running_totals(
        common_vocab, [], [F.desc("count"), "word"], ["words"]
    )
    # Interleave the per-partition row numbers so that rare word ids are also dense.
    stride = (counts.agg(F.max("task")).first()[0] or 0) + 1
    rare_id = (
        COMMON_IDS
        + (F.col("serial") - F.col("task") * _IDS_PER_TASK) * stride
        + F.col("task")
    )
    rare_vocab = counts.filter(~is_common).select("word", rare_id.alias("word_id"))
    return rare_vocab.union(
        common_vocab.select("word", UNKNOWN + F.col("running_words"))
    )


def encode_blocks(
    docs: DataFrame,
    mark_condition: Column,
    vocabulary: DataFrame,
    context_length: int,
    block_bytes: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Encode documents as one row per block of about ``block_bytes`` of text, readable with :func:`unpack_tokens`.

    ``source`` is the block id. The first ``context_length`` tokens are context only. Each following run of
    ``lengths[i]`` tokens belongs to input row ``row_ids[i]`` with document id ``doc_ids[i]``, and ``marks[i]``
    records whether that row satisfies ``mark_condition``. Common word ids come from a broadcast lookup; rare
    words are deduplicated per block and joined to the vocabulary.
    """
    common_vocab = (
        vocabulary.filter(F.col("word_id") < COMMON_IDS).toArrow().combine_chunks()
    )
    common_vocab = docs.sparkSession.sparkContext.broadcast(common_vocab)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row_id = next_block_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        for texts in _rebatch(batches, block_bytes):
            for block in _build_blocks(
                texts,
                common_vocab.value,
                context_length,
                max(block_bytes // 4, 1),
                next_row_id,
            ):
                yield pa.record_batch({"source": [next_block_id], **block})
                next_block_id += 1
            next_row_id += len(texts)
        # Arrow would otherwise retain this memory, which later tasks on this worker need for NumPy.
        pa.default_memory_pool().release_unused()

    blocks = materialize(
        _select_texts(docs, mark_condition.eqNullSafe(True).alias("mark")).mapInArrow(
            encode_partition, _BLOCKS_SCHEMA
        )
    )
    rare_ids = blocks.select(
        "source", F.posexplode("rare_words").alias("place", "word")
    ).join(vocabulary, "word")
    rare_ids = materialize(
        rare_ids.groupBy("source").agg(
            F.collect_list(F.struct("place", "word_id")).alias("rare_ids")
        )
    )
    return blocks.drop("rare_words").join(rare_ids, "source", "left")


def unpack_tokens(block: pa.StructScalar) -> np.ndarray:
    """Return a block's word ids, including its leading context."""
    tokens = unpack_rows(block["tokens"].as_py())[0]
    rare_indices = np.flatnonzero(tokens >= COMMON_IDS)
    rare_ids = np.full(len(rare_indices), UNKNOWN)
    if (id_mapping := block["rare_ids"].values) is not None:
        rare_ids[id_mapping.field("place").to_numpy()] = id_mapping.field(
            "word_id"
        ).to_numpy()
    tokens[rare_indices] = rare_ids[tokens[rare_indices] - COMMON_IDS]
    return tokens


def _select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` bytes of text."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        row_sizes = pc.binary_length(combined["text"]).to_numpy() + _BYTES_PER_ROW
        chunks = [
            combined[row_slice] for row_slice in bounded_slices(row_sizes, target_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _build_blocks(
    texts: pa.RecordBatch,
    common_vocab: pa.Table,
    context_length: int,
    max_tokens: int,
    first_row_id: int,
) -> Iterator[dict]:
    """Yield token blocks. A rare word gets the placeholder id ``COMMON_IDS`` plus its index in ``rare_words``."""
    words, text_indices = split_words(pc.ascii_lower(texts["text"]))
    words = words.dictionary_encode()
    word_ids = COMMON_IDS + np.arange(len(words.dictionary))
    common_indices = pc.index_in(common_vocab["word"], words.dictionary)
    word_ids[common_indices.drop_null().to_numpy()] = (
        common_vocab["word_id"].filter(common_indices.is_valid()).to_numpy()
    )
    token_stream = np.full(context_length + len(words) + len(texts), END)
    token_stream[context_length + np.arange(len(words)) + text_indices] = word_ids[
        words.indices.to_numpy()
    ]
    row_indices = np.repeat(
        np.arange(len(texts)), np.bincount(text_indices, minlength=len(texts)) + 1
    )
    for start in range(0, len(row_indices), max_tokens):
        tokens = token_stream[start : start + context_length + max_tokens].copy()
        token_rows = row_indices[start : start + max_tokens]
        rare_indices = np.flatnonzero(tokens >= COMMON_IDS)
        rare_words = words.dictionary.take(
            tokens[rare_indices] - COMMON_IDS
        ).dictionary_encode()
        tokens[rare_indices] = COMMON_IDS + rare_words.indices.to_numpy()
        row_starts = np.flatnonzero(run_start_mask(token_rows))
        lengths = np.diff(row_starts, append=len(token_rows))
        marks = texts["mark"].take(token_rows[row_starts])
        yield {
            "row_ids": _to_single_list_array(
                pa.array(first_row_id + token_rows[row_starts])
            ),
            "doc_ids": _to_single_list_array(
                texts["doc_id"].take(token_rows[row_starts])
            ),
            "marks": _to_single_list_array(marks),
            "lengths": _to_single_list_array(pa.array(lengths)),
            "n_tokens": [len(token_rows)],
            "n_marked": [lengths[marks.to_numpy(zero_copy_only=False)].sum()],
            "tokens": [pack_rows([tokens])],
            "rare_words": _to_single_list_array(rare_words.dictionary),
        }


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
