"""Compute exact token counts without generating token ids.

A tokenizer never merges across pre-tokens, so a text's token count is the sum of frequency times subword
piece count over its distinct pre-tokens. The expensive merge step runs once per distinct pre-token in the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthrisk.llm.arrays import rank_pairs
from hearthrisk.llm.corpus import (
    most_frequent_filter,
    limit_arrow_batches,
    text_bytes,
    text_or_empty,
)
from hearthrisk.llm.pre_tokens import load_tokenizer, resolve_tokenizer_path
from hearthrisk.llm.scratch import materialize

# Maximum number of pre-tokens to broadcast.
COMMON_PRE_TOKENS = 1 << 19


def count_tokens(
    docs: DataFrame, tokenizer: str, max_common_pre_tokens: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each input row, matching the ``tokenizer`` file's native library.

    No special tokens, padding or truncation are applied. An added token that appears in a text counts as one,
    matching the library default. The most frequent pre-tokens use a broadcast lookup, which keeps hot keys out
    of the shuffle join used for the rest. Null and empty texts count as 0, long texts are read in full, and
    duplicate rows and null ids are preserved. Extra columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    path = resolve_tokenizer_path(tokenizer)
    limit_arrow_batches(spark)
    tokenizer_file = spark.sparkContext.broadcast((path.suffix, path.read_bytes()))
    load_tokenizer(*tokenizer_file.value)
    texts = docs.select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        text_or_empty().alias("text"),
    )

    vocabulary = materialize(
        _count_pre_token_pieces(texts, tokenizer_file), "pre-tokens"
    )
    common_vocab = vocabulary.filter(
        most_frequent_filter(
            vocabulary, "pre_token", "occurrences", max_common_pre_tokens
        )
    )
    common_vocab = spark.sparkContext.broadcast(
        common_vocab.select("pre_token", "pieces").toArrow().combine_chunks()
    )
    partial_counts = materialize(
        _count_common_tokens(texts, tokenizer_file, common_vocab),
        "pre-token-frequencies",
    )
    rare_counts = (
        partial_counts.select(
            "row_id", F.explode("rare").alias("pre_token", "frequency")
        )
        .join(vocabulary, "pre_token")
        .groupBy("row_id")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("n_rare"))
    )
    n_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return partial_counts.join(rare_counts, "row_id", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pre_token_pieces(texts: DataFrame, tokenizer_file: Broadcast) -> DataFrame:
    """Return each distinct pre-token with its corpus frequency and subword piece count."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(*tokenizer_file.value)
        for batch in batches:
            pre_tokens, pre_token_ids, _ = tokenizer.split_all(batch["text"])
            yield pa.record_batch(
                {"pre_token": pre_tokens, "occurrences": np.bincount(pre_token_ids)}
            )

    @F.arrow_udf("bigint")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(*tokenizer_file.value)
        for pre_tokens in batches:
            yield pa.array(
                map(tokenizer.count_pieces, pre_tokens.to_pylist()), pa.int64()
            )

    batch_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, occurrences bigint"
    )
    vocabulary = batch_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return vocabulary.withColumn("pieces", count_pieces("pre_token"))


def _count_common_tokens(
    texts: DataFrame, tokenizer_file: Broadcast, common_vocab: Broadcast
) -> DataFrame:
    """Return each text's token count from common pre-tokens and the frequencies of its rare pre-tokens."""

    @F.arrow_udf("n_common bigint, rare map<string, bigint>")
    def count_common(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(*tokenizer_file.value)
        lookup = common_vocab.value
        for batch in batches:
            pre_tokens, pre_token_ids, text_indices = tokenizer.split_all(batch)
            pair_ranks, first_indices = rank_pairs(text_indices, pre_token_ids)
            text_indices = text_indices[first_indices]
            pair_pre_token_ids = pre_token_ids[first_indices]
            frequencies = np.bincount(pair_ranks)
            piece_counts = (
                lookup["pieces"]
                .take(pc.index_in(pre_tokens, lookup["pre_token"]))
                .fill_null(0)
                .to_numpy()[pair_pre_token_ids]
            )
            common_counts = np.bincount(
                text_indices, frequencies * piece_counts, len(batch)
            ).astype(np.int64)
            rare_indices = np.flatnonzero(piece_counts == 0)
            offsets = pa.array(
                np.searchsorted(text_indices[rare_indices], np.arange(len(batch) + 1)),
                pa.int32(),
            )
            rare_frequencies = pa.MapArray.from_arrays(
                offsets,
                pre_tokens.take(pair_pre_token_ids[rare_indices]),
                frequencies[rare_indices],
            )
            yield pa.StructArray.from_arrays(
                [common_counts, rare_frequencies], ["n_common", "rare"]
            )

    texts_with_counts = texts.withColumn("counts", count_common("text"))
    return texts_with_counts.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "n_bytes", "counts.*"
    )
