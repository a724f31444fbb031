"""An n-gram language model with Good-Turing discounts and backoff (Katz, 1987).

    P(w | h) = d(c) * c / count(h)          if the model contains hw, with count c
             = backoff(h) * P(w | h')       otherwise, where h' is h without its first word

    backoff(h) = (1 - sum of P(w | h)) / (1 - sum of P(w | h')), both over all w with hw in the model

The probabilities for any history therefore sum to exactly 1. The mass discounted from unigrams is spread uniformly
over out-of-vocabulary words, whose number is estimated from the words seen once and twice (Chao, 1984).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.llm.ngram_arrays import (
    deduplicate_ngrams,
    find_ngram_indices,
    extract_ngrams,
    pack_rows,
    pack_ngrams,
    lower_order_ngrams,
    unpack_rows,
    unpack_ngrams,
)
from hearthrisk.llm.ngram_tables import (
    MESSAGE_SCHEMA,
    TABLE_SCHEMA,
    FetchFn,
    Route,
    sum_by_ngram,
    fetch_responses,
    group_by_partition,
    lookup_ngrams,
    build_messages,
    emit_messages,
)
from hearthrisk.llm.scratch import (
    MaterializeFn,
    materialize,
    temp_workspace,
    write_table,
)
from hearthrisk.llm.token_blocks import (
    END,
    build_vocabulary,
    encode_blocks,
    unpack_tokens,
)
from hearthrisk.sources.storage import read_json, new_scratch_path, write_document

ORDER = 3
# Good-Turing discounting applies to counts up to this value; higher counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# Discount reliable counts slightly, or a history with only frequent successors would give other words zero probability.
TRUSTED_SHARE = 1 - 1e-4
# N-grams of order 3 or higher are pruned below this count. A value of 1 disables pruning.
MIN_HIGH_ORDER_COUNT = 1
# Text per block. A task needs about 30x this much memory for a block or a similarly sized partition.
BLOCK_BYTES = 8 << 20
# Compute weights and scores in this many passes, so only one pass's shuffle files are on disk at a time.
NUM_PASSES = 3

_SCORES_SCHEMA = "row_id bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata for every task. ``discounts[n - 1][c]`` is d(c) for order n; the last entry covers higher c."""

    shards: int
    n_tokens: int
    n_distinct: int
    discounts: list[list[float]]
    n_unseen: int
    unseen_probability: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[n - 1], counts, mode="clip")


class KatzModel(NamedTuple):
    """A fitted model: its summary, vocabulary and partitioned table of n-gram counts and log10 backoff weights."""

    summary: ModelSummary
    vocabulary: DataFrame
    ngrams: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        vocabulary = spark.read.schema("word string, word_id bigint").parquet(
            f"{path}/vocabulary"
        )
        ngrams = spark.read.schema(TABLE_SCHEMA).parquet(f"{path}/ngrams")
        return cls(
            ModelSummary(**read_json(spark, f"{path}/summary.json")), vocabulary, ngrams
        )


def fit_katz(
    docs: DataFrame,
    path: str | None = None,
    order: int = ORDER,
    min_high_order_count: int = MIN_HIGH_ORDER_COUNT,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a model on all texts and save it to the new directory ``path``, or to shared scratch storage by default.

    A null or wordless text contributes only an end token, and duplicate rows each count. With empty input, the model
    has only the unknown word. All n-grams are kept by default; raising ``min_high_order_count`` prunes rare n-grams
    of order 3 or higher and moves their mass to the backoff, which shrinks the model and changes its scores.
    """
    with temp_workspace(docs.sparkSession, "token-blocks") as materialize_temp:
        return _fit(
            docs,
            F.lit(True),
            path,
            order,
            min_high_order_count,
            block_bytes,
            materialize_temp,
        )[0]


def score_texts(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), base_score and score for each input row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is an add-one smoothed unigram
    baseline. A null or wordless text is scored as a single end token, and long texts are scored in chunks that
    retain their context. Duplicate rows and null ids are preserved, extra columns are ignored, and empty input gives
    an empty result.
    """
    with temp_workspace(docs.sparkSession, "token-blocks") as materialize_temp:
        blocks = encode_blocks(
            docs,
            F.lit(False),
            model.vocabulary,
            model.summary.order - 1,
            block_bytes,
            materialize_temp,
        )
        return _score_blocks(blocks, model, block_bytes)


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    path: str | None = None,
    order: int = ORDER,
    min_high_order_count: int = MIN_HIGH_ORDER_COUNT,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Run :func:`fit_katz` on rows matching ``is_training`` and :func:`score_texts` on all, encoding each text once."""
    with temp_workspace(docs.sparkSession, "token-blocks") as materialize_temp:
        model, blocks = _fit(
            docs,
            is_training,
            path,
            order,
            min_high_order_count,
            block_bytes,
            materialize_temp,
        )
        return model, _score_blocks(blocks, model, block_bytes)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return d(c) for c from 0 to ``MAX_DISCOUNTED_COUNT`` + 1, given ``counts_of_counts[c]`` n-grams with count c.

    Falls back to an absolute discount of 0.5 when sparse or heavily duplicated text gives no estimate between 0 and 1.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    discounts = [0.0]
    for count in range(1, cutoff):
        try:
            correction = cutoff * counts_of_counts[cutoff] / counts_of_counts[1]
            estimate = (
                (count + 1)
                * counts_of_counts[count + 1]
                / (count * counts_of_counts[count])
                - correction
            ) / (1 - correction)
        except ZeroDivisionError:
            estimate = math.nan
        discounts.append(estimate if 0 < estimate <= TRUSTED_SHARE else 1 - 0.5 / count)
    return [*discounts, TRUSTED_SHARE]


def _fit(
    docs: DataFrame,
    is_training: Column,
    path: str | None,
    order: int,
    min_high_order_count: int,
    block_bytes: int,
    materialize_temp: MaterializeFn,
) -> tuple[KatzModel, DataFrame]:
    """Fit and save a model on the training rows, and return it with the token blocks of all rows."""
    if order < 1 or min_high_order_count < 1:
        raise ValueError("The order and the least count must be at least 1")
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "katz")
    vocabulary = write_table(
        build_vocabulary(docs.filter(is_training), materialize_temp),
        f"{path}/vocabulary",
    )
    blocks = encode_blocks(
        docs, is_training, vocabulary, order - 1, block_bytes, materialize_temp
    )
    n_tokens = blocks.agg(F.sum("n_marked")).first()[0] or 0
    shards = _estimate_num_partitions(n_tokens, block_bytes)
    with temp_workspace(spark, "ngram-counts") as materialize_counts:
        counts = materialize_counts(
            _count_ngrams(blocks, order, shards, min_high_order_count)
        )
        summary = _build_model_summary(counts, order, shards, n_tokens)
        _write_with_backoff_weights(
            counts.drop("counts_of_counts"), summary, f"{path}/ngrams"
        )
    write_document(spark, f"{path}/summary.json", asdict(summary))
    return KatzModel.load(spark, path), blocks


def _score_blocks(blocks: DataFrame, model: KatzModel, block_bytes: int) -> DataFrame:
    summary = model.summary

    def request_ngrams(block: pa.StructScalar) -> Iterator[np.ndarray]:
        return (
            ngrams for ngrams, _ in extract_ngrams(unpack_tokens(block), lookup_order)
        )

    def request_highest_order(block: pa.StructScalar) -> Iterator[np.ndarray]:
        return (
            ngrams
            for ngrams, _ in extract_ngrams(unpack_tokens(block), summary.order)
            if len(ngrams) > lookup_order
        )

    def compute_scores(block: pa.StructScalar, fetch: FetchFn) -> pa.Table:
        return _score_block(block, fetch, summary)

    n_partitions = _estimate_num_partitions(
        blocks.agg(F.sum("n_tokens")).first()[0] or 0, block_bytes
    )
    n_passes = min(NUM_PASSES, n_partitions)
    route = Route.to(summary.shards)
    replicas = math.ceil(n_partitions / n_passes / summary.shards)
    partial_scores = []
    # Prefetch the highest-order n-grams: they make up half the table, but their responses are small.
    lookup_order = (
        summary.order - 1 if n_passes > 1 and summary.order > 1 else summary.order
    )
    lookup_table = model.ngrams.filter(F.col("n") <= lookup_order)
    prefetch_table = model.ngrams.filter(F.col("n") > lookup_order)
    for pass_idx in range(n_passes):
        pass_blocks = blocks.filter(F.pmod(F.xxhash64("source"), n_passes) == pass_idx)
        prefetched = None
        with temp_workspace(blocks.sparkSession, "ngram-answers") as materialize_temp:
            if lookup_order < summary.order:
                prefetched = materialize_temp(
                    fetch_responses(
                        pass_blocks,
                        prefetch_table,
                        route,
                        request_highest_order,
                        replicas,
                    )
                )
            partial_scores.append(
                materialize(
                    lookup_ngrams(
                        pass_blocks,
                        lookup_table,
                        route,
                        request_ngrams,
                        compute_scores,
                        _SCORES_SCHEMA,
                        replicas,
                        prefetched,
                    ),
                    "scores",
                )
            )
    sums = (
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    )
    return (
        reduce(DataFrame.union, partial_scores)
        .groupBy("row_id", "doc_id")
        .agg(*sums)
        .drop("row_id")
    )


def _estimate_num_partitions(n_tokens: int, block_bytes: int) -> int:
    return 8 * n_tokens // block_bytes + 1


def _count_ngrams(
    blocks: DataFrame, order: int, shards: int, min_high_order_count: int
) -> DataFrame:
    """Return the n-gram counts and low-frequency counts of counts for every partition, including empty ones."""
    route = Route.to(shards)

    def count_block(block: pa.StructScalar) -> Iterator[pa.Table]:
        tokens = unpack_tokens(block)
        is_training = np.repeat(
            [False, *block["marks"].as_py()], [order - 1, *block["lengths"].as_py()]
        )
        for n, (ngrams, inverse) in enumerate(extract_ngrams(tokens, order), 1):
            # Count n-grams that end on a training token outside the context prefix and have no interior end token.
            is_counted = is_training[n - 1 :].copy()
            for offset in range(1, n - 1):
                is_counted &= tokens[offset : offset + len(inverse)] != END
            counts = np.bincount(inverse[is_counted], minlength=ngrams.shape[1])
            yield build_messages(
                block["source"].as_py(),
                ngrams.compress(counts > 0, axis=1),
                [counts[counts > 0]],
                route,
            )

    def count_partition(key: pa.Table, messages: pa.Table) -> pa.Table:
        n = key["n"][0].as_py()
        ngrams, (counts,) = (
            sum_by_ngram(messages, np.int64)
            if len(messages)
            else np.split(np.zeros((n + 1, 0), int), [n])
        )
        counts_of_counts = np.bincount(
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )
        is_retained = counts >= (min_high_order_count if n > 2 else 1)
        # Highest-order n-grams are never used as histories, so their log backoff weights are zero.
        values = (
            [counts[is_retained], np.zeros(is_retained.sum())]
            if n == order
            else [counts[is_retained]]
        )
        packed = {
            "grams": [pack_ngrams(ngrams.compress(is_retained, axis=1))],
            "values": [pack_rows(values)],
        }
        return pa.table(
            {
                "n": key["n"],
                "shard": key["shard"],
                **packed,
                "counts_of_counts": [counts_of_counts],
            }
        )

    keys = blocks.sparkSession.range(order * shards).selectExpr(
        f"id % {order} + 1 as n", f"id div {order} as shard"
    )
    grouped = keys.groupBy("n", "shard").cogroup(
        group_by_partition(emit_messages(blocks, count_block), route, np.int64)
    )
    return grouped.applyInArrow(
        count_partition, f"{TABLE_SCHEMA}, counts_of_counts array<bigint>"
    )


def _build_model_summary(
    counts: DataFrame, order: int, shards: int, n_tokens: int
) -> ModelSummary:
    histogram_rows = (
        counts.select("n", F.posexplode("counts_of_counts"))
        .groupBy("n", "pos")
        .sum("col")
        .collect()
    )
    counts_of_counts = (
        np.array([total for _, _, total in sorted(histogram_rows)])
        .reshape(order, -1)
        .tolist()
    )
    discounts = [good_turing_discounts(histogram) for histogram in counts_of_counts]
    unigram_histogram = counts_of_counts[0]
    low_counts = range(1, MAX_DISCOUNTED_COUNT + 1)
    n_reliable_tokens = n_tokens - sum(
        count * unigram_histogram[count] for count in low_counts
    )
    total_discount = sum(
        count * unigram_histogram[count] * (1 - discounts[0][count])
        for count in low_counts
    )
    unseen_mass = (
        (total_discount + n_reliable_tokens * (1 - TRUSTED_SHARE)) / n_tokens
        if n_tokens
        else 1.0
    )
    n_unseen = max(
        unigram_histogram[1]
        * (unigram_histogram[1] - 1)
        // (2 * (unigram_histogram[2] + 1)),
        1,
    )
    return ModelSummary(
        shards,
        n_tokens,
        sum(unigram_histogram),
        discounts,
        n_unseen,
        unseen_mass / n_unseen,
    )


def _write_with_backoff_weights(
    counts: DataFrame, summary: ModelSummary, path: str
) -> None:
    """Write the n-gram table with backoff weights, summing discounted n-gram and lower-order counts per history.

    The two sums are normalized by the count of the history and of its lower-order suffix, respectively.
    """
    route = Route.to(summary.shards)
    order = summary.order
    n_passes = min(NUM_PASSES, summary.shards)

    def request_lower_order(partition: pa.StructScalar) -> list[np.ndarray]:
        ngrams = unpack_ngrams(partition["grams"].as_py())
        return [lower_order_ngrams(ngrams)[0]] if ngrams.size else []

    def build_backoff_terms(partition: pa.StructScalar, fetch: FetchFn) -> pa.Table:
        source = partition["source"].as_py()
        ngrams = unpack_ngrams(partition["grams"].as_py())
        (n, shard), ngram_counts = (
            divmod(source, summary.shards),
            unpack_rows(partition["values"].as_py())[0],
        )
        suffixes, inverse = lower_order_ngrams(ngrams)
        lower_order_counts = (
            fetch(suffixes)[0][inverse] if ngrams.size else ngram_counts
        )
        histories, inverse = deduplicate_ngrams(ngrams[1:])
        discounted = summary.discounted(n, ngram_counts), summary.discounted(
            n - 1, lower_order_counts
        )
        messages = build_messages(
            source,
            histories,
            [np.bincount(inverse, terms) for terms in discounted],
            route,
        )
        # A message with null grams carries the lower-order counts back to this same partition.
        self_messages = (
            [{"n": n, "shard": shard, "values": pack_rows([lower_order_counts])}]
            if n < order
            else []
        )
        return pa.concat_tables(
            [messages, pa.Table.from_pylist(self_messages, messages.schema)]
        )

    def compute_backoff_weights(
        partition_rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        partition = partition_rows.filter(partition_rows["grams"].is_valid())
        self_message = partition_rows.filter(partition_rows["grams"].is_null())
        (ngram_counts,) = unpack_rows(partition["values"][0].as_py())
        log_weights = np.zeros(len(ngram_counts))
        if len(messages):
            histories, (discounted_sums, lower_order_sums) = sum_by_ngram(
                messages, np.float64
            )
            indices = find_ngram_indices(
                unpack_ngrams(partition["grams"][0].as_py()), histories
            )
            totals = (
                unpack_rows(self_message["values"][0].as_py())[0][indices]
                if len(self_message)
                else summary.n_tokens
            )
            log_weights[indices] = np.log10(
                (1 - discounted_sums / ngram_counts[indices])
                / (1 - lower_order_sums / totals)
            )
        return partition.drop_columns("values").append_column(
            "values", [[pack_rows([ngram_counts, log_weights])]]
        )

    history_table = counts.filter(F.col("n") < order)
    mode = "error"
    with temp_workspace(counts.sparkSession, "backoff-terms") as materialize_temp:
        messages_per_pass = []
        for pass_idx in range(n_passes if order > 1 else 0):
            pass_counts = counts.filter(f"n > 1 and shard % {n_passes} = {pass_idx}")
            sources = pass_counts.selectExpr(
                f"n * {summary.shards} + shard as source", "grams", "values"
            )
            messages_per_pass.append(
                materialize_temp(
                    lookup_ngrams(
                        sources,
                        history_table,
                        route,
                        request_lower_order,
                        build_backoff_terms,
                        MESSAGE_SCHEMA,
                    )
                )
            )
        for pass_idx in range(len(messages_per_pass)):
            messages = reduce(DataFrame.union, messages_per_pass)
            partition_rows = history_table.union(
                messages.filter("grams is null").drop("source")
            )
            partition_rows = partition_rows.filter(
                f"shard div {route.width} % {n_passes} = {pass_idx}"
            ).groupBy("n", "shard")
            terms = group_by_partition(
                messages.filter(
                    f"grams is not null and shard % {n_passes} = {pass_idx}"
                ),
                route,
                np.float64,
            )
            write_table(
                partition_rows.cogroup(terms).applyInArrow(
                    compute_backoff_weights, TABLE_SCHEMA
                ),
                path,
                mode,
            )
            mode = "append"
    write_table(counts.filter(F.col("n") == order), path, mode)


def _score_block(
    block: pa.StructScalar, fetch: FetchFn, summary: ModelSummary
) -> pa.Table:
    n_tokens = block["n_tokens"].as_py()
    ngrams_by_order = enumerate(extract_ngrams(unpack_tokens(block), summary.order), 1)
    stats_by_order = {
        n: (*fetch(ngrams), inverse) for n, (ngrams, inverse) in ngrams_by_order
    }
    # Select the n-grams ending at each non-context token, and the histories ending one token earlier.
    token_slice = slice(-n_tokens, None)
    history_slice = slice(-n_tokens - 1, -1)

    def compute_log_probabilities(n: int) -> np.ndarray:
        """Return each token's log10 probability given the preceding n - 1 tokens."""
        if n == 1:
            totals = summary.n_tokens
            backoff_log_probs = np.full(
                n_tokens, math.log10(summary.unseen_probability)
            )
        else:
            counts, log_weights, inverse = stats_by_order[n - 1]
            totals = counts[inverse[history_slice]]
            backoff_log_probs = log_weights.view(np.float64)[
                inverse[history_slice]
            ] + compute_log_probabilities(n - 1)
        counts, _, inverse = stats_by_order[n]
        discounted = summary.discounted(n, counts)[inverse[token_slice]]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(
                discounted > 0, np.log10(discounted / totals), backoff_log_probs
            )

    word_counts = stats_by_order[1][0][stats_by_order[1][-1][token_slice]]
    lengths = block["lengths"].values.to_numpy()
    per_token = {
        "n_known": (word_counts > 0).astype(np.int64),
        "base_score": np.log10(
            (word_counts + 1) / (summary.n_tokens + summary.n_distinct + 1)
        ),
        "score": compute_log_probabilities(summary.order),
    }
    sums = {
        name: np.add.reduceat(values, np.cumsum(lengths) - lengths)
        for name, values in per_token.items()
    }
    return pa.table(
        {
            "row_id": block["row_ids"].values,
            "doc_id": block["doc_ids"].values,
            "n_tokens": lengths,
            **sums,
        }
    )
