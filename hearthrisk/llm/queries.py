"""Queries that run each operator with production settings on a directory of documents, labels and a benchmark."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.llm import (
    bpe,
    decontamination,
    katz,
    pseudonyms,
    quality_classifier,
    sharding,
    simhash,
)
from hearthrisk.llm.corpus import (
    in_fold,
    read_benchmark,
    read_documents,
    read_labels,
    text_bytes,
)
from hearthrisk.llm.quality_rules import classify_by_rules
from hearthrisk.llm.repeats import remove_repeats
from hearthrisk.llm.token_counts import count_tokens
from hearthrisk.sources.storage import new_scratch_path

NUM_SHARDS = 64
TOKENIZER = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512
# The held-out fold and the number of folds.
QUALITY_HOLDOUT = (2, 4)
LANGUAGE_MODEL_HOLDOUT = (2, 7)
MIN_WORDS = 20
PASSAGE_WORDS = 51
MAX_REPEATED_PERCENT = 30

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.hearthrisk.pseudonym.secret"
_DEMO_KEY = "a public key for trial runs"

_log = logging.getLogger(__name__)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest doc_id among its near duplicates."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards in shared storage and return each document's shard assignment."""
    docs = read_documents(spark, data_dir)
    path = new_scratch_path(spark, "shards")
    sharded_docs = sharding.write_shards(docs, path, sharding.shard_names(NUM_SHARDS))
    return sharded_docs.select(
        "doc_id",
        "slot",
        "shard",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(read_documents(spark, data_dir), TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching test items."""
    return decontamination.detect_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scores = quality_classifier.predict_quality(
        docs, train_quality_model(docs, data_dir)
    )
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    held_out = in_fold(*QUALITY_HOLDOUT)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate span statistics and a digest of its deduplicated text.

    Also counts passages of over 50 words shared with another document, including those too short to be removed.
    """

    def sum_span_lengths(col_name: str) -> Column:
        return F.aggregate(
            col_name,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return remove_repeats(
        read_documents(spark, data_dir), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_shared_words"),
        (F.size("passages") > 0).alias("shares_passage"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("token_ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained without the held-out fold."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model, scores = katz.fit_and_score(docs, ~held_out)
    train_tokens = F.lit(model.summary.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the spans of those pseudonyms."""
    return pseudonyms.pseudonymize_with_spans(
        read_documents(spark, data_dir), get_pseudonym_key(spark)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text metrics and the vote model's decision, rejecting documents that are too short or repetitive."""
    predictions, model = classify_by_rules(read_documents(spark, data_dir))
    _log.info("Estimated accuracies of the rules: %s", model.accuracies())
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return predictions.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("accepted")).alias("kept"),
        "probability_good",
        "votes",
    )


def train_quality_model(
    docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the classifier on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_labels(docs.sparkSession, data_dir).filter(~in_fold(*QUALITY_HOLDOUT))
    return quality_classifier.fit_quality_model(docs, labels)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return token ids with SHA-256 digests of their decimal form and decoded bytes, for verifying copies."""
    return bpe.encode(docs, RANK_FILE, and_decode=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or log a warning and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "Anyone can undo these pseudonyms. Set %s to a key of your own.",
            PSEUDONYM_KEY_SETTING,
        )
    return (key or _DEMO_KEY).encode()
