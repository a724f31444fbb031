"""One command per operator. Each reads a Parquet table with doc_id and text, and writes a new table."""

from pyspark.sql import DataFrame, SparkSession

from hearthrisk.llm import (
    bpe,
    katz,
    pseudonyms,
    quality_classifier,
    queries,
    repeats,
    sharding,
    simhash,
)
from hearthrisk.llm.decontamination import MatchConfig, drop_contaminated
from hearthrisk.llm.quality_classifier import QualityModel
from hearthrisk.llm.quality_rules import MIN_PROBABILITY, classify_by_rules
from hearthrisk.llm.scratch import write_table
from hearthrisk.llm.token_counts import count_tokens
from hearthrisk.sources.storage import write_document


def run_near_dedup(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping one per cluster of near duplicates."""
    deduplicated = simhash.drop_near_duplicates(
        spark.read.parquet(input_path), shingle_words, max_distance
    )
    return write_table(deduplicated, output_path)


def run_repeat_removal(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    window: int = repeats.WINDOW_BYTES,
) -> DataFrame:
    """Remove repeated spans at least one window long, and write each document's spans and remaining bytes."""
    return write_table(
        repeats.remove_repeats(spark.read.parquet(input_path), window), output_path
    )


def run_decontamination(
    spark: SparkSession,
    input_path: str,
    benchmark_path: str,
    output_path: str,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table (item_id, text)."""
    docs = spark.read.parquet(input_path)
    benchmark = spark.read.parquet(benchmark_path)
    return write_table(drop_contaminated(docs, benchmark, matching), output_path)


def run_quality_fit(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    model_path: str,
    sample_documents: int = quality_classifier.SAMPLE_DOCUMENTS,
    sample_bytes: int = quality_classifier.SAMPLE_BYTES,
) -> None:
    """Fit the compression classifier on a labels table (doc_id, quality) and save it as a single JSON file."""
    docs = spark.read.parquet(input_path)
    labels = spark.read.parquet(labels_path)
    quality_classifier.fit_quality_model(
        docs, labels, sample_documents, sample_bytes
    ).save(spark, model_path)


def run_quality_filter(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    threshold: float = quality_classifier.THRESHOLD,
) -> DataFrame:
    """Keep documents that a saved classifier scores at or above the threshold."""
    docs = spark.read.parquet(input_path)
    model = QualityModel.load(spark, model_path)
    return write_table(
        quality_classifier.filter_high_quality(docs, model, threshold), output_path
    )


def run_rules(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Write each document's metrics, rule votes and prediction, and save estimated rule accuracies to _accuracies.json."""
    classified, model = classify_by_rules(
        spark.read.parquet(input_path), min_probability=min_probability
    )
    output_df = write_table(classified, output_path)
    write_document(spark, f"{output_path}/_accuracies.json", model.accuracies())
    return output_df


def run_language_model_fit(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    order: int = katz.ORDER,
    min_long_count: int = katz.MIN_HIGH_ORDER_COUNT,
    block_bytes: int = katz.BLOCK_BYTES,
) -> None:
    """Fit a Katz backoff model on all documents and save it to a new directory."""
    katz.fit_katz(
        spark.read.parquet(input_path), model_path, order, min_long_count, block_bytes
    )


def run_language_model_scoring(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    block_bytes: int = katz.BLOCK_BYTES,
) -> DataFrame:
    """Write each document's log10 probability under a saved Katz model."""
    docs = spark.read.parquet(input_path)
    model = katz.KatzModel.load(spark, model_path)
    return write_table(katz.score_texts(docs, model, block_bytes), output_path)


def run_pseudonymization(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Replace PII with pseudonyms, using the secret key in spark.hearthrisk.pseudonym.secret."""
    key = spark.conf.get(queries.PSEUDONYM_KEY_SETTING, None)
    if not key:
        raise ValueError(f"Set {queries.PSEUDONYM_KEY_SETTING} to a secret key")
    return write_table(
        pseudonyms.pseudonymize(spark.read.parquet(input_path), key.encode()),
        output_path,
    )


def run_token_count(
    spark: SparkSession, input_path: str, output_path: str, tokenizer: str
) -> DataFrame:
    """Write each document's byte and token counts, using a .json or .model tokenizer file."""
    return write_table(
        count_tokens(spark.read.parquet(input_path), tokenizer), output_path
    )


def run_encoding(
    spark: SparkSession, input_path: str, output_path: str, rank_file: str
) -> DataFrame:
    """Encode each document to token ids, using a byte-level BPE rank file."""
    return write_table(
        bpe.encode(spark.read.parquet(input_path), rank_file), output_path
    )


def run_decoding(
    spark: SparkSession, input_path: str, output_path: str, rank_file: str
) -> DataFrame:
    """Decode a table's token_ids column to raw bytes."""
    return write_table(
        bpe.decode(spark.read.parquet(input_path), rank_file).drop("token_ids"),
        output_path,
    )


def run_sharding(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shards: int,
    key: str = "doc_id",
) -> DataFrame:
    """Shard the rows by key and write one directory per shard."""
    return sharding.write_shards(
        spark.read.parquet(input_path), output_path, sharding.shard_names(shards), key
    )


COMMANDS = {
    "drop-near-duplicates": run_near_dedup,
    "remove-repeats": run_repeat_removal,
    "decontaminate": run_decontamination,
    "fit-quality": run_quality_fit,
    "filter-quality": run_quality_filter,
    "judge-by-rules": run_rules,
    "fit-language-model": run_language_model_fit,
    "score-language-model": run_language_model_scoring,
    "pseudonymize": run_pseudonymization,
    "count-tokens": run_token_count,
    "encode": run_encoding,
    "decode": run_decoding,
    "shard": run_sharding,
}
