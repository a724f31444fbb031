"""Corpus pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, pseudonymize, encode.

Each stage takes the previous stage's output and the directory containing the labels and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.llm import (
    decontamination,
    pseudonyms,
    quality_classifier,
    queries,
    simhash,
)
from hearthrisk.llm.corpus import read_benchmark, read_documents
from hearthrisk.llm.scratch import write_table
from hearthrisk.sources.storage import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier. Null text is treated as empty."""
    return quality_classifier.filter_high_quality(
        docs, queries.train_quality_model(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest doc_id in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark test item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute n_chars, since a replaced date may differ in length. Nulls are preserved."""
    pseudonymized_df = pseudonyms.pseudonymize(docs, queries.get_pseudonym_key(spark))
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("pii_pseudonyms", pseudonymize),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under ``output_path`` and read back by the next stage. The path
    must not contain a previous run, and defaults to a new scratch path in the shared directory.
    """
    output_dir = output_path or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
