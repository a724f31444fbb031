"""Corpus table readers and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20
MAX_BROADCAST_STRING_BYTES = 64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return spark.read.schema(schema).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("doc_id bigint, quality int").parquet(
        f"{data_dir}/labels.parquet"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("item_id bigint, text string").parquet(
        f"{data_dir}/benchmark.parquet"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``n_folds``, equals ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def text_or_empty() -> Column:
    """Return the text with nulls as empty strings and invalid UTF-8 as the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def document_hash_key() -> Column:
    """Return a 16-byte join key hashed from doc_id and text, so joins stay correct with null or duplicate ids."""
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text"))))


def most_frequent_filter(
    counts: DataFrame, value_col: str, count_col: str, limit: int
) -> Column:
    """Build a predicate matching at most ``limit`` of the most frequent strings that are short enough to broadcast.

    Collects one row per distinct count to the driver, which is at most about sqrt(2n) rows for n occurrences.
    """
    is_short = F.octet_length(value_col) <= MAX_BROADCAST_STRING_BYTES
    n_selected = 0
    for frequency, n_strings in sorted(
        counts.filter(is_short).groupBy(count_col).count().collect(), reverse=True
    ):
        if (n_selected := n_selected + n_strings) > limit:
            return is_short & (F.col(count_col) > frequency)
    return is_short


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
