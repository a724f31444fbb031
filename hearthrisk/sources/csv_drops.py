"""Parse raw loan CSV drops into typed rows, with a rejection reason for each invalid line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthrisk.functions.csv_text import (
    first_invalid_numeric_field,
    parse_record,
    split_fields,
)
from hearthrisk.functions.times import to_utc_ntz
from hearthrisk.sources.schemas import INT, struct_of
from hearthrisk.sources.storage import checkpoint
from hearthrisk.sources.tables import CSV_LINES, LOAN_FIELDS, file_format

LOAN_CSV_SCHEMA = struct_of(**LOAN_FIELDS, default_flag=INT)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV drop lines from either raw CSV files or a Parquet table of lines."""
    return (
        read_numbered_lines(spark, [path])
        if file_format(spark, path) == "csv"
        else CSV_LINES.read(spark, path)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines with the loan schema, skipping headers and blank lines; ``loan`` is null for invalid lines."""
    records_df = lines_df.filter((F.col("line_no") > 1) & (F.trim("line") != ""))
    parsed_df = (
        _with_fields(records_df)
        .withColumn("loan", parse_record("_fields", LOAN_CSV_SCHEMA))
        .drop("_fields")
    )
    # Wrap the column in a generator to stop Catalyst from repeating the parsing in downstream filters.
    return parsed_df.withColumn("loan", F.explode(F.array("loan")))


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, with the loan fields flattened into columns."""
    return (
        parsed_df.filter(F.isnotnull("loan")).select("*", "loan.*").drop("line", "loan")
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return unparseable lines with a ``reason``: ``field_count``, or ``bad_number`` along with the ``bad_column``."""
    has_expected_field_count = F.array_size("_fields") == len(LOAN_CSV_SCHEMA)
    return _with_fields(parsed_df.filter(F.isnull("loan"))).select(
        *("line_id", "file_name", "line_no"),
        F.when(has_expected_field_count, "bad_number")
        .otherwise("field_count")
        .alias("reason"),
        F.when(
            has_expected_field_count,
            first_invalid_numeric_field("_fields", LOAN_CSV_SCHEMA),
        ).alias("bad_column"),
        "line",
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as numbered lines with their ``file_path``. IDs follow arrival order and restart on each call.

    Each file split is read in order by one task. The windows only sum per-split row counts, so a
    large file is still read and numbered in parallel.
    """
    lines_df = checkpoint(
        spark.read.text(list(paths)).select(
            F.col("value").alias("line"),
            decode_uri("_metadata.file_name").alias("file_name"),
            F.struct("_metadata.file_modification_time", "_metadata.file_path").alias(
                "file"
            ),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("place"),
        )
    )
    split_keys = ["file", "file_block_start"]
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    offsets_df = split_sizes_df.select(
        *split_keys,
        (F.sum("size").over(Window.orderBy(*split_keys)) - F.col("last_place")).alias(
            "to_id"
        ),
        (
            F.sum("size").over(Window.partitionBy("file").orderBy(*split_keys))
            - F.col("last_place")
        ).alias("to_number"),
    )
    return lines_df.join(offsets_df, split_keys).select(
        (F.col("place") + F.col("to_id")).alias("line_id"),
        "file_name",
        to_utc_ntz("file.file_modification_time").alias("landed_ts"),
        (F.col("place") + F.col("to_number")).cast("int").alias("line_no"),
        "line",
        decode_uri("file.file_path").alias("file_path"),
    )


def decode_uri(uri_col: str) -> Column:
    """Decode a percent-encoded file path or name from Spark's file metadata."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("_fields", split_fields(F.col("line")))
