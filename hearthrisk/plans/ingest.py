"""Ingestion jobs that load raw CSV drops into typed tables and the stored loan book."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthrisk.functions.features import derived_features
from hearthrisk.functions.times import timestamp_literal
from hearthrisk.operators.columns import with_finite_numbers
from hearthrisk.operators.joins import broadcast_if_small
from hearthrisk.session import cached
from hearthrisk.sources import sinks
from hearthrisk.sources.csv_drops import (
    LOAN_CSV_SCHEMA,
    get_invalid_lines,
    get_valid_lines,
    parse_lines,
    read_lines,
)
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, struct_of
from hearthrisk.sources.storage import new_scratch_path
from hearthrisk.sources.tables import CSV_LINES, LOAN_FIELDS, LOANS

_SOURCE_SCHEMA = struct_of(
    origin=TEXT, source_line_id=BIGINT, source_landed_ts=TIMESTAMP, source_file=TEXT
)
BOOK_SCHEMA = StructType([*LOANS.schema, *_SOURCE_SCHEMA])
BOOK_BUCKETS = 16


def run_csv_etl(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert CSV drops to the Parquet table ``loans`` with derived features; write invalid lines to ``quarantine``."""
    with cached(parse_lines(read_lines(spark, input_path))) as parsed:
        sinks.write(get_invalid_lines(parsed), output_path, "quarantine")
        loans = (
            get_valid_lines(parsed)
            .select("line_id", *LOAN_CSV_SCHEMA.names)
            .withColumns(derived_features())
        )
        return sinks.write_table(loans, output_path, "loans")


def get_loan_book(
    spark: SparkSession, book_path: str, buckets: int = BOOK_BUCKETS
) -> KeyedTable:
    """Return the loan book table. Each row records its latest source line, so loads can run in any order."""
    if KeyedTable.is_at(spark, book_path):
        buckets = KeyedTable.open(spark, book_path).buckets
    return KeyedTable(spark, book_path, ["loan_id"], BOOK_SCHEMA, buckets=buckets)


def run_book_start(
    spark: SparkSession, loans_path: str, book_path: str, buckets: int = BOOK_BUCKETS
) -> DataFrame:
    """Initialize the loan book from a table of loans, unless it already exists.

    Incremental loads read only the ``buckets`` that their loans belong to.
    """
    book = get_loan_book(spark, book_path, buckets)
    if book.last_version() is None:
        double_columns = [
            name for name, data_type in LOAN_FIELDS.items() if data_type == DOUBLE
        ]
        loans = with_finite_numbers(LOANS.read(spark, loans_path), double_columns)
        book.replace(loans.withColumn("origin", F.lit("kept")).to(BOOK_SCHEMA))
    return book.read()


def run_book_load(
    spark: SparkSession,
    input_path: str,
    book_path: str,
    landed_after: datetime | None = None,
    landed_until: datetime | None = None,
) -> DataFrame:
    """Upsert CSV drops from a time range into the loan book. Each loan's latest line overwrites all its CSV fields.

    Ties on ``landed_ts`` go to the highest ``line_id`` or, for raw files, the highest file path and then line number.
    """
    lines = read_lines(spark, input_path)
    if "file_path" in lines.columns:
        lines = lines.withColumn("line_id", F.col("line_no").cast("bigint"))
    else:
        lines = lines.withColumn("file_path", F.lit(""))
    if landed_after:
        lines = lines.filter(F.col("landed_ts") > timestamp_literal(landed_after))
    if landed_until:
        lines = lines.filter(F.col("landed_ts") <= timestamp_literal(landed_until))
    book = get_loan_book(spark, book_path)
    with cached(_get_latest_lines(lines)) as latest_lines:
        book.upsert(
            _build_book_upserts(
                latest_lines, book.matching(broadcast_if_small(latest_lines))
            )
        )
    return book.read()


def etl_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid CSV lines as typed loans with derived features."""
    return run_csv_etl(spark, CSV_LINES.path(data_dir), new_scratch_path(spark, "etl"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined CSV lines with the rejection reason and the invalid column."""
    quarantined = get_invalid_lines(parse_lines(CSV_LINES.load(spark, data_dir)))
    return sinks.write_table(quarantined, new_scratch_path(spark, "etl"), "quarantine")


def upsert_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of CSV drops in two chronological batches and return the resulting loan book."""
    book_path = new_scratch_path(spark, "loan-book")
    input_path = CSV_LINES.path(data_dir)
    run_book_start(spark, LOANS.path(data_dir), book_path)
    min_ts, max_ts = (
        CSV_LINES.read(spark, input_path)
        .agg(F.min("landed_ts"), F.max("landed_ts"))
        .first()
    )
    midpoint_ts = min_ts + (max_ts - min_ts) / 2 if min_ts else None
    run_book_load(spark, input_path, book_path, landed_until=midpoint_ts)
    book = run_book_load(spark, input_path, book_path, landed_after=midpoint_ts)
    return book.drop("application_ts", "source_landed_ts", "source_file")


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest valid line for each loan."""
    lines_by_loan = (
        get_valid_lines(parse_lines(lines))
        .filter(F.isnotnull("loan_id"))
        .groupBy("loan_id")
    )
    latest_line = F.max(
        F.struct("landed_ts", "file_path", "line_id", *LOAN_CSV_SCHEMA.names)
    )
    return lines_by_loan.agg(latest_line.alias("line")).select("line.*")


def _build_book_upserts(
    latest_lines: DataFrame, existing_loans: DataFrame
) -> DataFrame:
    """Build upserts from lines that are newer than the loan's source line, if any, preserving ``application_ts``."""
    lineage = existing_loans.select("loan_id", "application_ts", *_SOURCE_SCHEMA.names)
    is_newer = "(landed_ts, file_path, line_id) > (source_landed_ts, source_file, source_line_id)"
    upserts = latest_lines.join(lineage, "loan_id", "left").filter(
        f"source_line_id is null or {is_newer}"
    )
    return upserts.select(
        *LOAN_CSV_SCHEMA.names,
        "application_ts",
        F.when(F.col("origin").isin("kept", "updated"), "updated")
        .otherwise("inserted")
        .alias("origin"),
        F.col("line_id").alias("source_line_id"),
        F.col("landed_ts").alias("source_landed_ts"),
        F.col("file_path").alias("source_file"),
    )
