"""Loan file reader shared by ad hoc and scheduled scoring.

Columns are resolved by name within each file. A file without application and batch IDs is treated as one batch
named after the file, with zero-based row indices as IDs. A file therefore yields the same rows regardless of
which other files are read with it.
"""

import sys
from collections.abc import Mapping, Sequence
from functools import reduce
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hearthrisk.functions.csv_text import (
    first_invalid_numeric_field,
    parse_record,
    split_fields,
)
from hearthrisk.operators.joins import LookupTable, join_lookup
from hearthrisk.sources import sinks
from hearthrisk.sources.csv_drops import (
    LOAN_CSV_SCHEMA,
    read_numbered_lines,
    decode_uri,
)
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.schemas import DOUBLE, INT, TEXT
from hearthrisk.sources.storage import checkpoint
from hearthrisk.sources.tables import APPLICATIONS, LOAN_FIELDS, file_format

# Column listing the loan fields that are missing entirely from a row's source file.
MISSING_FIELDS = "absent_fields"
LINEAGE_COLUMNS = ("file_path", "file_name", "row_no")

_CSV_SCHEMA = StructType([*APPLICATIONS.schema, LOAN_CSV_SCHEMA["default_flag"]])
# Sentinel defaults for the Parquet reader, used to distinguish a missing column from an all-null column.
_MISSING_COLUMN_SENTINELS = {
    DOUBLE: -sys.float_info.max,
    INT: -(2**31),
    TEXT: "(no such column)",
}


class Loans(NamedTuple):
    """Accepted rows with the application columns and, if any CSV was read, the rejected CSV lines."""

    accepted: DataFrame
    rejected: DataFrame | None = None

    def quarantine(self, output_path: str) -> None:
        """Write the rejected lines with their source file, row number and rejection reason."""
        if self.rejected is not None:
            sinks.write(self.rejected, output_path, "quarantine")


def read_applications(spark: SparkSession, path: str) -> Loans:
    """Read an applications table, plain loan files, or the stored loan book as a single batch."""
    if KeyedTable.is_at(spark, path):
        generated_ids = {
            "application_id": F.monotonically_increasing_id(),
            "batch_id": F.lit(PurePosixPath(path).name),
        }
        return Loans(
            checkpoint(APPLICATIONS.read(spark, path).withColumns(generated_ids))
        )
    input_format = file_format(spark, path)
    if input_format == "parquet" and not APPLICATIONS.schema_faults(spark, path):
        return Loans(APPLICATIONS.read(spark, path))
    return read_loan_files(spark, {input_format: [path]})


def read_loan_files(
    spark: SparkSession, paths_by_format: Mapping[str, Sequence[str]]
) -> Loans:
    """Read the ``csv`` and ``parquet`` paths. Accepted rows include ``LINEAGE_COLUMNS`` and ``MISSING_FIELDS``."""
    dfs, rejected_df = [], None
    if paths_by_format.get("parquet"):
        dfs.append(_read_parquet(spark, paths_by_format["parquet"]))
    if paths_by_format.get("csv"):
        parsed_df = checkpoint(
            _parse_csv(read_numbered_lines(spark, paths_by_format["csv"]))
        )
        dfs.append(
            parsed_df.filter(F.isnotnull("loan"))
            .select(*LINEAGE_COLUMNS, MISSING_FIELDS, "loan.*")
            .drop("default_flag")
        )
        rejected_df = parsed_df.filter(F.isnull("loan")).select(
            *LINEAGE_COLUMNS, "fault.*"
        )
    fallbacks = {"application_id": "row_no", "batch_id": "file_name"}
    accepted_df = reduce(DataFrame.unionByName, dfs)
    return Loans(
        accepted_df.withColumns(
            {name: F.coalesce(name, col) for name, col in fallbacks.items()}
        ),
        rejected_df,
    )


def _read_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[data_type]
        for name, data_type in LOAN_FIELDS.items()
    }
    defaults = {
        name: {"EXISTS_DEFAULT": repr(sentinel)} for name, sentinel in sentinels.items()
    }
    fields = [
        StructField(f.name, f.dataType, metadata=defaults.get(f.name))
        for f in APPLICATIONS.schema
    ]
    missing = F.array_compact(
        F.array(
            *(
                F.when(F.col(name) == sentinel, name)
                for name, sentinel in sentinels.items()
            )
        )
    )
    return (
        spark.read.schema(StructType(fields))
        .parquet(*paths)
        .select(
            *(
                decode_uri(f"_metadata.{name}").alias(name)
                for name in ("file_path", "file_name")
            ),
            F.col("_metadata.row_index").alias("row_no"),
            missing.alias(MISSING_FIELDS),
            *(name for name in APPLICATIONS.schema.names if name not in sentinels),
            *(
                F.nullif(name, F.lit(sentinel)).alias(name)
                for name, sentinel in sentinels.items()
            ),
        )
    )


def _parse_csv(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank data line into a ``loan`` struct, or a ``fault`` struct if it is invalid.

    Many exporters write integer columns containing nulls as decimals, so 1985.0 is accepted as an integer.
    Strict integer parsing applies only to files whose header exactly matches the CSV drop schema.
    """
    headers_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_path", split_fields(F.col("line")).alias("header")
    )
    indices = F.transform(
        F.lit(_CSV_SCHEMA.names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    layouts_df = checkpoint(
        headers_df.select(
            "file_path",
            indices.alias("places"),
            F.when(
                F.arrays_overlap("header", F.lit(list(LOAN_FIELDS))),
                F.array_size("header"),
            ).alias("width"),
            F.array_except(F.lit(list(LOAN_FIELDS)), "header").alias(MISSING_FIELDS),
            (F.col("header") == F.lit(LOAN_CSV_SCHEMA.names)).alias("is_drop"),
        )
    )

    def extract_field(index: Column, is_integer: Column) -> Column:
        text = F.get("written", index)
        return F.when(
            is_integer & ~F.col("is_drop"),
            F.regexp_replace(text, r"(?<=\d)\.0* *\z", ""),
        ).otherwise(text)

    ordered_fields = F.zip_with(
        "places", F.lit([f.dataType == INT for f in _CSV_SCHEMA]), extract_field
    )
    parse_error = F.struct(
        F.when(F.isnull("fields"), "field_count")
        .otherwise("bad_number")
        .alias("reason"),
        first_invalid_numeric_field("fields", _CSV_SCHEMA).alias("bad_column"),
        "line",
    )
    records_df = lines_df.filter((F.col("line_no") > 1) & (F.trim("line") != ""))
    return (
        join_lookup(
            records_df, LookupTable(layouts_df, "file_path", layouts_df.count())
        )
        .withColumns(
            {
                "written": split_fields(F.col("line")),
                "row_no": F.col("line_no").cast("bigint") - 2,
            }
        )
        .withColumn(
            "fields", F.when(F.array_size("written") == F.col("width"), ordered_fields)
        )
        .withColumn("loan", parse_record("fields", _CSV_SCHEMA))
        .select(
            *LINEAGE_COLUMNS,
            MISSING_FIELDS,
            "loan",
            F.when(F.isnull("loan"), parse_error).alias("fault"),
        )
    )
