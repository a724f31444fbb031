"""Data type aliases, CSV options, and helpers for building schemas and small local DataFrames."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types
from pyspark.sql.pandas.types import to_arrow_schema

TEXT = types.StringType()
DOUBLE = types.DoubleType()
INT = types.IntegerType()
BIGINT = types.LongType()
BOOLEAN = types.BooleanType()
DATE = types.DateType()
TIMESTAMP = types.TimestampNTZType()

# RFC 4180 with a header line; leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def struct_of(**columns: types.DataType) -> types.StructType:
    return types.StructType(
        [types.StructField(name, data_type) for name, data_type in columns.items()]
    )


def as_struct(schema: types.StructType | str) -> types.StructType:
    return types.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema: types.StructType | str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, so Catalyst knows its size and no Python worker is needed."""
    struct_type = as_struct(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
