"""Strict parsing of JSON string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON value matching ``data_type``.

    On its own, ``from_json`` returns partial results for malformed input and ignores trailing content.
    To detect both, the text is wrapped in an envelope that ends with its checksum, which the
    parser only reaches if the text is exactly one value.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"value":'),
        text,
        F.lit(',"checksum":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = (
        StructType()
        .add("value", data_type)
        .add("checksum", "long")
        .add("corrupt", "string")
    )
    parsed = F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    valid_records = F.filter(
        F.array(parsed),
        lambda record: record["corrupt"].isNull() & (record["checksum"] == checksum),
    )
    return F.get(valid_records, 0)["value"]
