"""Strict parsing of CSV lines.

``from_csv`` pads short lines, tolerates unclosed quotes and parses ``NaN`` or ``1d`` as numbers. These
expressions reject such input and can report which field is invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StructType

from hearthrisk.functions.numbers import finite_or_null

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
# Fast-path patterns for typical numeric fields: empty, or too short to overflow.
_PLAIN_INTEGER_PATTERN = r"\d{0,9}+"
_PLAIN_DECIMAL_PATTERN = r"(?:-?+\d{1,99}+(?:\.\d*+)?+)?+"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(quoted_fields, unquote)
    )


def parse_record(fields_col: str, schema: StructType) -> Column:
    """Parse an array column into a ``schema`` struct, or return null on a schema mismatch. Empty fields become null."""
    cast_exprs = (
        f"try_cast(nullif(get({fields_col}, {index}), '') as {field.dataType.simpleString()}) as `{field.name}`"
        for index, field in enumerate(schema)
    )
    matches_schema = (
        F.array_size(fields_col) == len(schema)
    ) & first_invalid_numeric_field(fields_col, schema).isNull()
    return F.when(matches_schema, F.expr(f"struct({', '.join(cast_exprs)})"))


def first_invalid_numeric_field(fields_col: str, schema: StructType) -> Column:
    """Return the name of the first numeric field that is neither empty nor a finite value of its type, or null.

    As a fast path, a single regex validates all numeric fields of a typical line. Only lines that fail it
    are checked field by field, which is several times more expensive.
    """
    numeric_fields = {
        index: field
        for index, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    }
    integer_flags = [
        isinstance(field.dataType, IntegerType) for field in numeric_fields.values()
    ]
    raw_values = F.expr(
        f"array({', '.join(f'get({fields_col}, {index})' for index in numeric_fields)})"
    )
    fast_pattern = ",".join(
        _PLAIN_INTEGER_PATTERN if is_integer else _PLAIN_DECIMAL_PATTERN
        for is_integer in integer_flags
    )

    def is_invalid(text: Column, is_integer: Column) -> Column:
        is_valid_integer = (
            text.rlike(_INTEGER_PATTERN) & text.try_cast("int").isNotNull()
        )
        is_valid_decimal = (
            text.rlike(_DECIMAL_PATTERN)
            & finite_or_null(text.try_cast("double")).isNotNull()
        )
        return (F.trim(text) != "") & ~F.when(is_integer, is_valid_integer).otherwise(
            is_valid_decimal
        )

    invalid_index = (
        F.array_position(
            F.zip_with(raw_values, F.lit(integer_flags), is_invalid), True
        ).cast("int")
        - 1
    )
    field_name = F.get(
        F.lit([field.name for field in numeric_fields.values()]), invalid_index
    )
    return F.when(
        ~F.array_join(raw_values, ",", "").rlike(rf"\A{fast_pattern}\z"), field_name
    )
