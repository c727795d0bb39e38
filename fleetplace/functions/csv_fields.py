"""Strict CSV field parsing.

Spark's built-in CSV reader tolerates unclosed quotes and parses ``+7`` or ``1d`` as numbers. These helpers
enforce the input format so that malformed lines are quarantined rather than stored with incorrect values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Accepted input format for each data type.
_TYPE_PATTERNS = {
    LongType(): r"-?\d+",
    DoubleType(): r"-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN",
    BooleanType(): r"(?i)true|false",
    TimestampNTZType(): r"(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?",
}

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf'({_QUOTED_FIELD}|(?!")[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Returns null if a quoted field is not closed at its end."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(_FIELD_AND_COMMA))
    has_valid_quoting = terminated_line.rlike(rf"\A(?:{_FIELD_AND_COMMA})++\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse an unquoted field as ``data_type``. Returns null if it is empty or invalid for that type."""
    if data_type == StringType():
        return F.when(text != "", text)
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
