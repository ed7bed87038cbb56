"""Strict parsing and validation of CSV fields.

Spark's built-in parsing is lenient: it accepts ``1.5d`` as a number, a bare date as a timestamp,
and an unclosed quote at the end of a line. These expressions reject such input instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Standard CSV: quotes in a quoted field are doubled; whitespace and backslashes are preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_TYPE_PATTERNS = {
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?",
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def has_field_count(line: Column, count: int) -> Column:
    """Check whether a line has exactly ``count`` fields and no unclosed quotes; false for null."""
    return F.coalesce(
        line.rlike(rf"^{','.join([_FIELD_PATTERN] * count)}\z"), F.lit(False)
    )


def is_simple_valid_line(line: Column, schema: StructType) -> Column:
    """Check whether a line contains only unquoted, well-formed fields that match ``schema``.

    This is the fast path: most lines match and need no further format validation.
    """
    field_patterns = (_TYPE_PATTERNS.get(field.dataType, '[^",]*+') for field in schema)
    return F.coalesce(line.rlike(rf"^{','.join(field_patterns)}\z"), F.lit(False))


def parse_field(raw_value: Column, data_type: DataType, is_validated: Column) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or malformed.

    The format check is skipped for rows where ``is_validated`` is true.
    """
    if data_type == StringType():
        return F.nullif(raw_value, F.lit(""))
    is_well_formed = is_validated | raw_value.rlike(
        rf"^ *{_TYPE_PATTERNS[data_type]} *\z"
    )
    return F.when(is_well_formed, raw_value.try_cast(data_type))
