"""Type inference and parsing for CSV fields. Spark's built-in inference would turn the code 007 into the number 7."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, count_if, length, lit, substr, when

_INTEGER_PATTERN = "[+-]?(0|[1-9][0-9]*)"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMEZONE_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})"

# Regex for each type, ordered from narrowest to widest.
TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "bigint": _INTEGER_PATTERN,
    "double": rf"({_INTEGER_PATTERN}|[+-]?[0-9]+\.[0-9]*|[+-]?\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?{_TIMEZONE_PATTERN}?)?)?",
}


def parse_field(column: Column, kind: str) -> Column:
    """Cast a string column to type `kind`, returning null for invalid values. The time zone defaults to UTC."""
    if kind == "timestamp":
        padded_timestamp = concat(
            column, substr(lit("yyyy-mm-dd 00:00:00"), length(column) + 1)
        )
        column = when(column.rlike(rf"{_TIMEZONE_PATTERN}\z"), column).otherwise(
            concat(padded_timestamp, lit("Z"))
        )
    return column.try_cast(kind)


def infer_column_type(column: Column) -> Column:
    """Build an aggregate that returns the first type in `TYPE_PATTERNS` matching all non-null values, or 'string'."""
    candidates = []
    for data_type, pattern in TYPE_PATTERNS.items():
        matches_type = (
            column.isNull()
            | column.rlike(rf"\A(?:{pattern})\z")
            & parse_field(column, data_type).isNotNull()
        )
        candidates.append(when(count_if(~matches_type) == 0, data_type))
    return coalesce(*candidates, lit("string"))
